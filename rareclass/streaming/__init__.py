"""Structured Streaming jobs.

Each job reads a file stream, transforms every micro-batch with the same
DataFrame operators as the batch jobs, and writes it through ``foreachBatch``
to a table whose batches are numbered by the stream's own batch id.  A
batch replayed after a restart writes the same rows to a new folder of the
same number and readers take one folder per number; the source offsets and
any streaming state are checkpointed, so no batch is lost or applied twice.
"""
