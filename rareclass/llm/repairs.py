"""Repairing the structure of logged conversations at the least cost.

A well-formed conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's.  Messages may be kept, given another role
or deleted, and empty ones inserted.  Blank messages and repeats must go, and a
truncated one costs extra unless it goes.

Viterbi's algorithm reads a conversation message by message and keeps, for each
state of that form, the cheapest edits that lead there.  They hang together in a
tree of back pointers whose nodes count what refers to them.  Once all survivors
share an ancestor, the edits up to it are settled: they are given out and
forgotten.  So memory holds only the edits that are still open, however long the
conversation.  Survivors with equal costs are compared by their whole open
suffixes, and the one first in ASCII order stays.

Messages are taken by turn (null first), then role and text.  A null turn, role
or text reads as one space.  Messages without a conversation id belong to no
conversation and are left out.  Exact repeats count as messages, and all but the
first are faults.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"
#: States: nothing said yet, after the system's message, after a user's and after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a message with a role of this initial leads from each state, if it may follow there.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The role that an edited message takes to lead to a state.
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
#: From each state, the one that a user's or an assistant's message leads to.
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
LEGAL = {"su", "ua", "au"}


class _Node:
    """A run of edits, the node with those before it, and how many survivors and later nodes refer to it.

    ``depth`` counts all edits up to the last of the run.
    """

    __slots__ = ("before", "edits", "depth", "uses")

    def __init__(self, before: _Node | None, edits: list[tuple[str, str | None, str | None]]):
        self.before, self.edits, self.uses = before, edits, 0
        self.depth = (before.depth if before else 0) + len(edits)


def _comes_first(a: _Node, b: _Node) -> bool:
    """Whether the edits up to ``a`` come before those up to ``b`` in ASCII order.

    Nodes below a common one begin with different edits, which tell how the
    whole suffixes compare.
    """
    below_a = below_b = None
    while a is not b:
        if a.depth >= b.depth:
            below_a, a = a, a.before
        else:
            below_b, b = b, b.before
    return below_a is None or (below_b is not None and below_a.edits[0][0] < below_b.edits[0][0])


class Repair:
    """The cheapest edits of one conversation; each method returns the messages whose edits are settled by then."""

    def __init__(self):
        self.settled = _Node(None, [])
        self.survivors = {START: (0, self.settled)}
        self.settled.uses = 1
        self._advance({START: (0, self.settled)})

    def read(self, role: str, text: str, fault: str | None) -> list[tuple[str, str, str]]:
        """Take the next message; ``fault`` is 'blank', 'duplicate', 'truncated' or None."""
        extra = TRUNCATED_COST * (fault == "truncated")
        found: dict[int, tuple[int, _Node]] = {}
        for state, (cost, node) in self.survivors.items():
            self._offer(found, state, cost + DELETE_COST, _Node(node, [(DELETE, None, None)]))
            if fault in ("blank", "duplicate"):
                continue
            kept = NEXT.get(role[:1], {}).get(state)
            if kept is not None:
                self._offer(found, kept, cost + extra, _Node(node, [(KEEP, role, text)]))
            to = AFTER[state]
            if kept != to:
                self._offer(found, to, cost + extra + REROLE_COST, _Node(node, [(REROLE, ROLE_OF[to], text)]))
        self._advance(found)
        return self._given_out()

    def finish(self) -> tuple[int, list[tuple[str, str, str]]]:
        """The cost of all edits, and the messages that were still open."""
        ends: dict[int, tuple[int, _Node]] = {}
        for state in (START, ASSISTANT):
            if state in self.survivors:
                self._offer(ends, START, *self.survivors[state])
        self._replace(ends)
        return ends[START][0], self._given_out()

    @staticmethod
    def _offer(found: dict[int, tuple[int, _Node]], state: int, cost: int, node: _Node) -> None:
        best = found.get(state)
        if best is None or cost < best[0] or (cost == best[0] and _comes_first(node, best[1])):
            found[state] = cost, node

    def _advance(self, found: dict[int, tuple[int, _Node]]) -> None:
        """Insert messages where that is cheaper, and drop survivors that can't win any more."""
        before = dict(found)
        for state in (START, SYSTEM, ASSISTANT, USER):
            # An assistant's message may follow a user's that was inserted just now, too.
            cost, node = (found if state == USER else before).get(state, (None, None))
            if node:
                to = AFTER[state]
                self._offer(found, to, cost + INSERT_COST, _Node(node, [(INSERT, ROLE_OF[to], "")]))
        # Whatever may follow later can follow an assistant's message, if at most one message, the system's, goes.
        least = found[ASSISTANT][0]
        for state, most in ((START, least + DELETE_COST), (SYSTEM, least)):
            if state in found and found[state][0] > most:
                del found[state]
        self._replace(found)

    def _replace(self, found: dict[int, tuple[int, _Node]]) -> None:
        old, self.survivors = self.survivors, found
        for _, node in found.values():
            node.uses += 1
            # A new node, or one that an insertion skipped over, counts as a use of the one before it.
            while node.uses == 1 and node.before:
                node = node.before
                node.uses += 1
        for _, node in old.values():
            node.uses -= 1
            while not node.uses and node.before:
                node = node.before
                node.uses -= 1
        for _, node in found.values():
            self._join_runs(node)

    def _join_runs(self, node: _Node) -> None:
        """Make one run of nodes that nothing branches off between, so that the tree stays as small as its survivors are few."""
        while node is not self.settled:
            while node.before is not self.settled and node.before.uses == 1:
                run = node.before.edits
                run.extend(node.edits)
                node.edits, node.before = run, node.before.before
            node = node.before

    def _given_out(self) -> list[tuple[str, str | None, str | None]]:
        """The edits that all survivors share, each with the role and text of a message that stays."""
        out = []
        while self.settled.uses == 1:
            _, node = next(iter(self.survivors.values()))
            if node is self.settled:
                break
            while node.before is not self.settled:
                node = node.before
            out += node.edits
            node.edits, node.before, self.settled = [], None, node
        return out


def _ordered(turns: DataFrame) -> DataFrame:
    """Messages of each conversation together and in order; ``later`` marks repeats of one in an earlier turn."""
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    said = said.withColumn("digest", F.md5(F.col("text").cast("binary")))
    same = ["conv_id", "role", "digest"]
    # Only messages said more than once come back, each with its first turn; a null turn is the least.
    first = said.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first")).where("n > 1")
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    return said.join(first, same, "left").select("conv_id", "turn", "role", "text", later.alias("later")).repartition(
        "conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


class _Conversation:
    """Counts of one conversation's faults, and its repair."""

    def __init__(self, conv_id: int):
        self.conv_id, self.repair = conv_id, Repair()
        self.faults = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.last: tuple | None = None

    def read(self, turn: int | None, role: str, text: str, later: bool) -> list[tuple[str, str, str]]:
        said = text.strip(SPACE)
        fault = ("blank" if not said else "duplicate" if later or self.last == (turn, role, text)
                 else "truncated" if said[-1] not in ".!?" else None)
        if fault:
            self.faults[fault] += 1
        if self.last:
            self.faults["illegal"] += self.last[1][:1] + role[:1] not in LEGAL
            if self.last[0] is not None:
                self.faults["gaps"] += max(0, turn - self.last[0] - 1)
        self.last = turn, role, text
        return self.repair.read(role, text, fault)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, list[tuple[str, str, str]], int | None]]:
    """Edits as they are settled, and with the last ones of a conversation the cost of all."""
    now = None
    for batch in batches:
        for conv_id, *message in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now:
                    cost, edits = now.repair.finish()
                    yield now, edits, cost
                now = _Conversation(conv_id)
            yield now, now.read(*message), None
    if now:
        cost, edits = now.repair.finish()
        yield now, edits, cost


def repaired_messages(turns: DataFrame, at_once: int = 5000) -> DataFrame:
    """Every edit of the cheapest repair of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``place`` (of the edit, from 0), ``edit`` (K keeps a message,
    R changes its role, D deletes it, I inserts an empty one), and ``role`` and
    ``text`` of the messages that the repaired conversation has.
    """
    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, place = ["conv_id", "place", "edit", "role", "text"], [], 0
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for now, settled, cost in _repaired(batches):
            for edit in settled:
                rows.append((now.conv_id, place, *edit))
                place += 1
            if cost is not None:
                place = 0
            if len(rows) >= at_once:
                yield made()
                rows = []
        if rows:
            yield made()

    return _ordered(turns).mapInArrow(edits, "conv_id long, place long, edit string, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, and a digest of its cheapest repair.

    Returns ``conv_id``; ``gaps`` (numbers missing between the first and last turn);
    ``blank``, ``duplicate`` and ``truncated`` (messages, each counted once, in
    this order); ``illegal`` (neighbours that don't follow each other in a
    well-formed conversation); ``cost``; ``audit`` (the edits' letters) and
    ``repaired_sha256`` of the repaired messages as lines of role and text.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    fields = ["conv_id", *counts, "cost", "audit", "repaired_sha256"]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, lines, digest, rows = [], 0, hashlib.sha256(), []
        for now, settled, cost in _repaired(batches):
            for edit, role, text in settled:
                audit.append(edit)
                if role is not None:
                    digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                    lines += 1
            if cost is not None:
                rows.append((now.conv_id, *map(now.faults.get, counts), cost, "".join(audit), digest.hexdigest()))
                audit, lines, digest = [], 0, hashlib.sha256()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=fields)

    return _ordered(turns).mapInArrow(reports, ", ".join(
        f"{field} {'string' if kind == pa.string() else 'long'}" for field, kind in zip(fields, kinds)))
