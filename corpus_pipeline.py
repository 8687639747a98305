"""From raw documents to packed training sequences, one written table per stage.

Toxic documents go first, then those in no language the model recognises, then
near-duplicates; what remains is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rareclass.llm import corpus, language, minhash, packing, toxicity
from rareclass.session import cut_lineage

#: Every stage takes ``(spark, docs, tables_dir)``; all but the last return the columns of ``docs``.
STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("language", language.drop_unidentified),
    ("near_duplicates", minhash.drop_near_duplicates),
    ("packing", packing.pack_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed sequences.

    Each stage's result is written to the shared folder and read again, so a
    lost executor repeats part of one stage only.
    """
    docs = corpus.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name)
    return docs
