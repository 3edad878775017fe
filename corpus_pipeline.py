"""The corpus pipeline: from raw documents to a training mixture.

Each stage takes (spark, docs, sf_dir), the documents that the one before it
kept and the folder with the other tables, and returns the documents it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablefeed.llm import decontaminate, language, lines, mixing, simhash, tables

STAGES = [
    ("language_id", language.keep_identified),
    ("line_dedup", lines.drop_boilerplate),
    ("near_dedup", simhash.drop_near_copies),
    ("decontamination", decontaminate.drop_contaminated),
    ("source_mixing", mixing.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.saved(stage(spark, docs, sf_dir), name)
    return docs
