"""Prepare a document corpus for training: five stages, each written before the next reads it.

1. toxicity: drop documents that are likely toxic.
2. repeated_lines: take out lines that repeat an earlier line, in whole or nearly.
3. near_copies: keep one document of each group of near copies.
4. mix: sample documents towards target shares of sources, languages and topics.
5. tokens: encode what is left for training.

All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.llm import stages
from marketbars.llm.storage import written

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("repeated_lines", stages.drop_lines),
    ("near_copies", stages.keep_one_copy),
    ("mix", stages.sample_sources),
    ("tokens", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
