"""Stages of corpus preparation: functions of ``(spark, docs, tables_dir)`` that return documents.

Null and empty texts pass through every filter; a row without an id is never a near
copy or a repeated line. Extra columns of the documents stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.byte_pairs import encode_texts, vocabulary
from marketbars.llm.mixing import SAMPLE_RATE, with_mix
from marketbars.llm.similar_documents import group_similar
from marketbars.llm.similar_lines import drop_repeated_lines
from marketbars.llm.toxicity import fit_toxicity, score_toxicity

MAX_TOXICITY = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit, learned from all labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    return score_toxicity(docs, fit_toxicity(docs, labels), keep=tuple(docs.columns)).where(F.col("_score") < MAX_TOXICITY).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that have nearly the same words as an earlier one."""
    return drop_repeated_lines(docs, size=1).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = group_similar(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def sample_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample that is closer to even shares of sources and languages."""
    return with_mix(docs, rate=SAMPLE_RATE).where("_mix.kept").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs, vocabulary()).select("doc_id", "n_tokens", "ids")
