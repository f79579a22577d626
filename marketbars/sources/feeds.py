"""Landed vendor bar extracts read with the declared feed schema.

Extracts may land as CSV, JSON lines or Parquet. Reading them with the declared
schema keeps types stable across files (no inference, no mixed integer and
double volumes) and lets the scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.sources.tables import FEED_BARS, FEED_REQUESTS


def read_landed_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed bar rows of both feeds under ``path`` (all files, at any depth)."""
    reader = spark.read.schema(FEED_BARS).option("recursiveFileLookup", "true")
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported extract format: {fmt}")


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The vendor request log under ``path``."""
    reader = spark.read.schema(FEED_REQUESTS).option("recursiveFileLookup", "true")
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported request log format: {fmt}")
