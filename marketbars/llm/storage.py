"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table and read it back: computed once, and safe from lost executors."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    # Hashes and texts seldom repeat, so building dictionaries of them is wasted.
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored: DataFrame, limit: int = 500_000) -> DataFrame:
    """Mark a written table of narrow rows for broadcast, if it is counted to have few of them."""
    return F.broadcast(stored) if stored.count() <= limit else stored
