"""Upsert of changed keys from a streaming aggregation into a partitioned table.

The streaming aggregation runs in update mode, so each micro-batch carries the
full current state of every key it changed. ``foreachBatch`` replaces those keys
in the target: it reads only the touched partitions, drops the changed keys,
adds the new rows, checkpoints the merge (so the write never reads the files it
replaces) and overwrites just those partitions. Replaying a batch after a
restart writes the same rows again, so the sink is idempotent, and the state
store in the query's checkpoint resumes counts without loss or double counting.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.sources.layers import layer_exists, replace_partitions


# Most files that a batch writes to a partition. Micro-batches run without adaptive execution,
# so the layer's rebalancing does nothing for them, and each task would write to each partition.
FILES_PER_PARTITION = 8


def upsert_batch(
    target: str, keys: list[str], partition_cols: list[str], schema: T.StructType
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch into ``target`` by ``keys``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*schema.fieldNames()).persist()  # used three times below
        exists = layer_exists(spark, target)
        if exists:
            touched = changed.select(*partition_cols).distinct()
            current = spark.read.schema(schema).parquet(target).join(touched, partition_cols, "left_semi")
            # Null keys are keys too: a null must replace the null stored before.
            new = changed.select(*(F.col(k).alias(f"_new_{k}") for k in keys))
            same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys))
            kept = current.join(new, same, "left_anti")
            merged = kept.unionByName(changed)
        else:
            merged = changed
        merged = merged.repartition(*partition_cols, F.pmod(F.xxhash64(*keys), F.lit(FILES_PER_PARTITION)))
        replace_partitions(merged, target, partition_cols, rewrites_input=exists)
        changed.unpersist()

    return run
