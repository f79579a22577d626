"""Partitioned Parquet layers: append, replace whole partitions, read back.

Writes go through a ``rebalance`` hint on the partition columns, so adaptive
execution gives each output partition few, well-sized files and splits a hot
partition (one symbol holding a large share of the rows) across several tasks
instead of sending it to one. Rows inside each file are in ``(symbol, date)``
order.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.config import check_write_mode
from marketbars.session import checkpoint_root


def with_date_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``year`` (four digits) and ``month`` (two digits, zero-padded) as text."""
    return df.withColumns(
        {"year": F.date_format(date_col, "yyyy"), "month": F.date_format(date_col, "MM")}
    )


SYMBOL_GROUP = "symbol_group"
SYMBOL_GROUPS = 256


def symbol_group(symbol: str = "symbol") -> Column:
    """The group that a symbol belongs to, as text. A layer partitioned by ``SYMBOL_GROUP`` has
    at most ``SYMBOL_GROUPS`` folders, where one partitioned by symbol has a small file for each."""
    return F.lpad(F.pmod(F.xxhash64(symbol), F.lit(SYMBOL_GROUPS)).cast("string"), 3, "0")


SORT_COLUMNS = ["symbol", "date"]


def rebalanced(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rebalance on the partition columns. The group of each symbol is added where the layer is partitioned by it."""
    if SYMBOL_GROUP in partition_cols and SYMBOL_GROUP not in df.columns:
        df = df.withColumn(SYMBOL_GROUP, symbol_group())
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def _sorted(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Sort each task's rows by partition columns, symbol and date. The local sort is the
    one the file writer needs for partition columns anyway, extended so every file is in
    ``(symbol, date)`` order and its Parquet statistics let date filters skip row groups."""
    order = list(partition_cols) + [c for c in SORT_COLUMNS if c in df.columns and c not in partition_cols]
    return df.sortWithinPartitions(*order) if order else df


def append_layer(df: DataFrame, path: str, partition_cols: list[str], rebalance: bool = True) -> None:
    """Append ``df`` as new files; existing files are never touched. Without ``rebalance``,
    ``df`` must hold rows that :func:`rebalanced` sent to their partitions already."""
    df = rebalanced(df, partition_cols) if rebalance else df
    _sorted(df, partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_cols: list[str], write_mode: str = "upsert_latest", rewrites_input: bool = False
) -> None:
    """Write ``df`` so that each partition present in it is replaced whole and every
    other partition is kept (``upsert_latest``), or append (``append``).

    Unknown modes are rejected. Replacement is a dynamic partition overwrite, so
    the job commit swaps touched partitions only and a failed write leaves the
    layer as it was. Say so (``rewrites_input``) when ``df`` reads the layer at ``path``:
    it is then checkpointed first, so the overwrite cannot remove its own input.
    """
    mode = check_write_mode(write_mode)
    if mode == "append":
        append_layer(df, path, partition_cols)
        return
    if rewrites_input:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    (
        _sorted(rebalanced(df, partition_cols), partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


@contextmanager
def _listing(spark: SparkSession) -> Iterator[None]:
    """Settings to open a layer of many partitions with, put back afterwards: a few tasks list all
    folders, where Spark starts a task for each one, and partition values are read as text."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def read_layer(
    spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str]
) -> DataFrame:
    """Read a layer with a declared schema; partition values stay text, so ``0700``
    stays ``0700`` and ``month=02`` is not read back as 2."""
    fields = [f for f in schema.fields if f.name not in partition_cols]
    fields += [T.StructField(c, T.StringType()) for c in partition_cols]
    with _listing(spark):
        return spark.read.schema(T.StructType(fields)).parquet(path)


def read_stored(spark: SparkSession, path: str, partition_cols: list[str]) -> DataFrame:
    """Read a layer with the columns that its files have; partition values stay text."""
    with _listing(spark):
        layer = spark.read.parquet(path)
    return layer.select(*[c for c in layer.columns if c not in partition_cols], *partition_cols)


def stored_columns(spark: SparkSession, path: str, partition_cols: list[str]) -> list[str] | None:
    """The columns that a layer's files have, partition columns included; None without files."""
    try:
        with _listing(spark):
            return list(dict.fromkeys(spark.read.parquet(path).columns + partition_cols))
    except AnalysisException as error:
        if error.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            return None
        raise


def layer_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (checked through the Hadoop file system of the session)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


# -- versions of a whole layer ----------------------------------------------------

VERSIONS = "version string, finished_at string"


def publish_version(spark: SparkSession, base: str, version: str, finished_at: str) -> None:
    """Make ``<base>/<version>`` the layer's current version. One small file is added, so readers see the old version or the new one."""
    spark.createDataFrame([(version, finished_at)], VERSIONS).coalesce(1).write.mode("append").json(f"{base}/_versions")


def current_version(spark: SparkSession, base: str) -> str | None:
    """The folder of the version published last; None before the first one."""
    if not layer_exists(spark, f"{base}/_versions"):
        return None
    last = spark.read.schema(VERSIONS).json(f"{base}/_versions").orderBy(F.desc("finished_at"), F.desc("version")).first()
    return f"{base}/{last['version']}" if last else None
