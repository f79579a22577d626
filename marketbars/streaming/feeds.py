"""Streaming views of the landed feed: latest bar per key and running run counts.

Both read landed bar files as a file stream with a declared schema and keep
their state in Spark's state store under the query checkpoint, so a restarted
query resumes where it stopped. Results do not depend on arrival order or
batching: the latest version is a max over an explicit order and the counts
are sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.config import IngestConfig
from marketbars.functions.parse import nan_to_null, parse_bar_date
from marketbars.functions.text import normalize_symbol
from marketbars.operators.ingest import PRICES, drop_reason
from marketbars.sources.tables import FEED_BARS
from marketbars.streaming.upsert import upsert_batch

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("pulled_at_utc", T.TimestampType()),
        T.StructField("versions", T.LongType()),
        T.StructField("month", T.StringType()),  # the table's partitions: a batch rewrites only months it has bars of, and symbols add no folders
    ]
)

RUN_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("what_to_show", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("kept_rows", T.LongType()),
        T.StructField("dropped_rows", T.LongType()),
        T.StructField("last_pull", T.TimestampType()),
    ]
)


def read_landed_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed Parquet bar files below ``folder`` (at any depth) whose names match
    ``file_glob``, as a stream with the declared schema. New files are picked up
    as they land."""
    reader = (
        spark.readStream.schema(FEED_BARS)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def latest_bars(stream: DataFrame, cfg: IngestConfig | None = None) -> DataFrame:
    """Per ``(symbol, date)`` of kept trade rows: the row with the latest pull (null is
    older than any time), ties to the last read, and the number of versions seen."""
    cfg = cfg or IngestConfig()
    kept = stream.where((F.col("what_to_show") == cfg.trades_feed) & drop_reason().isNull()).select(
        normalize_symbol("symbol").alias("symbol"),
        parse_bar_date("bar_date").alias("date"),
        "row_id",
        nan_to_null("close").alias("close"),
        "pulled_at_utc",
        "file_name",
        "row_no",
    )
    order = F.struct(
        F.col("pulled_at_utc").isNotNull().alias("has_pull"),
        F.col("pulled_at_utc").alias("pull"),
        "file_name",
        "row_no",
        "row_id",
        F.struct("row_id", "close", "pulled_at_utc").alias("row"),
    )
    agg = kept.groupBy("symbol", "date").agg(F.max(order).alias("_best"), F.count(F.lit(1)).alias("versions"))
    return agg.select("symbol", "date", "_best.row.row_id", "_best.row.close", "_best.row.pulled_at_utc", "versions", F.date_format("date", "yyyy-MM").alias("month"))


def run_counts(stream: DataFrame, requests: DataFrame) -> DataFrame:
    """Per ``(run_id, what_to_show)``: landed rows, kept and dropped rows and the
    latest pull. The stream meets the static request table in a stream-static join."""
    runs = requests.select("request_id", "run_id")
    rows = stream.join(runs, "request_id", "left").select(
        "run_id", "what_to_show", drop_reason().isNull().alias("_kept"), "pulled_at_utc"
    )
    return rows.groupBy("run_id", "what_to_show").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_kept").alias("kept_rows"),
        F.count_if(~F.col("_kept")).alias("dropped_rows"),
        F.max("pulled_at_utc").alias("last_pull"),
    )


def run_to_table(
    result: DataFrame,
    target: str,
    checkpoint: str,
    keys: list[str],
    partition_cols: list[str],
    schema: T.StructType,
    name: str,
) -> None:
    """Run a streaming aggregation over everything available, upserting changed keys
    into ``target``; stops when the available input is processed."""
    query = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch(target, keys, partition_cols, schema))
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {name} failed: {query.exception()}")
