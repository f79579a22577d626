"""Declared schemas of the landed tables and a reader that uses them.

Reading with a declared schema skips inference, fixes the types of partition
columns, and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICKER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("list_role", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

FEED_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("what_to_show", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("bar_size", T.StringType()),
        T.StructField("use_rth", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("attempts", T.ShortType()),
        T.StructField("error_text", T.StringType()),
    ]
)

FEED_BARS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("what_to_show", T.StringType()),
        T.StructField("bar_date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("pulled_at_utc", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
    ]
)

PANEL_BARS = T.StructType(
    [
        T.StructField("panel_row_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("is_missing_bar", T.BooleanType()),
        T.StructField("pulled_at_utc", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "ticker_lines": TICKER_LINES,
    "feed_requests": FEED_REQUESTS,
    "feed_bars": FEED_BARS,
    "panel_bars": PANEL_BARS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_whole_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """:func:`read_table`, but raise when the stored files lack a declared column
    instead of reading it as nulls."""
    require_columns(spark.read.parquet(table_path(tables_dir, name)), SCHEMAS[name].fieldNames(), name)
    return read_table(spark, tables_dir, name)


def require_columns(found: DataFrame | list[str], required: list[str] | tuple[str, ...], what: str) -> None:
    """Raise ``ValueError`` naming the missing columns; runs no Spark job."""
    columns = found.columns if isinstance(found, DataFrame) else found
    missing = [c for c in required if c not in columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
