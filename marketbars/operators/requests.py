"""Vendor request audits: outcomes per run and feed, and the retry queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.versions import pick_max


def feed_request_health(requests: DataFrame) -> DataFrame:
    """Per ``(run_id, what_to_show)``: request counts by status, retried requests,
    distinct symbols, the longest request in seconds and the run's start."""
    seconds = (F.unix_micros("finished_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    per_feed = requests.groupBy("run_id", "what_to_show").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "ok").alias("ok_requests"),
        F.count_if(F.col("status") == "empty").alias("empty_requests"),
        F.count_if(F.col("status") == "error").alias("error_requests"),
        F.count_if(F.col("attempts") > 1).alias("retried_requests"),
        F.count_distinct("symbol").alias("symbols"),
        F.max(F.when(F.col("finished_at").isNotNull(), seconds)).cast("double").alias("max_seconds"),
        F.min("requested_at").alias("_feed_started"),
    )
    run_started = F.min("_feed_started").over(Window.partitionBy("run_id"))
    return per_feed.withColumn("run_started", run_started).drop("_feed_started")


def retry_queue(requests: DataFrame) -> DataFrame:
    """Pairs ``(symbol, what_to_show)`` whose latest request returned no bars."""
    latest = pick_max(
        requests,
        ["symbol", "what_to_show"],
        [F.col("requested_at"), F.col("request_id")],
        ["status", "requested_at", "attempts"],
        {"failed_requests": F.count_if(F.col("status") == "error")},
    )
    return latest.where(F.col("status").isin("empty", "error")).select(
        "symbol",
        "what_to_show",
        F.col("status").alias("last_status"),
        F.col("requested_at").alias("last_requested_at"),
        F.col("attempts").cast("int").alias("last_attempts"),
        "failed_requests",
    )
