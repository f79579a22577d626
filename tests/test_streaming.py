"""Streaming jobs give the batch answer whatever the arrival order and batching."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from marketbars.operators import ingest as I
from marketbars.sources.tables import read_table
from marketbars.streaming import feeds as SF
from marketbars.streaming.upsert import FILES_PER_PARTITION


def land(spark, bars, folder, parts, only=None):
    """Land the feed as ``parts`` files, one per hash bucket of the row key
    (or just the buckets in ``only``)."""
    for i in range(parts) if only is None else only:
        bars.where(F.pmod(F.xxhash64("row_id"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def batch_latest(bars):
    ingested = bars.where(F.col("what_to_show") == "TRADES").where(I.drop_reason().isNull())
    return SF.latest_bars(ingested)


def test_latest_bars_stream_equals_batch_and_resumes(spark, small_tables_dir):
    bars = read_table(spark, small_tables_dir, "feed_bars")
    base = tempfile.mkdtemp(prefix="marketbars-stream-")
    target, checkpoint = f"{base}/table", f"{base}/checkpoint"
    for landed in ([0, 1], [2, 3], []):
        # Each run restarts from the checkpoint after more files land (none the last
        # time): nothing may be lost and nothing counted twice.
        land(spark, bars, f"{base}/landing", 4, landed)
        stream = SF.read_landed_stream(spark, f"{base}/landing", "*.parquet", max_files_per_trigger=1)
        SF.run_to_table(SF.latest_bars(stream), target, checkpoint, ["symbol", "date"], ["symbol"], SF.LATEST_SCHEMA, "latest_test")
    got = spark.read.schema(SF.LATEST_SCHEMA).parquet(target).select(*SF.LATEST_SCHEMA.fieldNames())
    want = batch_latest(bars).select(*SF.LATEST_SCHEMA.fieldNames())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_run_counts_stream_equals_batch(spark, small_tables_dir):
    bars = read_table(spark, small_tables_dir, "feed_bars")
    requests = read_table(spark, small_tables_dir, "feed_requests")
    base = tempfile.mkdtemp(prefix="marketbars-stream-")
    for landed in ([0], [1, 2]):
        # The second run resumes from the checkpoint after the rest of the files land.
        land(spark, bars, f"{base}/landing", 3, landed)
        stream = SF.read_landed_stream(spark, f"{base}/landing", "*.parquet", max_files_per_trigger=1)
        SF.run_to_table(SF.run_counts(stream, requests), f"{base}/t", f"{base}/c", ["run_id", "what_to_show"], ["what_to_show"], SF.RUN_COUNTS_SCHEMA, "counts_test")
    got = spark.read.schema(SF.RUN_COUNTS_SCHEMA).parquet(f"{base}/t").select(*SF.RUN_COUNTS_SCHEMA.fieldNames())
    want = SF.run_counts(bars, requests).select(*SF.RUN_COUNTS_SCHEMA.fieldNames())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.agg(F.sum("rows")).first()[0] == bars.count()


def test_streams_read_a_table_that_is_a_folder(spark, small_tables_dir, tmp_path):
    from marketbars.plans import stream_jobs as TJ

    for name in ("feed_bars", "feed_requests"):
        spark.read.parquet(f"{small_tables_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (TJ.stream_latest_bars, TJ.stream_run_counts):
        one, many = job(spark, small_tables_dir), job(spark, str(tmp_path))
        assert one.count() > 0
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_the_latest_bar_table_gets_no_folder_for_each_symbol(spark, tmp_path):
    from marketbars.plans import stream_jobs as TJ
    from marketbars.session import checkpoint_root
    from tests.feeds import bars_frame

    days = [f"2026{month:02d}{day:02d}" for month in (1, 2) for day in range(1, 11)]
    rows = [(s * 100 + i, s, f"S{s}", "TRADES", day, 50.0) for s in range(30) for i, day in enumerate(days)]
    bars_frame(spark, rows).write.parquet(f"{tmp_path}/feed_bars.parquet")
    pattern = f"{checkpoint_root(spark).removeprefix('file:')}/marketbars/stream_latest_bars/*/table/**/*.parquet"
    before = set(glob.glob(pattern, recursive=True))
    assert TJ.stream_latest_bars(spark, str(tmp_path)).count() == 600
    written = set(glob.glob(pattern, recursive=True)) - before
    assert 0 < len(written) <= 2 * FILES_PER_PARTITION
