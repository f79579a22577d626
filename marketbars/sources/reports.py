"""Run stamps and small JSON reports written next to the layers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame


def new_run_id(run_id: str | None = None) -> str:
    """The caller's id, else ``YYYYMMDDTHHMMSS-<8 hex>`` in UTC (sorts by time)."""
    if run_id:
        return run_id
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def utc_now_iso() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")


def write_report(report: DataFrame, reports_dir: str, run_id: str, name: str) -> str:
    """Write a report as JSON under ``<reports_dir>/<run_id>/<name>``.

    Adaptive execution writes small reports as one file, and large ones, of many symbols and runs, in parallel.
    An existing report is never replaced: reusing a run id fails instead.
    """
    path = f"{reports_dir.rstrip('/')}/{run_id}/{name}"
    report.write.mode("errorifexists").json(path)
    return path
