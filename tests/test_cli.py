"""The command line lists jobs and writes a job's result once."""

from __future__ import annotations

import pytest

from marketbars.__main__ import main
from marketbars.plans.catalog import JOBS


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_the_result_and_refuses_to_overwrite(spark, small_tables_dir, tmp_path):
    out = str(tmp_path / "health")
    assert main(["run", "feed_request_health", small_tables_dir, out]) == 0
    got = spark.read.parquet(out)
    want = JOBS["feed_request_health"](spark, small_tables_dir)
    assert sorted(got.columns) == sorted(want.columns)
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and want.select(*got.columns).exceptAll(got).count() == 0
    with pytest.raises(Exception):
        main(["run", "feed_request_health", small_tables_dir, out])
