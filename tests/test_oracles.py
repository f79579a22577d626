"""Each job with reference SQL returns exactly the rows that SQL returns."""

from __future__ import annotations

import pytest

from marketbars.plans import sql
from marketbars.plans.catalog import JOBS, KEYS

from tests.compare import frames_match


@pytest.mark.parametrize("name", sql.available())
def test_job_matches_reference_sql(spark, duck, tables_dir, name):
    actual = JOBS[name](spark, tables_dir).toPandas()
    expected = duck.execute(sql.load(name)).fetchdf()
    assert len(actual) > 0, "the job returns no rows on this table set"
    problems = frames_match(actual, expected, KEYS.get(name, []))
    assert not problems, "\n".join(problems)
