"""Each job with cross-check SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from droidsift import jobs
from droidsift.oracles import ORACLE_SQL
from tests.compare import same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    ok, detail = same_rows(df, ORACLE_SQL[name], sf001)
    assert ok, detail
