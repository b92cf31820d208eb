"""Every job with reference SQL returns the same rows as DuckDB running it.

Run on the small dirty tables (nulls, repeated rows, repeated keys) and on
a regular small scale.
"""

from __future__ import annotations

import os

import pytest

from depthqc import jobs
from depthqc.reference_sql import REFERENCE_SQL
from tests.compare import duckdb_result, rows, spark_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    got = getattr(jobs, name)(spark, root)
    want = duckdb_result(root, REFERENCE_SQL[name])
    assert list(want.columns) == got.columns
    assert spark_rows(got, got.columns) == rows(want, got.columns)
