"""Every job with reference SQL, over the odd tables (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duckdb_rows, rows_of
from quotehouse.plans import jobs
from quotehouse.plans.reference_sql import available, reference_sql


@pytest.mark.parametrize("name", [n for n in available() if hasattr(jobs, n)])
def test_job_matches_reference_sql_on_odd_tables(spark, name):
    root = data_dir("odd")
    assert_same_rows(rows_of(getattr(jobs, name)(spark, root)),
                     duckdb_rows(reference_sql(name), root))
