"""Every query with reference SQL matches DuckDB on the small delivered tables."""

import os

import pytest

from tests.compare import duckdb_rows, same_rows
from tunestar import jobs
from tunestar.oracles import ORACLE_SQL

DIRS = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", DIRS)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    columns, expect = duckdb_rows(data_dir, ORACLE_SQL[name])
    df = getattr(jobs, name)(spark, data_dir)
    assert df.columns == columns
    ok, why = same_rows([tuple(r) for r in df.collect()], expect)
    assert ok, why
