"""Each warehouse table from the Spark jobs equals its reference SQL run by DuckDB, on the sf0.01
tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from shopmart import jobs
from shopmart.plans import reference_sql
from shopmart.sources.raw import ALL_TABLES
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.CHECKED)
def test_matches_reference_sql(spark, tables, name):
    folder = f"{data_dir()}/{tables}"
    df = getattr(jobs, name)(spark, folder)
    cols, rows = spark_rows(df)
    ref_cols, ref_rows = duckdb_rows(reference_sql.query(name), folder, list(ALL_TABLES))
    assert [c for c in cols if c != "ds"] == [c for c in ref_cols if c != "ds"]
    if "ds" in cols and "ds" not in ref_cols:
        rows = [r[: cols.index("ds")] + r[cols.index("ds") + 1 :] for r in rows]
    assert len(rows) > 0
    assert_same_rows(rows, ref_rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_history_matches_reference_sql(spark, tables):
    folder = f"{data_dir()}/{tables}"
    cols, rows = spark_rows(jobs.io_report_history(spark, folder))
    ref_cols, ref_rows = duckdb_rows(reference_sql.report_history_query(), folder, list(ALL_TABLES))
    assert cols == ref_cols
    assert_same_rows(rows, ref_rows)
