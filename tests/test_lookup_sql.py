"""The lookup jobs equal their expected-result SQL run by DuckDB over the same landed tables."""

import os

import duckdb
import pytest

from issuelake.plans import reports as R

CASES = [
    ("scan_status_lookup", R.scan_status_lookup, R.SCAN_STATUS_LOOKUP_SQL),
    ("scan_field_catalog", R.scan_field_catalog, R.SCAN_FIELD_CATALOG_SQL),
    ("scan_project_lookup", R.scan_project_lookup, R.SCAN_PROJECT_LOOKUP_SQL),
    ("merge_projects", R.merge_projects, R.MERGE_PROJECTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES)
def test_job_equals_sql(spark, data_dir, scale, name, job, sql):
    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in ("status_list", "project_list", "field_defs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(r) for r in job(spark, root).collect()), key=repr)
    assert got == expected, name
