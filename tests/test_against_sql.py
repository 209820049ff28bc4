"""Every analysis that has reference SQL returns the same rows as the SQL
run by DuckDB over the same files: at sf0.01 and on the odd table set
(NULLs, repeated pageview rows, orphans, repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from tests.compare import diff, duckdb_rows
from trafficlens import jobs
from trafficlens.plans.oracle import oracle_queries

SQL = oracle_queries()


def _run(spark, name: str, base_dir: str, out_root: str):
    job = getattr(jobs, name)
    if "output_root" in inspect.signature(job).parameters:
        return job(spark, base_dir, output_root=out_root)
    return job(spark, base_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_at_sf001(spark, sf001, out_root, name):
    cols, expected = duckdb_rows(sf001, SQL[name])
    df = _run(spark, name, sf001, out_root)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert diff(expected, got) == ""
    if name == "top_pages":
        assert [r[:2] for r in got] == [r[:2] for r in expected]


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_odd_rows(spark, odd_dir, out_root, name):
    _, expected = duckdb_rows(odd_dir, SQL[name])
    got = [tuple(r) for r in _run(spark, name, odd_dir, out_root).collect()]
    assert diff(expected, got) == ""
