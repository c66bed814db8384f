"""Every table and report equals its DuckDB twin on the given tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from hacienda import jobs
from hacienda.plans.duckdb_twins import SILVER_REVENUE_SQL, all_sql, core_sql

STATEMENTS = all_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_twin_at_sf001(spark, sf01, name):
    assert_same_rows(getattr(jobs, name)(spark, sf01), sf01, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(core_sql()))
def test_core_matches_twin_at_sf0001(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, STATEMENTS[name])


def test_silver_revenue_matches_twin_and_ids_are_unique(spark, sf01):
    df = jobs.silver_revenue(spark, sf01)
    assert_same_rows(df, sf01, SILVER_REVENUE_SQL, drop=("ID_INGRESO",))
    assert df.select("ID_INGRESO").distinct().count() == df.count()
