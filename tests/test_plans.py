"""Plan shape: no Python in the table plans, no cartesian products, partition-independent results."""

from __future__ import annotations

import pytest

from hacienda import jobs
from compare import as_multiset

TABLES = ["silver_revenue", "silver_property_tax", "silver_census", "dim_location", "fiscal_autonomy",
          "territorial_distribution", "level_distribution", "tax_compliance", "revenue_potential",
          "municipal_structure", "municipal_scorecard", "key_overlap", "duplicate_rows", "restatement_audit",
          "compliance_staffing_model"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLES)
def test_no_python_and_no_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_filters_reach_the_parquet_scan(spark, sf001):
    plan = _plan(jobs.fiscal_autonomy(spark, sf001))
    assert "PushedFilters: [IsNotNull(NIVEL_GOBIERNO_NOMBRE), EqualTo(NIVEL_GOBIERNO_NOMBRE,GOBIERNOS LOCALES)" in plan
    assert "ESPECIFICA_DET_NOMBRE" not in plan


@pytest.mark.parametrize("name", ["silver_property_tax", "tax_compliance", "revenue_potential", "fee_form_tiebreaks"])
def test_results_do_not_depend_on_partitioning(spark, sf01, name):
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results.append(as_multiset([tuple(r) for r in getattr(jobs, name)(spark, sf01).collect()]))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]


@pytest.mark.parametrize("name,partial", [("fiscal_autonomy", "partial_sum"), ("territorial_distribution", "partial_sum"),
                                          ("silver_property_tax", "partial_max_by"),
                                          ("duplicate_rows", "partial_count"), ("dim_location", "partial_count")])
def test_hot_keys_are_reduced_before_the_shuffle(spark, sf001, name, partial):
    """Aggregates over keys that may hold a large share of the rows run a map-side partial step."""
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert partial in plan
    first_exchange = plan.find("Exchange hashpartitioning")
    assert first_exchange == -1 or plan.find(partial, first_exchange) > first_exchange
