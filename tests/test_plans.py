"""Plan shape: filters reach the scan, day partitions prune, no Python runs per row."""

from __future__ import annotations

import os

from tests.fixtures import golden_star
from visit_analytics.operators import recommend, sales
from visit_analytics.plans import standard
from visit_analytics.sources.warehouse import Warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_prunes_day_partitions(spark, scratch_dir):
    star = golden_star(spark)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh")).create(star.restaurants, star.diners, star.visits)
    df = sales.top_n_by_sales(wh.restaurants(), wh.visits(), "2020-05-09", "2020-05-10", 3)
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(visit_day" in plan
    assert "(visit_day#" in plan and ">= 2020-05-09" in plan


def test_day_filter_is_pushed_to_parquet(spark, data_dir):
    df = standard.avg_visit_gap(spark, os.path.join(data_dir, "sf0.01"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(visit_day), EqualTo(visit_day,2024-06-01)]" in plan


def test_top_n_limits_each_group_before_the_shuffle(spark, data_dir):
    df = standard.top_n_by_sales_with_ties(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_python_evaluation_in_any_report(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for name in standard.reference_sql():
        plan = plan_of(getattr(standard, name)(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_all_diner_recommendations_never_pair_diners_with_places(spark):
    star = golden_star(spark)
    plan = plan_of(recommend.recommend_unvisited_all_diners(star.restaurants, star.diners, star.visits, 2))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_fact_sums_are_partial_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for name in ["place_sales_in_period", "cuisine_daily_sales", "restaurant_rating_summary", "orphan_visits"]:
        plan = plan_of(getattr(standard, name)(spark, root))
        scan = plan.find("visit_facts.parquet")
        exchange = plan.rfind("Exchange", 0, scan)
        assert 0 < exchange < scan, name
        # Between the fact scan and its first shuffle there is a map-side partial aggregate.
        assert "partial_" in plan[exchange:scan], name
