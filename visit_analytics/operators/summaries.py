"""Per-diner summaries of the visit fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.functions import day_of, money_sum, money_total, visit_ts
from visit_analytics.functions import reference_sql as R


def diner_visit_summary(visits: DataFrame) -> DataFrame:
    """Per diner: visits, distinct places, valid visit days, spend, first and last visit.

    Distinct places and distinct days come from two separate partial
    aggregations (per diner and place, per diner and day) instead of
    expanding every visit row once per distinct count.
    """
    t = visit_ts()
    v = visits.where(F.col("user_id").isNotNull())
    per_place = v.groupBy("user_id", "place_id").agg(
        F.count(F.lit(1)).alias("visits"),
        money_sum().alias("sales"),
        F.min(t).alias("first_visit"),
        F.max(t).alias("last_visit"),
    )
    totals = per_place.groupBy("user_id").agg(
        F.sum("visits").alias("visits"),
        F.count("place_id").alias("places"),
        money_total("sales").alias("total_sales"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
    )
    days = (
        v.select("user_id", day_of("visit_day").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("user_id", "day")
        .agg(F.lit(1).alias("one"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return totals.join(days, "user_id", "left").select(
        "user_id",
        "visits",
        "places",
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        "total_sales",
        "first_visit",
        "last_visit",
    )


def places_visited_by_diner(visits: DataFrame, user_id: str) -> DataFrame:
    """The places a diner visited, with visit counts and the last readable visit time."""
    return (
        visits.where((F.col("user_id") == user_id) & F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(F.count(F.lit(1)).alias("visits"), F.max(visit_ts()).alias("last_visit"))
    )


# Reference SQL (DuckDB), used by the test suite. Parameter: $user.
DINER_VISIT_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS visits, count(DISTINCT place_id) AS places,
  count(DISTINCT {R.day_of()}) AS days, CAST(sum({R.money()}) AS DECIMAL(22,2)) AS total_sales,
  min({R.visit_time()}) AS first_visit, max({R.visit_time()}) AS last_visit
FROM visit_facts WHERE user_id IS NOT NULL GROUP BY user_id"""

PLACES_VISITED_BY_DINER_SQL = f"""
SELECT place_id, count(*) AS visits, max({R.visit_time()}) AS last_visit
FROM visit_facts WHERE user_id = $user AND place_id IS NOT NULL GROUP BY place_id"""
