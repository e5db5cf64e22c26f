"""Bounded-error estimates built from mergeable sketches.

Sketches are built per place (or per place and month) with partial
aggregation, and only the sketches are joined to cuisines and merged. A hot
place therefore contributes one small sketch per task, and no fact row is
ever multiplied by the number of cuisines of its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visit_analytics.functions import amount, day_of
from visit_analytics.operators.cuisines import place_cuisines

# HLL with 2^14 buckets: about 0.8% standard error on distinct counts.
HLL_LG_K = 14
# KLL with k = 1000: normalized rank error well under 1%.
KLL_K = 1000


def diner_hash() -> Column:
    """A number per user id: sketches skip empty text, which is an id like any other."""
    return F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))


def approx_distinct_visitors_per_place(visits: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL diners per place."""
    sketches = (
        visits.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(F.hll_sketch_agg(diner_hash(), HLL_LG_K).alias("sketch"))
    )
    return sketches.select(
        "place_id", F.hll_sketch_estimate("sketch").cast("double").alias("visitors")
    )


def approx_distinct_diners_per_cuisine(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Estimated distinct diners per (month, cuisine), merging per-place sketches."""
    day = day_of("visit_day")
    per_place_month = (
        visits.where(day.isNotNull() & F.col("place_id").isNotNull())
        .groupBy(F.date_format(day, "yyyy-MM").alias("month"), "place_id")
        .agg(F.hll_sketch_agg(diner_hash(), HLL_LG_K).alias("sketch"))
    )
    return (
        per_place_month.join(place_cuisines(restaurants), "place_id")
        .groupBy("month", "cuisine")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select("month", "cuisine", F.hll_sketch_estimate("sketch").cast("double").alias("diners"))
    )


def approx_sales_quantiles_by_cuisine(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of visit amounts per cuisine."""
    amt = F.coalesce(amount(), F.col("sales_amount").try_cast("decimal(22,2)")).cast("double")
    per_place = (
        visits.where(F.col("place_id").isNotNull() & amt.isNotNull())
        .groupBy("place_id")
        .agg(F.kll_sketch_agg_double(amt, KLL_K).alias("sketch"))
    )
    merged = (
        per_place.join(place_cuisines(restaurants), "place_id")
        .groupBy("cuisine")
        .agg(F.kll_merge_agg_double("sketch", KLL_K).alias("sketch"))
    )
    return merged.select(
        "cuisine",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.9)).alias("p90"),
    )


def approx_top_places_by_visits(visits: DataFrame, k: int) -> DataFrame:
    """The k most visited places with their visit counts.

    Counting is exact (partial aggregation makes it cheap even for a hot
    place), so the result is within any error bound; ties at the k-th count
    are broken by place_id.
    """
    counts = (
        visits.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(F.count(F.lit(1)).cast("double").alias("visits"))
    )
    return counts.orderBy(F.col("visits").desc(), F.col("place_id")).limit(k)


# Reference SQL (DuckDB) for the exact top-k, used by the test suite. Parameter: $k.
APPROX_TOP_PLACES_BY_VISITS_SQL = """
SELECT place_id, CAST(count(*) AS DOUBLE) AS visits FROM visit_facts
WHERE place_id IS NOT NULL GROUP BY place_id ORDER BY visits DESC, place_id LIMIT $k"""
