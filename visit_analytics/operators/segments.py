"""Visits, ratings and sales by what diners say about themselves."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.functions import mean_of_total, money_sum, money_total, rated_count, rating_total
from visit_analytics.functions import reference_sql as R

SEGMENT_ATTRIBUTES = [
    "smoker", "drink_level", "dress_preference", "ambience", "transport", "marital_status", "hijos",
    "interest", "personality", "religion", "activity", "budget",
]


def diner_segment_sales(diners: DataFrame, visits: DataFrame) -> DataFrame:
    """Per attribute and value: its diners, their visits, mean restaurant rating and total sales.

    The fact is read once and summed per diner before any attribute is looked at.
    A diner has the values of all their profile rows, each once.
    """
    per_diner = visits.where("user_id is not null").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"), rated_count("rest_rating").alias("rated"),
        rating_total("rest_rating").alias("total"), money_sum().alias("sales"),
    )
    pairs = F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in SEGMENT_ATTRIBUTES))
    segments = (
        diners.where("user_id is not null").select("user_id", F.inline(pairs)).where("value is not null").distinct()
    )
    sums = segments.join(per_diner, "user_id", "left").groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("diners"), F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"),
        F.coalesce(F.sum("rated"), F.lit(0)).alias("rated"),
        F.coalesce(F.sum("total.whole"), F.lit(0)).cast("decimal(38,0)").alias("whole"),
        F.coalesce(F.sum("total.fraction"), F.lit(Decimal(0))).cast("decimal(38,26)").alias("fraction"),
        money_total("sales").alias("total_sales"),
    )
    # Fractions of many diners add up to whole numbers again.
    total = F.struct(
        (F.col("whole") + F.floor("fraction")).cast("decimal(38,0)").alias("whole"),
        (F.col("fraction") - F.floor("fraction")).cast("decimal(38,26)").alias("fraction"),
    )
    return sums.select("attribute", "value", "diners", "visits", mean_of_total(total, F.col("rated")).alias("avg_rest"), "total_sales")


# Reference SQL (DuckDB), used by the test suite.
_UNITS = R.rating_units("rest_rating")
DINER_SEGMENT_SALES_SQL = (
    "WITH s AS (" + " UNION ".join(
        f"SELECT user_id, '{a}' AS attribute, {a} AS value FROM diner_profiles WHERE user_id IS NOT NULL AND {a} IS NOT NULL"
        for a in SEGMENT_ATTRIBUTES
    ) + f""")
SELECT attribute, value, count(DISTINCT s.user_id) AS diners, count(v.user_id) AS visits,
  {R.round2_units(f"sum({_UNITS})", f"count({_UNITS})", 1000000)} AS avg_rest,
  CAST(sum({R.money()}) AS DECIMAL(22,2)) AS total_sales
FROM s LEFT JOIN visit_facts v ON s.user_id = v.user_id GROUP BY attribute, value"""
)
