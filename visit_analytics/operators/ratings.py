"""Mean ratings per restaurant, and rating rankings within cuisines.

Means are exact: ratings are summed as decimals and divided with integer
arithmetic, then rounded half up to two decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visit_analytics.functions import mean_of_total, money_sum, rated_count, rating_mean, rating_total
from visit_analytics.functions import reference_sql as R
from visit_analytics.operators.cuisines import place_cuisines


def place_rating_sums(visits: DataFrame) -> DataFrame:
    """(place_id, rated, total): exact rating count and sum per visited place.

    Sums and counts merge by addition, so this rollup can be stored and
    read instead of the fact when only place scores are needed.
    """
    return (
        visits.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(rated_count("rest_rating").alias("rated"), rating_total("rest_rating").alias("total"))
    )


def scores_from_sums(sums: DataFrame) -> DataFrame:
    """(place_id, rated, avg_rating) from a rating-sum rollup."""
    return sums.select("place_id", "rated", mean_of_total(F.col("total"), F.col("rated")).alias("avg_rating"))


def place_scores(visits: DataFrame) -> DataFrame:
    """(place_id, rated, avg_rating) for every visited non-NULL place, all users and days."""
    return scores_from_sums(place_rating_sums(visits))


def avg_rating_by_place(visits: DataFrame) -> DataFrame:
    """Mean restaurant rating per place, rounded half up; NULL when nothing is rated."""
    return place_scores(visits)


def restaurant_rating_summary(visits: DataFrame) -> DataFrame:
    """Per place: visits, the three mean ratings and total sales over all time."""
    return (
        visits.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            rating_mean("rest_rating").alias("avg_rest"),
            rating_mean("food_rating").alias("avg_food"),
            rating_mean("service_rating").alias("avg_service"),
            money_sum().alias("total_sales"),
        )
    )


def cuisine_rating_ranking(restaurants: DataFrame, visits: DataFrame, n: int) -> DataFrame:
    """Places among the n highest distinct scores of each of their cuisines."""
    scored = place_scores(visits).where(F.col("avg_rating").isNotNull())
    ranked = scored.join(place_cuisines(restaurants), "place_id")
    w = Window.partitionBy("cuisine").orderBy(F.col("avg_rating").desc())
    return ranked.select(
        "cuisine", "place_id", "avg_rating", F.dense_rank().over(w).alias("rating_rank")
    ).where(F.col("rating_rank") <= n)


# Reference SQL (DuckDB), used by the test suite. Parameter: $n.
def _mean_sql(c: str) -> str:
    return R.round2_units(f"sum({R.rating_units(c)})", f"count({R.rating_units(c)})", 1000000)


PLACE_SCORES_SQL = f"""
SELECT place_id, count({R.rating_units("rest_rating")}) AS rated,
  {_mean_sql("rest_rating")} AS avg_rating
FROM visit_facts WHERE place_id IS NOT NULL GROUP BY place_id"""

AVG_RATING_BY_PLACE_SQL = PLACE_SCORES_SQL

RESTAURANT_RATING_SUMMARY_SQL = f"""
SELECT place_id, count(*) AS visits, {_mean_sql("rest_rating")} AS avg_rest,
  {_mean_sql("food_rating")} AS avg_food, {_mean_sql("service_rating")} AS avg_service,
  CAST(sum({R.money()}) AS DECIMAL(22,2)) AS total_sales
FROM visit_facts WHERE place_id IS NOT NULL GROUP BY place_id"""

CUISINE_RATING_RANKING_SQL = f"""
WITH s AS ({PLACE_SCORES_SQL}),
r AS (
  SELECT pc.cuisine, s.place_id, s.avg_rating,
    CAST(dense_rank() OVER (PARTITION BY pc.cuisine ORDER BY s.avg_rating DESC) AS INTEGER)
      AS rating_rank
  FROM s JOIN ({R.PLACE_CUISINES}) pc ON s.place_id = pc.place_id
  WHERE s.avg_rating IS NOT NULL)
SELECT * FROM r WHERE rating_rank <= $n"""
