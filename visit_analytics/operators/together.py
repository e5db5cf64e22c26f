"""Restaurants that share diners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A diner's places are paired in slices of about this many, each pair of slices by itself.
SLICE_PLACES = 200


def shared_diners(visited: DataFrame, slice_places: int = SLICE_PLACES) -> DataFrame:
    """(place_a, place_b, shared) for every two places, a before b, of distinct (user_id, place_id) rows.

    A diner of very many places has a number of pairs that no single task should
    make. So the diner's places are dealt to slices, and each two slices meet
    under a key of their own.
    """
    sizes = visited.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / slice_places).cast("int").alias("slices"))
    dealt = visited.join(sizes, "user_id").withColumn("own", F.pmod(F.xxhash64("place_id"), F.col("slices")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    met = dealt.select("user_id", "place_id", "own", other).select(
        "user_id", "place_id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    key = ["user_id", "low", "high"]
    a = met.where("own = low").select(*key, F.col("place_id").alias("x"))
    b = met.where("own = high").select(*key, F.col("place_id").alias("y"))
    # Within one slice every pair meets in both orders, between two slices in one.
    pairs = a.join(b, key).where((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
    return pairs.groupBy(F.least("x", "y").alias("place_a"), F.greatest("x", "y").alias("place_b")).agg(F.count(F.lit(1)).alias("shared"))


def also_visited_places(visits: DataFrame, n: int, slice_places: int = SLICE_PLACES) -> DataFrame:
    """For each place the ``n`` other places that most of its diners also visited, on any days.

    Ties go to the smaller key. ``share`` is the part of the place's diners who visited both.
    """
    visited = visits.where("user_id is not null and place_id is not null").select("user_id", "place_id").distinct()
    shared = shared_diners(visited, slice_places)
    # Each counted pair is turned round here, so that the pairs are made and counted only once.
    both = shared.select(F.inline(F.array(
        F.struct(F.col("place_a").alias("place_id"), F.col("place_b").alias("other_place_id"), "shared"),
        F.struct(F.col("place_b").alias("place_id"), F.col("place_a").alias("other_place_id"), "shared"),
    )))
    order = Window.partitionBy("place_id").orderBy(F.desc("shared"), "other_place_id")
    top = both.withColumn("pair_rank", F.row_number().over(order)).where(F.col("pair_rank") <= n)
    diners = visited.groupBy("place_id").agg(F.count(F.lit(1)).alias("diners"))
    return top.join(diners, "place_id").select(
        "place_id", "other_place_id", F.col("shared").alias("shared_diners"), (F.col("shared") / F.col("diners")).alias("share"), "pair_rank"
    )


# Reference SQL (DuckDB), used by the test suite. Parameter: $n.
ALSO_VISITED_PLACES_SQL = """
WITH v AS (SELECT DISTINCT user_id, place_id FROM regular_visits WHERE user_id IS NOT NULL AND place_id IS NOT NULL),
s AS (
  SELECT a.place_id, b.place_id AS other_place_id, count(*) AS shared_diners
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.place_id <> b.place_id GROUP BY 1, 2),
d AS (SELECT place_id, count(*) AS diners FROM v GROUP BY 1)
SELECT place_id, other_place_id, shared_diners, shared_diners / diners AS share,
  CAST(row_number() OVER (PARTITION BY place_id ORDER BY shared_diners DESC, other_place_id) AS INTEGER) AS pair_rank
FROM s JOIN d USING (place_id) QUALIFY pair_rank <= $n"""
