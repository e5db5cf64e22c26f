"""Repairs of the visit fact: place keys damaged by case or outer spaces, and replayed visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What makes two rows the same visit, whenever they were loaded.
VISIT_IDENTITY = ["user_id", "place_id", "rest_rating", "food_rating", "service_rating", "sales_amount", "visit_date"]


def _plain(key: Column) -> Column:
    return F.lower(F.trim(key))


def damaged_place_keys(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """(damaged, place_id): visited keys without a profile, and the one profile key they stand for.

    They stand for it if both are equal without outer spaces and in lower case.
    A key that could be several profile keys is left out.
    """
    known = restaurants.select("place_id").where("place_id is not null").distinct()
    visited = visits.select("place_id").where("place_id is not null").distinct().join(known, "place_id", "left_anti")
    single = (
        known.groupBy(_plain(F.col("place_id")).alias("plain"))
        .agg(F.min("place_id").alias("place_id"), F.count(F.lit(1)).alias("keys")).where("keys = 1").drop("keys")
    )
    return visited.select(F.col("place_id").alias("damaged"), _plain(F.col("place_id")).alias("plain")).join(single, "plain").drop("plain")


def with_repaired_keys(visits: DataFrame, keys: DataFrame) -> DataFrame:
    """``visits`` with the damaged place keys of ``damaged_place_keys`` replaced."""
    right = keys.withColumnRenamed("place_id", "right_key")
    joined = visits.join(right, visits["place_id"] == right["damaged"], "left")
    repaired = F.coalesce("right_key", visits["place_id"]).alias("place_id")
    return joined.select(*(repaired if c == "place_id" else visits[c] for c in visits.columns))


def replayed_visits(visits: DataFrame) -> DataFrame:
    """The identity and first load time of every visit that a later load stored again."""
    loads = visits.groupBy(*VISIT_IDENTITY).agg(F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"))
    return loads.where("first_load < last_load").drop("last_load")


def _is_replay(visits: DataFrame, replayed: DataFrame) -> Column:
    same = visits["loaded_at"] > replayed["first_load"]
    for c in VISIT_IDENTITY:
        same &= visits[c].eqNullSafe(replayed[c])
    return same


def without_replays(visits: DataFrame, replayed: DataFrame) -> DataFrame:
    """``visits`` without the rows that repeat a visit of an earlier load; copies within a load stay."""
    return visits.join(replayed, _is_replay(visits, replayed), "left_anti")


def replays(visits: DataFrame, replayed: DataFrame) -> DataFrame:
    """The rows that ``without_replays`` drops."""
    return visits.join(replayed, _is_replay(visits, replayed), "left_semi")


# Reference SQL (DuckDB), used by the test suite.
REPAIR_VISIT_FACTS_SQL = """
WITH known AS (SELECT DISTINCT place_id FROM restaurant_profiles WHERE place_id IS NOT NULL),
plain AS (
  SELECT lower(trim(place_id, ' ')) AS plain, min(place_id) AS right_key FROM known
  GROUP BY 1 HAVING count(*) = 1),
v AS (
  SELECT f.user_id,
    CASE WHEN f.place_id IN (SELECT place_id FROM known) THEN f.place_id
      ELSE coalesce(p.right_key, f.place_id) END AS place_id,
    f.* EXCLUDE (user_id, place_id)
  FROM visit_facts f LEFT JOIN plain p ON lower(trim(f.place_id, ' ')) = p.plain),
r AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY user_id, place_id, rest_rating, food_rating,
    service_rating, sales_amount, visit_date) AS first_load
  FROM v)
SELECT * EXCLUDE (first_load) FROM r WHERE loaded_at = first_load"""
