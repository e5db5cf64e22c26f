"""Jobs that change the stored star schema of a catalog as a whole: rebuild, erase, repair."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from visit_analytics.operators import repair
from visit_analytics.sources.catalog import StarCatalog
from visit_analytics.sources.fs import write_shared
from visit_analytics.sources.tables import StarSchema


def rebuild(catalog: StarCatalog, restaurant_lines: DataFrame, diner_lines: DataFrame, load_time: dt.datetime | Column) -> StarSchema:
    """Drop the star schema with all its data and fill a new one from the feeds alone."""
    catalog.reset()
    catalog.load_feeds(restaurant_lines, diner_lines, load_time)
    return catalog.star()


def visits_with_profiles(star: StarSchema) -> DataFrame:
    """Every visit with what its diner likes and can spend, and what its restaurant serves; NULLs for unknown keys."""
    diners = star.diners.select("user_id", "fav_cuisines", "budget")
    places = star.restaurants.select("place_id", "served_cuisines")
    visits = star.visits.drop("loaded_at")
    return (
        visits.join(diners, "user_id", "left").join(places, "place_id", "left")
        .select(*visits.columns, "fav_cuisines", "budget", "served_cuisines")
    )


def erase_diners(catalog: StarCatalog, user_ids: Iterable[str] | DataFrame) -> None:
    """Remove diners' profiles and visits, from the tables and from their files.

    Only partitions that hold one of the diners are rewritten. Files of replaced
    partitions still hold them, so these are dropped at once, those of earlier
    changes included; queries that still read such files fail.
    """
    if not isinstance(user_ids, DataFrame):
        user_ids = catalog.spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    erased = user_ids.select("user_id").where("user_id is not null").distinct()
    for table in ("diner_profiles", "visit_facts"):
        parts = catalog.parts_holding(table, catalog.table(table).join(erased, "user_id", "left_semi"))
        catalog.replace(table, parts, catalog.rows_in(table, parts).join(erased, "user_id", "left_anti"))
    catalog.purge_replaced()


def repair_visits(catalog: StarCatalog) -> list:
    """Restore damaged place keys and drop replayed visits; only the days concerned are rewritten, and returned."""
    visits = catalog.table("visit_facts")
    keys = write_shared(repair.damaged_place_keys(visits, catalog.table("restaurant_profiles")))
    repaired = repair.with_repaired_keys(visits, keys)
    replayed = write_shared(repair.replayed_visits(repaired))
    damaged = visits.join(keys, visits["place_id"] == keys["damaged"], "left_semi")
    days = catalog.parts_holding("visit_facts", damaged.select("visit_day").union(repair.replays(repaired, replayed).select("visit_day")))
    kept = repair.without_replays(repair.with_repaired_keys(catalog.rows_in("visit_facts", days), keys), replayed)
    catalog.replace("visit_facts", days, kept)
    return days


# Reference SQL (DuckDB) over the feeds, used by the test suite.
REBUILD_STAR_SCHEMA_SQL = """
WITH d AS (
  SELECT user_id, fav_cuisines, budget FROM diner_feed
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY feed_file DESC, line_no DESC) = 1),
r AS (
  SELECT place_id, served_cuisines FROM restaurant_feed
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY feed_file DESC, line_no DESC) = 1),
v AS (SELECT user_id, unnest(place_interactions) AS v FROM diner_feed)
SELECT v.user_id, v.v.place_id AS place_id, v.v.rest_rating AS rest_rating, v.v.food_rating AS food_rating,
  v.v.service_rating AS service_rating, v.v.sales_amount AS sales_amount, v.v.visit_date AS visit_date,
  substr(v.v.visit_date, 1, 10) AS visit_day, d.fav_cuisines, d.budget, r.served_cuisines
FROM v LEFT JOIN d ON v.user_id = d.user_id LEFT JOIN r ON v.v.place_id = r.place_id"""
