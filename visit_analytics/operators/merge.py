"""Load transforms: de-duplicate a feed batch, flatten visits, upsert a dimension.

All per-key choices are aggregations (``max_by`` / ``any_value``) rather than
windows, so they aggregate partially on the map side: a key repeated on a
third of all lines still costs one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visit_analytics.schema import DINER_COLUMNS, ORIGIN, RESTAURANT_COLUMNS, VISIT_COLUMNS


def latest_per_key(lines: DataFrame, key: str, order: Column | str, columns: list[str]) -> DataFrame:
    """One row per key (NULL is one key): the line with the greatest ``order`` value."""
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("row")
    return lines.groupBy(F.col(key).alias("_key")).agg(latest).select("row.*")


def dedupe_feed_batch(lines: DataFrame) -> DataFrame:
    """One restaurant feed record per place_id of a file, the highest line_no winning."""
    return latest_per_key(lines, "place_id", "line_no", [*RESTAURANT_COLUMNS, "line_no"])


def latest_per_file(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """What each of many files changes: one row per file_no and key, the highest line_no winning."""
    latest = F.max_by(F.struct(*columns, "loaded_at", "file_no"), "line_no").alias("row")
    return lines.groupBy("file_no", F.col(key).alias("_key")).agg(latest).select("row.*")


def apply_changes(current: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The dimension after the files of ``changes``, as merging them one after the other leaves it."""
    latest = latest_per_key(changes, key, "file_no", [*columns, "loaded_at"])
    return upsert(current, latest, key, columns, F.col("loaded_at"))


def latest_across_files(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key over many files, with its origin: greatest feed_file, then highest line_no."""
    return latest_per_key(lines, key, F.struct(*ORIGIN.fieldNames()), [*columns, *ORIGIN.fieldNames()])


def newer_than_stored(batch: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """The batch rows that no stored row of their key with a later feed file and line outdates.

    ``batch`` holds one row per key with its origin; ``current`` is the dimension
    with origins, NULL where a row did not come from a stream.
    """
    origin = F.struct(*ORIGIN.fieldNames())
    stored = (
        current.where(F.col("feed_file").isNotNull())
        .groupBy(F.col(key).alias("_key")).agg(F.max(origin).alias("_origin"))
    )
    outdated = batch[key].eqNullSafe(stored["_key"]) & (F.struct(batch["feed_file"], batch["line_no"]) < stored["_origin"])
    return batch.join(stored, outdated, "left_anti")


def flatten_visits(batch: DataFrame, load_time: dt.datetime | Column) -> DataFrame:
    """One fact row per element of each line's visit array, stamped with the load time.

    NULL or empty arrays give no rows; a NULL element gives one row of NULLs.
    visit_day is the first ten characters of the raw visit time.
    """
    t = load_time if isinstance(load_time, Column) else F.lit(load_time).cast("timestamp")
    v = batch.select("user_id", t.alias("loaded_at"), F.explode("place_interactions").alias("v"))
    return v.select(
        "user_id",
        F.col("v.place_id").alias("place_id"),
        F.col("v.rest_rating").alias("rest_rating"),
        F.col("v.food_rating").alias("food_rating"),
        F.col("v.service_rating").alias("service_rating"),
        F.col("v.sales_amount").alias("sales_amount"),
        F.col("v.visit_date").alias("visit_date"),
        F.substring(F.col("v.visit_date"), 1, 10).alias("visit_day"),
        "loaded_at",
    ).select(*VISIT_COLUMNS)


def upsert(
    current: DataFrame,
    batch: DataFrame,
    key: str,
    columns: list[str],
    load_time: dt.datetime | Column,
) -> DataFrame:
    """The dimension after a batch-wins merge, one row per key (NULL is one key).

    ``batch`` must already hold one row per key. Batch rows replace every
    stored row of their key and are stamped with ``load_time``; each other
    stored key keeps one of its stored rows unchanged. Keys compare exactly.
    Where ``current`` holds the rows' origins, so does the result.
    """
    t = load_time if isinstance(load_time, Column) else F.lit(load_time).cast("timestamp")
    origin = [f for f in ORIGIN.fields if f.name in current.columns]
    # A row without a feed file came from a load that applies whatever was there before.
    known = "feed_file" in batch.columns
    incoming = batch.select(
        *columns, t.alias("loaded_at"),
        *((F.col(f.name) if known else F.lit(None).cast(f.dataType)).alias(f.name) for f in origin),
    )
    keys = batch.select(F.col(key).alias("_batch_key")).distinct()
    kept = current.join(keys, current[key].eqNullSafe(keys["_batch_key"]), "left_anti")
    one_stored = (
        kept.groupBy(F.col(key).alias("_key"))
        .agg(F.any_value(F.struct(*columns, "loaded_at", *(f.name for f in origin))).alias("row"))
        .select("row.*")
    )
    return incoming.unionByName(one_stored)


def upsert_restaurants(
    current: DataFrame, feed_lines: DataFrame, load_time: dt.datetime | Column
) -> DataFrame:
    """Merge one restaurant feed file's lines into the restaurant dimension."""
    batch = dedupe_feed_batch(feed_lines)
    return upsert(current, batch, "place_id", RESTAURANT_COLUMNS, load_time)


def latest_profiles(feed_lines: DataFrame) -> DataFrame:
    """One diner profile per user_id of a file, the highest line_no winning; visits dropped."""
    return latest_per_key(feed_lines, "user_id", "line_no", [*DINER_COLUMNS, "line_no"])


def upsert_diners(current: DataFrame, feed_lines: DataFrame, load_time: dt.datetime | Column) -> DataFrame:
    """Merge one diner feed file's profiles into the diner dimension."""
    return upsert(current, latest_profiles(feed_lines), "user_id", DINER_COLUMNS, load_time)


# Reference SQL (DuckDB) over the landed feed table, used by the test suite.
# Parameter: $feed_file.
DEDUPE_FEED_BATCH_SQL = """
SELECT place_id, served_cuisines, accepted_payments, open_hours, parking_types, line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY line_no DESC) AS rn
  FROM restaurant_feed WHERE feed_file = $feed_file)
WHERE rn = 1"""
