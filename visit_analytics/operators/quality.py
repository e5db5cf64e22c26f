"""Typing, validation and data-quality reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.functions import amount, day_of, is_blank, money_sum, rating, utc_date, visit_ts
from visit_analytics.functions import reference_sql as R
from visit_analytics.schema import VISIT_COLUMNS

RATING_COLUMNS = ["rest_rating", "food_rating", "service_rating"]
# Reason codes of a failing visit row, in the order they are reported.
REASON_CODES = ["no_user", "no_place", "bad_rating", "bad_time", "bad_amount"]


def typed_visits(visits: DataFrame) -> DataFrame:
    """Visit rows with numeric ratings, decimal money, a timestamp and a date.

    Every row is kept; values that cannot be read become NULL.
    """
    return visits.select(
        "user_id",
        "place_id",
        *[rating(c).alias(c) for c in RATING_COLUMNS],
        amount().alias("sales_amount"),
        visit_ts().alias("visit_ts"),
        day_of("visit_day").alias("visit_date"),
        "loaded_at",
    )


def _checks() -> dict[str, F.Column]:
    bad_rating = F.lit(False)
    for c in RATING_COLUMNS:
        bad_rating = bad_rating | (F.col(c).isNotNull() & rating(c).isNull())
    return {
        "no_user": is_blank("user_id"),
        "no_place": is_blank("place_id"),
        "bad_rating": bad_rating,
        "bad_time": visit_ts().isNull(),
        "bad_amount": F.col("sales_amount").isNull() | (F.col("sales_amount") < 0),
    }


def is_bad_visit() -> F.Column:
    """True when any validation check fails."""
    checks = _checks()
    out = F.lit(False)
    for code in REASON_CODES:
        out = out | checks[code]
    return out


def visit_reasons() -> F.Column:
    """The reason codes that apply to a visit row, in reporting order (empty if none)."""
    checks = _checks()
    joined = F.concat_ws(",", *[F.when(checks[code], F.lit(code)) for code in REASON_CODES])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def split_bad_visits(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, failing rows with their reasons)."""
    bad = visits.where(is_bad_visit()).withColumn("reasons", visit_reasons())
    good = visits.where(~is_bad_visit())
    return good, bad


def quarantine_bad_visits(visits: DataFrame) -> DataFrame:
    """Visit rows failing validation, columns unchanged, with ``reasons``."""
    return split_bad_visits(visits)[1].select(*VISIT_COLUMNS, "reasons")


def write_quarantine(visits: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write good rows to ``folder``/visits and failing rows with reasons to ``folder``/quarantine.

    Returns both tables as written. Each run takes a folder of its own: one that
    holds rows already is refused, so a retry never writes rows twice.
    """
    tables = []
    for name, rows in zip(("visits", "quarantine"), split_bad_visits(visits)):
        rows.write.mode("errorifexists").parquet(f"{folder}/{name}")
        tables.append(visits.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}"))
    return tables[0], tables[1]


def orphan_visits(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Visited place keys with no restaurant profile, with their visits and sales.

    Visits are summed per place first, so only one row per place meets the
    anti join, however hot the place is.
    """
    per_place = (
        visits.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(F.count(F.lit(1)).alias("visits"), money_sum().alias("total_sales"))
    )
    known = restaurants.where(F.col("place_id").isNotNull()).select("place_id").distinct()
    return per_place.join(known, "place_id", "left_anti")


VISIT_IDENTITY = [
    "user_id",
    "place_id",
    "rest_rating",
    "food_rating",
    "service_rating",
    "sales_amount",
    "visit_date",
]


def duplicate_visit_rows(visits: DataFrame) -> DataFrame:
    """Visits held by two or more rows: copies, and how many loads stored them."""
    return (
        visits.groupBy(*VISIT_IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("loaded_at").alias("loads"))
        .where(F.col("copies") >= 2)
    )


def late_visits(visits: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per visit day: rows loaded at least ``late_after_days`` days late, and the longest delay."""
    day = day_of("visit_day")
    delay = F.datediff(utc_date("loaded_at"), day)
    return (
        visits.select(day.alias("visit_day"), delay.alias("delay"))
        .where(F.col("visit_day").isNotNull() & (F.col("delay") >= late_after_days))
        .groupBy("visit_day")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("delay").alias("max_delay_days"))
    )


def _duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(F.lit(table_name).alias("table_name"), "key", "rows", "distinct_rows")
    )


def duplicate_profile_keys(restaurants: DataFrame, diners: DataFrame) -> DataFrame:
    """Keys stored more than once in either dimension, with row and distinct-row counts."""
    return _duplicate_keys(restaurants, "restaurant_profiles", "place_id").unionByName(
        _duplicate_keys(diners, "diner_profiles", "user_id")
    )


# Reference SQL (DuckDB), used by the test suite.
TYPED_VISITS_SQL = f"""
SELECT user_id, place_id, {R.rating("rest_rating")} AS rest_rating,
  {R.rating("food_rating")} AS food_rating, {R.rating("service_rating")} AS service_rating,
  {R.amount()} AS sales_amount, {R.visit_time()} AS visit_ts, {R.day_of()} AS visit_date, loaded_at
FROM visit_facts"""

_BAD_RATING = " OR ".join(
    f"({c} IS NOT NULL AND {R.rating(c)} IS NULL)" for c in RATING_COLUMNS
)

QUARANTINE_BAD_VISITS_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN user_id IS NULL OR trim(user_id) = '' THEN 'no_user' END,
    CASE WHEN place_id IS NULL OR trim(place_id) = '' THEN 'no_place' END,
    CASE WHEN {_BAD_RATING} THEN 'bad_rating' END,
    CASE WHEN {R.visit_time()} IS NULL THEN 'bad_time' END,
    CASE WHEN sales_amount IS NULL OR sales_amount < 0 THEN 'bad_amount' END], lambda x: x IS NOT NULL)
    AS reasons
  FROM visit_facts)
WHERE len(reasons) > 0"""

ORPHAN_VISITS_SQL = f"""
SELECT place_id, count(*) AS visits, CAST(sum({R.money()}) AS DECIMAL(22,2)) AS total_sales
FROM visit_facts
WHERE place_id IS NOT NULL
  AND place_id NOT IN (SELECT place_id FROM restaurant_profiles WHERE place_id IS NOT NULL)
GROUP BY place_id"""

DUPLICATE_VISIT_ROWS_SQL = """
SELECT user_id, place_id, rest_rating, food_rating, service_rating, sales_amount, visit_date,
  count(*) AS copies, count(DISTINCT loaded_at) AS loads
FROM visit_facts
GROUP BY user_id, place_id, rest_rating, food_rating, service_rating, sales_amount, visit_date
HAVING count(*) >= 2"""

LATE_VISITS_SQL = f"""
SELECT visit_day, count(*) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days FROM (
  SELECT {R.day_of()} AS visit_day,
    CAST(timezone('UTC', loaded_at) AS DATE) - {R.day_of()} AS delay
  FROM visit_facts)
WHERE visit_day IS NOT NULL AND delay >= 2 GROUP BY visit_day"""

_DUP_KEYS = """
SELECT '$$T' AS table_name, a.k AS key, a.rows, b.distinct_rows FROM
  (SELECT $$K AS k, count(*) AS rows FROM $$T GROUP BY $$K HAVING count(*) >= 2) a
  JOIN (SELECT $$K AS k, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM $$T) GROUP BY $$K) b
  ON a.k IS NOT DISTINCT FROM b.k"""

DUPLICATE_PROFILE_KEYS_SQL = (
    _DUP_KEYS.replace("$$T", "restaurant_profiles").replace("$$K", "place_id")
    + "\nUNION ALL"
    + _DUP_KEYS.replace("$$T", "diner_profiles").replace("$$K", "user_id")
)
