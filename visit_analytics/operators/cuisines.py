"""Cuisine labels of restaurants and diners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def place_cuisines(restaurants: DataFrame, keep_null_key: bool = False) -> DataFrame:
    """Distinct (place_id, cuisine) over all profile rows; NULL labels dropped.

    Labels are kept exactly as written. Rows with a NULL key are dropped unless
    ``keep_null_key``; they can never join to a visit anyway.
    """
    df = restaurants.select("place_id", F.explode("served_cuisines").alias("cuisine"))
    df = df.where(F.col("cuisine").isNotNull())
    if not keep_null_key:
        df = df.where(F.col("place_id").isNotNull())
    return df.distinct()


def explode_cuisines(restaurants: DataFrame) -> DataFrame:
    """One row per (place_id, cuisine) served; a NULL place_id is its own group."""
    return place_cuisines(restaurants, keep_null_key=True)


def distinct_cuisines(restaurants: DataFrame) -> DataFrame:
    """Every distinct non-NULL cuisine label of any restaurant row."""
    return (
        restaurants.select(F.explode("served_cuisines").alias("cuisine"))
        .where(F.col("cuisine").isNotNull())
        .distinct()
    )


def label_form(label: F.Column) -> F.Column:
    """A label without outer white space, lower-cased: labels sharing it are variants."""
    return F.lower(F.regexp_replace(label, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def cuisine_label_variants(restaurants: DataFrame, diners: DataFrame) -> DataFrame:
    """Labels that differ from another label only by case or outer spaces.

    Returns form, label, and how many distinct places and diners use the label.
    """
    places = (
        restaurants.select("place_id", F.explode("served_cuisines").alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count_distinct("place_id").alias("places"))
    )
    fans = (
        diners.select("user_id", F.explode("fav_cuisines").alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count_distinct("user_id").alias("diners"))
    )
    labels = places.join(fans, "label", "full").select(
        label_form(F.col("label")).alias("form"),
        "label",
        F.coalesce("places", F.lit(0)).alias("places"),
        F.coalesce("diners", F.lit(0)).alias("diners"),
    )
    per_form = Window.partitionBy("form")
    return (
        labels.withColumn("labels_in_form", F.count(F.lit(1)).over(per_form))
        .where(F.col("labels_in_form") > 1)
        .select("form", "label", "places", "diners")
    )


# Reference SQL (DuckDB) for the reports above, used by the test suite.
EXPLODE_CUISINES_SQL = (
    "SELECT DISTINCT place_id, c AS cuisine FROM "
    "(SELECT place_id, unnest(served_cuisines) AS c FROM restaurant_profiles) WHERE c IS NOT NULL"
)

DISTINCT_CUISINES_SQL = (
    "SELECT DISTINCT c AS cuisine FROM "
    "(SELECT unnest(served_cuisines) AS c FROM restaurant_profiles) WHERE c IS NOT NULL"
)

CUISINE_LABEL_VARIANTS_SQL = r"""
WITH p AS (
  SELECT label, count(DISTINCT place_id) AS places FROM
    (SELECT place_id, unnest(served_cuisines) AS label FROM restaurant_profiles)
  WHERE label IS NOT NULL GROUP BY label),
d AS (
  SELECT label, count(DISTINCT user_id) AS diners FROM
    (SELECT user_id, unnest(fav_cuisines) AS label FROM diner_profiles)
  WHERE label IS NOT NULL GROUP BY label),
l AS (
  SELECT lower(regexp_replace(coalesce(p.label, d.label), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS form,
         coalesce(p.label, d.label) AS label,
         coalesce(places, 0) AS places, coalesce(diners, 0) AS diners
  FROM p FULL JOIN d ON p.label = d.label)
SELECT form, label, places, diners FROM l
WHERE form IN (SELECT form FROM l GROUP BY form HAVING count(*) > 1)
"""
