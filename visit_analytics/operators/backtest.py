"""How well past recommendations foretold where diners went next.

Every month is replayed with only what was known before it. Nothing is
recommended row by row: a diner's new place was recommended if at most n - 1 places
of their favourite cuisine that they did not know yet ranked higher. That number
is the place's position among all places of the cuisine, less the places above it
that the diner already knew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visit_analytics.functions import day_of, mean_of_total, rated_count, rating_total
from visit_analytics.functions import reference_sql as R
from visit_analytics.operators.cuisines import place_cuisines
from visit_analytics.operators.ranking import position_within
from visit_analytics.operators.recommend import diner_favourites
from visit_analytics.operators.retention import month_name, month_number


def past_scores(visits: DataFrame, months: DataFrame) -> DataFrame:
    """(month, place_id, avg_rating) for every place visited before each of ``months``.

    ``visits`` has a ``month`` number. Ratings are summed per place and month once,
    and running totals give the mean before every later month.
    """
    monthly = visits.where("place_id is not null").groupBy("place_id", "month").agg(
        rating_total("rest_rating").alias("total"), rated_count("rest_rating").alias("rated")
    )
    so_far = Window.partitionBy("place_id").orderBy("month")
    whole, part = F.sum("total.whole").over(so_far), F.sum("total.fraction").over(so_far)
    total = F.struct(
        (F.col("whole") + F.floor("part")).cast("decimal(38,0)").alias("whole"),
        (F.col("part") - F.floor("part")).cast("decimal(38,26)").alias("fraction"),
    )
    last = months.agg(F.max("month")).scalar()
    # A month's totals hold until the place's next month with visits, that one included.
    until = F.coalesce(F.lead("month").over(so_far), last)
    known = (
        monthly.select("place_id", "month", whole.alias("whole"), part.alias("part"), F.sum("rated").over(so_far).alias("rated"), until.alias("until"))
        .where("until > month")
        .select("place_id", mean_of_total(total, F.col("rated")).alias("avg_rating"), F.explode(F.sequence(F.col("month") + 1, "until")).alias("month"))
    )
    return known.join(months, "month", "left_semi").select("month", "place_id", "avg_rating")


def backtest_recommendations(restaurants: DataFrame, diners: DataFrame, visits: DataFrame, n: int) -> DataFrame:
    """Per month but the first: diners who came and had recommendations, and how many went to one of them.

    Recommended are the ``n`` places of the diner's favourite cuisine with the best
    mean rating so far that the diner had not visited before the month. Visits
    without a readable day are ignored.
    """
    day = day_of()
    dated = visits.where(day.isNotNull()).select("user_id", "place_id", "rest_rating", month_number(day).alias("month"))
    months = dated.select("month").distinct()
    later = months.where(F.col("month") > months.agg(F.min("month")).scalar())

    slot = F.struct("month", "cuisine").alias("slot")
    scored = past_scores(dated, months).join(place_cuisines(restaurants), "place_id").select(slot, "place_id", "avg_rating")
    ranked = position_within(scored, "slot", "avg_rating", "place_id")
    sizes = scored.groupBy("slot").agg(F.count(F.lit(1)).alias("places"))

    favourites = diner_favourites(diners).where("user_id is not null and fav_cuisine is not null")
    active = (
        dated.select("user_id", "month").distinct()
        .join(favourites, "user_id").select("user_id", "month", F.struct("month", F.col("fav_cuisine").alias("cuisine")).alias("slot"))
    )
    first_visits = dated.where("user_id is not null and place_id is not null").groupBy("user_id", "place_id").agg(F.min("month").alias("first"))
    met = (
        active.join(first_visits, "user_id").where("first <= month")
        .join(ranked.select("slot", "place_id", "position"), ["slot", "place_id"])
        .select("user_id", "month", "position", (F.col("first") < F.col("month")).alias("known"))
    )
    above = Window.partitionBy("user_id", "month").orderBy("position")
    judged = met.withColumn("rank", F.col("position") - F.count(F.when(F.col("known"), 1)).over(above))
    per_diner = judged.groupBy("user_id", "month").agg(
        F.count(F.when(F.col("known"), 1)).alias("known"),
        F.coalesce(F.bool_or(~F.col("known") & (F.col("rank") <= n)), F.lit(False)).alias("hit"),
    )
    served = (
        active.join(sizes, "slot").join(per_diner, ["user_id", "month"], "left")
        .where((F.col("places") > F.coalesce("known", F.lit(0))) & F.lit(n > 0))
        .groupBy("month").agg(F.count(F.lit(1)).alias("diners"), F.count(F.when(F.col("hit"), 1)).alias("hits"))
    )
    zero = F.lit(0).cast("bigint")
    counted = later.join(served, "month", "left").select(
        "month", F.coalesce("diners", zero).alias("diners"), F.coalesce("hits", zero).alias("hits")
    )
    rate = F.when(F.col("diners") > 0, F.col("hits") / F.col("diners"))
    return counted.select(month_name(F.col("month")).alias("month"), "diners", "hits", rate.alias("hit_rate"))


# Reference SQL (DuckDB), used by the test suite: recommends place by place. Parameter: $n.
_UNITS = R.rating_units("rest_rating")
BACKTEST_RECOMMENDATIONS_SQL = f"""
WITH v AS (
  SELECT user_id, place_id, rest_rating, strftime({R.day_of()}, '%Y-%m') AS m FROM regular_visits WHERE {R.day_of()} IS NOT NULL),
months AS (SELECT DISTINCT m AS month FROM v WHERE m > (SELECT min(m) FROM v)),
s AS (
  SELECT month, place_id, {R.round2_units(f"sum({_UNITS})", f"count({_UNITS})", 1000000)} AS score
  FROM months JOIN v ON m < month WHERE place_id IS NOT NULL GROUP BY month, place_id),
f AS (SELECT user_id, min(fav_cuisines[1]) AS cuisine FROM diner_profiles GROUP BY user_id),
active AS (SELECT DISTINCT m AS month, user_id, cuisine FROM v JOIN f USING (user_id)),
r AS (
  SELECT a.month, a.user_id, s.place_id,
    row_number() OVER (PARTITION BY a.month, a.user_id ORDER BY score DESC NULLS LAST, s.place_id) AS k
  FROM active a JOIN ({R.PLACE_CUISINES}) pc USING (cuisine) JOIN s ON s.month = a.month AND s.place_id = pc.place_id
  WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.user_id = a.user_id AND v.place_id = s.place_id AND v.m < a.month)),
d AS (
  SELECT r.month, r.user_id, bool_or(v.place_id IS NOT NULL) AS hit
  FROM r LEFT JOIN v ON v.user_id = r.user_id AND v.place_id = r.place_id AND v.m = r.month
  WHERE k <= $n GROUP BY r.month, r.user_id)
SELECT month, count(user_id) AS diners, count(*) FILTER (hit) AS hits,
  CASE WHEN count(user_id) > 0 THEN count(*) FILTER (hit) / count(user_id) END AS hit_rate
FROM months LEFT JOIN d USING (month) GROUP BY month"""
