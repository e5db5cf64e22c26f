"""Sales totals and per-cuisine sales rankings.

Plan shape, chosen for a fact with one very hot place: the fact is filtered on
its day partitions, then summed per place with map-side partial aggregation,
so at most one row per place and task crosses the shuffle. Only those per-place
totals are joined to the (place, cuisine) pairs; cuisines never multiply fact
rows. Top-N filters sit directly on the window rank, which Catalyst turns into
a per-partition group limit before the shuffle by cuisine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visit_analytics.functions import day_of, money_sum, money_total
from visit_analytics.functions import reference_sql as R
from visit_analytics.operators.cuisines import distinct_cuisines, place_cuisines
from visit_analytics.operators.ranking import position_within

DateLike = str | dt.date
# Type of an exact money total: what Spark gives for a sum of decimal(12,2).
MONEY_TOTAL = "decimal(22,2)"


def _day_text(d: DateLike) -> str:
    return d.isoformat() if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)).isoformat()


def in_period(start: DateLike, end: DateLike, day_col: str = "visit_day") -> Column:
    """The day text lies in start..end and is a valid date.

    For valid ``yyyy-MM-dd`` text, string order is date order, so the range test
    on the raw column reaches the Parquet reader and prunes day partitions.
    """
    s, e = _day_text(start), _day_text(end)
    c = F.col(day_col)
    return (c >= s) & (c <= e) & day_of(c).isNotNull()


def visits_in_period(visits: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Visit rows whose day lies in start..end inclusive, columns unchanged."""
    return visits.where(in_period(start, end))


def place_sales_in_period(visits: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per non-NULL place: visits in the period and their exact total amount."""
    return (
        visits_in_period(visits, start, end)
        .where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(F.count(F.lit(1)).alias("visits"), money_sum().alias("total_sales"))
    )


def _sales_order() -> list[Column]:
    return [F.col("total_sales").desc_nulls_last(), F.col("place_id").asc()]


def place_cuisine_totals(restaurants: DataFrame, totals: DataFrame, *keys: str) -> DataFrame:
    """Attach each place's cuisines to per-place totals; unknown places drop out."""
    return totals.join(place_cuisines(restaurants), "place_id").select(
        *keys, "place_id", "cuisine", "total_sales"
    )


def cuisine_sales_ranking(
    restaurants: DataFrame, visits: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Every (cuisine, place) with period sales, positioned by total within the cuisine.

    Position: total descending (all-NULL totals last), ties by place_id, from 1.
    """
    totals = place_sales_in_period(visits, start, end)
    ranked = place_cuisine_totals(restaurants, totals)
    ranked = position_within(ranked, "cuisine", "total_sales", "place_id", "sales_rank")
    return ranked.select("place_id", "cuisine", "total_sales", "sales_rank")


def _top_positions(restaurants, visits, start, end) -> DataFrame:
    """Positions for a cut at n: the window is limited per group before its shuffle."""
    totals = place_sales_in_period(visits, start, end)
    ranked = place_cuisine_totals(restaurants, totals)
    w = Window.partitionBy("cuisine").orderBy(*_sales_order())
    return ranked.select(
        "place_id", "cuisine", "total_sales", F.row_number().over(w).alias("sales_rank")
    )


def _dense_sales_rank(restaurants, visits, start, end) -> DataFrame:
    totals = place_sales_in_period(visits, start, end)
    ranked = place_cuisine_totals(restaurants, totals)
    w = Window.partitionBy("cuisine").orderBy(F.col("total_sales").desc_nulls_last())
    return ranked.select(
        "place_id", "cuisine", "total_sales", F.dense_rank().over(w).alias("sales_rank")
    )


def _pad_cuisines(restaurants: DataFrame, picked: DataFrame) -> DataFrame:
    """Left-join picked places onto every served cuisine, so none goes missing."""
    return distinct_cuisines(restaurants).join(
        picked.select("cuisine", "place_id"), "cuisine", "left"
    ).select("cuisine", "place_id")


def top_n_by_sales(
    restaurants: DataFrame, visits: DataFrame, start: DateLike, end: DateLike, n: int
) -> DataFrame:
    """At most n places per cuisine by period sales; empty cuisines give a NULL place."""
    ranked = _top_positions(restaurants, visits, start, end)
    return _pad_cuisines(restaurants, ranked.where(F.col("sales_rank") <= n))


def nth_by_sales(
    restaurants: DataFrame, visits: DataFrame, start: DateLike, end: DateLike, n: int
) -> DataFrame:
    """The place at position n of each cuisine, NULL where there are fewer."""
    ranked = _top_positions(restaurants, visits, start, end)
    return _pad_cuisines(restaurants, ranked.where(F.col("sales_rank") == n))


def top_n_by_sales_with_ties(
    restaurants: DataFrame, visits: DataFrame, start: DateLike, end: DateLike, n: int
) -> DataFrame:
    """Places whose total is among the n highest distinct totals of their cuisine."""
    return _dense_sales_rank(restaurants, visits, start, end).where(F.col("sales_rank") <= n)


def nth_by_sales_with_ties(
    restaurants: DataFrame, visits: DataFrame, start: DateLike, end: DateLike, n: int
) -> DataFrame:
    """Places at the nth highest distinct total of their cuisine."""
    return _dense_sales_rank(restaurants, visits, start, end).where(F.col("sales_rank") == n)


def top_n_by_sales_per_month(restaurants: DataFrame, visits: DataFrame, n: int) -> DataFrame:
    """For every month, places among the n highest distinct totals of each cuisine."""
    day = day_of("visit_day")
    totals = (
        visits.where(day.isNotNull() & F.col("place_id").isNotNull())
        .groupBy(F.date_format(day, "yyyy-MM").alias("month"), "place_id")
        .agg(money_sum().alias("total_sales"))
    )
    ranked = place_cuisine_totals(restaurants, totals, "month")
    w = Window.partitionBy("month", "cuisine").orderBy(F.col("total_sales").desc_nulls_last())
    return ranked.select(
        "month", "place_id", "cuisine", "total_sales", F.dense_rank().over(w).alias("sales_rank")
    ).where(F.col("sales_rank") <= n)


def cuisine_daily_sales(restaurants: DataFrame, visits: DataFrame) -> DataFrame:
    """Per (day, cuisine): visit rows, distinct places and exact total sales.

    Visits are first summed per (place, day); each such row then counts once
    per cuisine of its place, so ``places`` is a plain row count.
    """
    day = day_of("visit_day")
    per_place_day = (
        visits.where(day.isNotNull() & F.col("place_id").isNotNull())
        .groupBy(day.alias("visit_day"), "place_id")
        .agg(F.count(F.lit(1)).alias("visits"), money_sum().alias("sales"))
    )
    return (
        per_place_day.join(place_cuisines(restaurants), "place_id")
        .groupBy("visit_day", "cuisine")
        .agg(
            F.sum("visits").alias("visits"),
            F.count(F.lit(1)).alias("places"),
            money_total("sales").alias("total_sales"),
        )
    )


def sales_rank_movement(
    restaurants: DataFrame,
    visits: DataFrame,
    start_a: DateLike,
    end_a: DateLike,
    start_b: DateLike,
    end_b: DateLike,
) -> DataFrame:
    """Each (cuisine, place) ranked in range A or B with its total and position in both."""
    a = cuisine_sales_ranking(restaurants, visits, start_a, end_a).select(
        "cuisine", "place_id", F.col("total_sales").alias("total_a"), F.col("sales_rank").alias("rank_a")
    )
    b = cuisine_sales_ranking(restaurants, visits, start_b, end_b).select(
        "cuisine", "place_id", F.col("total_sales").alias("total_b"), F.col("sales_rank").alias("rank_b")
    )
    return a.join(b, ["cuisine", "place_id"], "full").select(
        "cuisine", "place_id", "total_a", "rank_a", "total_b", "rank_b"
    )


def favourite_cuisine_demand(
    restaurants: DataFrame, diners: DataFrame, visits: DataFrame
) -> DataFrame:
    """Per label: diners whose first favourite it is, places serving it, all-time sales."""
    from visit_analytics.operators.recommend import diner_favourites

    fans = (
        diner_favourites(diners)
        .where(F.col("fav_cuisine").isNotNull())
        .groupBy(F.col("fav_cuisine").alias("cuisine"))
        .agg(F.count("user_id").alias("fans"))
    )
    serving = place_cuisines(restaurants, keep_null_key=True)
    places = serving.groupBy("cuisine").agg(F.count("place_id").alias("places"))
    place_totals = (
        visits.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(money_sum().alias("sales"))
    )
    sales = (
        place_totals.join(place_cuisines(restaurants), "place_id")
        .groupBy("cuisine")
        .agg(money_total("sales").alias("total_sales"))
    )
    return (
        fans.join(places, "cuisine", "full")
        .join(sales, "cuisine", "left")
        .select(
            "cuisine",
            F.coalesce("fans", F.lit(0)).alias("fans"),
            F.coalesce("places", F.lit(0)).alias("places"),
            "total_sales",
        )
    )


# Reference SQL (DuckDB) for the reports above, used by the test suite.
# Parameters: $start, $end (and $start_a, $end_a for the movement), $n.
_PERIOD_TOTALS = f"""
  SELECT place_id, count(*) AS visits, CAST(sum({R.money()}) AS DECIMAL(22,2)) AS total_sales
  FROM visit_facts
  WHERE {R.day_of()} BETWEEN CAST($start AS DATE) AND CAST($end AS DATE) AND place_id IS NOT NULL
  GROUP BY place_id"""

PLACE_SALES_IN_PERIOD_SQL = _PERIOD_TOTALS

VISITS_IN_PERIOD_SQL = f"""
SELECT * FROM visit_facts
WHERE {R.day_of()} BETWEEN CAST($start AS DATE) AND CAST($end AS DATE)"""

_RANKED = f"""
WITH t AS ({_PERIOD_TOTALS}),
pc AS ({R.PLACE_CUISINES}),
r AS (
  SELECT t.place_id, pc.cuisine, CAST(t.total_sales AS DECIMAL(22,2)) AS total_sales,
    CAST(row_number() OVER (PARTITION BY pc.cuisine
         ORDER BY t.total_sales DESC NULLS LAST, t.place_id) AS INTEGER) AS sales_rank,
    CAST(dense_rank() OVER (PARTITION BY pc.cuisine
         ORDER BY t.total_sales DESC NULLS LAST) AS INTEGER) AS dense_sales_rank
  FROM t JOIN pc ON t.place_id = pc.place_id),
cl AS (SELECT DISTINCT c AS cuisine FROM
  (SELECT unnest(served_cuisines) AS c FROM restaurant_profiles) WHERE c IS NOT NULL)"""

CUISINE_SALES_RANKING_SQL = _RANKED + """
SELECT place_id, cuisine, total_sales, sales_rank FROM r"""

TOP_N_BY_SALES_SQL = _RANKED + """
SELECT cl.cuisine, r.place_id FROM cl LEFT JOIN (SELECT * FROM r WHERE sales_rank <= $n) r
  ON cl.cuisine = r.cuisine"""

NTH_BY_SALES_SQL = _RANKED + """
SELECT cl.cuisine, r.place_id FROM cl LEFT JOIN (SELECT * FROM r WHERE sales_rank = $n) r
  ON cl.cuisine = r.cuisine"""

TOP_N_BY_SALES_WITH_TIES_SQL = _RANKED + """
SELECT place_id, cuisine, total_sales, dense_sales_rank AS sales_rank FROM r
WHERE dense_sales_rank <= $n"""

NTH_BY_SALES_WITH_TIES_SQL = _RANKED + """
SELECT place_id, cuisine, total_sales, dense_sales_rank AS sales_rank FROM r
WHERE dense_sales_rank = $n"""

TOP_N_BY_SALES_PER_MONTH_SQL = f"""
WITH t AS (
  SELECT strftime({R.day_of()}, '%Y-%m') AS month, place_id, sum({R.money()}) AS total_sales
  FROM visit_facts WHERE {R.day_of()} IS NOT NULL AND place_id IS NOT NULL
  GROUP BY 1, 2),
pc AS ({R.PLACE_CUISINES}),
r AS (
  SELECT month, t.place_id, cuisine, CAST(total_sales AS DECIMAL(22,2)) AS total_sales,
    CAST(dense_rank() OVER (PARTITION BY month, cuisine
         ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
  FROM t JOIN pc ON t.place_id = pc.place_id)
SELECT * FROM r WHERE sales_rank <= $n"""

CUISINE_DAILY_SALES_SQL = f"""
WITH v AS (
  SELECT {R.day_of()} AS visit_day, place_id, {R.money()} AS amount
  FROM visit_facts WHERE {R.day_of()} IS NOT NULL AND place_id IS NOT NULL),
pc AS ({R.PLACE_CUISINES})
SELECT visit_day, cuisine, count(*) AS visits, count(DISTINCT v.place_id) AS places,
  CAST(sum(amount) AS DECIMAL(22,2)) AS total_sales
FROM v JOIN pc ON v.place_id = pc.place_id GROUP BY visit_day, cuisine"""

_RANK_IN = f"""
  SELECT pc.cuisine, t.place_id, CAST(t.total_sales AS DECIMAL(22,2)) AS total_sales,
    CAST(row_number() OVER (PARTITION BY pc.cuisine
         ORDER BY t.total_sales DESC NULLS LAST, t.place_id) AS INTEGER) AS sales_rank
  FROM (
    SELECT place_id, sum({R.money()}) AS total_sales FROM visit_facts
    WHERE {R.day_of()} BETWEEN CAST($$S AS DATE) AND CAST($$E AS DATE) AND place_id IS NOT NULL
    GROUP BY place_id) t
  JOIN ({R.PLACE_CUISINES}) pc ON t.place_id = pc.place_id"""

SALES_RANK_MOVEMENT_SQL = f"""
WITH a AS ({_RANK_IN.replace("$$S", "$start_a").replace("$$E", "$end_a")}),
b AS ({_RANK_IN.replace("$$S", "$start").replace("$$E", "$end")})
SELECT coalesce(a.cuisine, b.cuisine) AS cuisine, coalesce(a.place_id, b.place_id) AS place_id,
  a.total_sales AS total_a, a.sales_rank AS rank_a, b.total_sales AS total_b, b.sales_rank AS rank_b
FROM a FULL JOIN b ON a.cuisine = b.cuisine AND a.place_id = b.place_id"""

FAVOURITE_CUISINE_DEMAND_SQL = f"""
WITH f AS (
  SELECT user_id, min(fav_cuisines[1]) AS fav FROM diner_profiles GROUP BY user_id),
fans AS (SELECT fav AS cuisine, count(user_id) AS fans FROM f WHERE fav IS NOT NULL GROUP BY fav),
allpc AS (
  SELECT DISTINCT place_id, c AS cuisine FROM
  (SELECT place_id, unnest(served_cuisines) AS c FROM restaurant_profiles) WHERE c IS NOT NULL),
places AS (SELECT cuisine, count(place_id) AS places FROM allpc GROUP BY cuisine),
sales AS (
  SELECT pc.cuisine, sum({R.money()}) AS total_sales
  FROM visit_facts v JOIN ({R.PLACE_CUISINES}) pc ON v.place_id = pc.place_id
  GROUP BY pc.cuisine),
labels AS (SELECT cuisine FROM fans UNION SELECT cuisine FROM places)
SELECT l.cuisine, coalesce(fans, 0) AS fans, coalesce(places, 0) AS places,
  CAST(total_sales AS DECIMAL(22,2)) AS total_sales
FROM labels l LEFT JOIN fans USING (cuisine) LEFT JOIN places USING (cuisine)
  LEFT JOIN sales USING (cuisine)"""
