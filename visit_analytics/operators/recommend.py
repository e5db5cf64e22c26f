"""Restaurant recommendations from a diner's first favourite cuisine.

A place's score is its exact mean restaurant rating over all visits, rounded
half up to two decimals. Candidates are visited places that serve the
favourite. Ordering: score descending with unscored places last, then place_id.

For one diner, the favourite is a one-row aggregation used as a scalar
subquery inside the plan (evaluated once, no join and no driver round trip). For all
diners, each diner is joined to per-cuisine rank slots instead of to every
place of the cuisine, so no diner-by-place pairs are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visit_analytics.functions import first_favourite
from visit_analytics.functions import reference_sql as R
from visit_analytics.operators.cuisines import place_cuisines
from visit_analytics.operators.ranking import position_within, rows_at_positions
from visit_analytics.operators.ratings import PLACE_SCORES_SQL, place_scores


def _score_order():
    return [F.col("avg_rating").desc_nulls_last(), F.col("place_id").asc()]


def diner_favourites(diners: DataFrame) -> DataFrame:
    """One row per user_id: the favourite as recommendations use it, and has_list.

    The favourite is the first element of fav_cuisines; across repeated rows of
    one user the lowest non-NULL one. has_list is true when some row holds a
    non-empty array, even one starting with NULL.
    """
    return diners.groupBy("user_id").agg(
        F.min(first_favourite()).alias("fav_cuisine"),
        F.coalesce(F.max(F.size("fav_cuisines") > 0), F.lit(False)).alias("has_list"),
    )


def first_favourite_cuisine(diners: DataFrame) -> DataFrame:
    """Each user_id's favourite cuisine as recommendations use it (see ``diner_favourites``)."""
    return diner_favourites(diners)


def _places_with_cuisines(restaurants: DataFrame) -> DataFrame:
    return (
        restaurants.where(F.col("place_id").isNotNull() & (F.size("served_cuisines") > 0))
        .select("place_id")
        .distinct()
    )


def recommend(
    restaurants: DataFrame,
    diners: DataFrame,
    visits: DataFrame,
    user_id: str,
    n: int,
    exclude_visited: bool = False,
    fallback_to_all: bool = False,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Top n places by score in the diner's first favourite cuisine.

    ``exclude_visited`` removes places the diner has visited before the cut.
    ``fallback_to_all`` ranks every visited place with cuisines when the diner
    is unknown or has only NULL or empty favourite lists; otherwise such a
    diner gets no rows. A list starting with NULL matches nothing.
    ``scores`` may supply (place_id, avg_rating) for every visited place, for
    example from a stored rating rollup, instead of aggregating ``visits``.
    """
    # At most one row: the diner's favourite and whether any list is non-empty.
    mine = diner_favourites(diners.where(F.col("user_id") == user_id))
    favourite = mine.select("fav_cuisine").scalar()
    candidates = place_cuisines(restaurants).where(F.col("cuisine") == favourite).select("place_id")
    if fallback_to_all:
        # Disjoint from the above: a favourite exists only when some list is non-empty.
        has_list = mine.where(F.col("has_list")).exists()
        candidates = candidates.unionByName(_places_with_cuisines(restaurants).where(~has_list))
    scores = place_scores(visits) if scores is None else scores.select("place_id", "avg_rating")
    scored = candidates.join(scores, "place_id")
    if exclude_visited:
        visited = visits.where(F.col("user_id") == user_id).select("place_id")
        scored = scored.join(visited, "place_id", "left_anti")
    return scored.orderBy(*_score_order()).limit(n).select("place_id", "avg_rating")


def _cuisine_positions(restaurants: DataFrame, visits: DataFrame, top: int | None = None) -> DataFrame:
    """(cuisine, place_id, avg_rating, position) for visited places of each cuisine.

    With ``top``, only positions 1..top are needed and the window is limited
    per group before its shuffle; otherwise every position is computed
    without putting a whole cuisine in one task.
    """
    ranked = place_cuisines(restaurants).join(place_scores(visits), "place_id").select(
        "cuisine", "place_id", "avg_rating"
    )
    if top is not None:
        w = Window.partitionBy("cuisine").orderBy(*_score_order())
        return ranked.withColumn("position", F.row_number().over(w)).where(F.col("position") <= top)
    return position_within(ranked, "cuisine", "avg_rating", "place_id")


def _fans(diners: DataFrame) -> DataFrame:
    return (
        diner_favourites(diners.where(F.col("user_id").isNotNull()))
        .where(F.col("fav_cuisine").isNotNull())
        .select("user_id", F.col("fav_cuisine").alias("cuisine"))
    )


def recommend_all_diners(
    restaurants: DataFrame, diners: DataFrame, visits: DataFrame, n: int
) -> DataFrame:
    """For every diner with a favourite, the top n places of that cuisine."""
    top = _cuisine_positions(restaurants, visits, top=n)
    return _fans(diners).join(top, "cuisine").select(
        "user_id", "place_id", "avg_rating", F.col("position").cast("int").alias("rec_rank")
    )


def recommend_unvisited_all_diners(
    restaurants: DataFrame, diners: DataFrame, visits: DataFrame, n: int
) -> DataFrame:
    """For every diner with a favourite, the top n places of it the diner never visited.

    A diner who visited v candidates of the cuisine finds the answer within the
    first n + v positions, so each diner is joined to exactly those positions.
    """
    positions = _cuisine_positions(restaurants, visits)
    fans = _fans(diners)
    visited = (
        visits.where(F.col("user_id").isNotNull() & F.col("place_id").isNotNull())
        .select("user_id", "place_id")
        .distinct()
    )
    seen = (
        visited.join(fans, "user_id")
        .join(positions.select("cuisine", "place_id"), ["cuisine", "place_id"])
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("seen"))
    )
    slots = fans.join(seen, "user_id", "left").select(
        "user_id",
        "cuisine",
        F.explode(
            F.sequence(F.lit(1), (F.lit(n) + F.coalesce("seen", F.lit(0))).cast("int"))
        ).alias("position"),
    )
    open_places = rows_at_positions(slots, positions, ["cuisine"], "user_id").join(
        visited, ["user_id", "place_id"], "left_anti"
    )
    w = Window.partitionBy("user_id").orderBy("position")
    return (
        open_places.select(
            "user_id", "place_id", "avg_rating", F.row_number().over(w).alias("rec_rank")
        )
        .where(F.col("rec_rank") <= n)
    )


# Reference SQL (DuckDB), used by the test suite. Parameters: $user, $n.
FIRST_FAVOURITE_CUISINE_SQL = """
SELECT user_id, min(fav_cuisines[1]) AS fav_cuisine,
  coalesce(bool_or(len(fav_cuisines) > 0), false) AS has_list
FROM diner_profiles GROUP BY user_id"""

_ONE_DINER = f"""
WITH f AS (
  SELECT min(fav_cuisines[1]) AS fav, coalesce(bool_or(len(fav_cuisines) > 0), false) AS has_list
  FROM diner_profiles WHERE user_id = $user),
s AS ({PLACE_SCORES_SQL}),
pc AS ({R.PLACE_CUISINES}),
by_fav AS (SELECT DISTINCT pc.place_id FROM pc, f WHERE pc.cuisine = f.fav),
any_cuisine AS (
  SELECT DISTINCT place_id FROM restaurant_profiles, f
  WHERE NOT f.has_list AND place_id IS NOT NULL AND len(served_cuisines) > 0),
seen AS (SELECT DISTINCT place_id FROM visit_facts WHERE user_id = $user AND place_id IS NOT NULL)"""

_CUT = """
ORDER BY avg_rating DESC NULLS LAST, place_id LIMIT $n"""

RECOMMEND_SQL = _ONE_DINER + """
SELECT s.place_id, s.avg_rating FROM s JOIN by_fav USING (place_id)""" + _CUT

RECOMMEND_UNVISITED_SQL = _ONE_DINER + """
SELECT s.place_id, s.avg_rating FROM s JOIN by_fav USING (place_id)
WHERE s.place_id NOT IN (SELECT place_id FROM seen)""" + _CUT

RECOMMEND_WITH_FALLBACK_SQL = _ONE_DINER + """
SELECT s.place_id, s.avg_rating FROM s
JOIN (SELECT place_id FROM by_fav UNION SELECT place_id FROM any_cuisine) c USING (place_id)""" + _CUT

RECOMMEND_UNVISITED_WITH_FALLBACK_SQL = _ONE_DINER + """
SELECT s.place_id, s.avg_rating FROM s
JOIN (SELECT place_id FROM by_fav UNION SELECT place_id FROM any_cuisine) c USING (place_id)
WHERE s.place_id NOT IN (SELECT place_id FROM seen)""" + _CUT

_ALL_DINERS = f"""
WITH fans AS (
  SELECT user_id, min(fav_cuisines[1]) AS fav FROM diner_profiles
  WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(fav_cuisines[1]) IS NOT NULL),
s AS ({PLACE_SCORES_SQL}),
ranked AS (
  SELECT pc.cuisine, s.place_id, s.avg_rating,
    row_number() OVER (PARTITION BY pc.cuisine ORDER BY s.avg_rating DESC NULLS LAST, s.place_id)
      AS pos
  FROM ({R.PLACE_CUISINES}) pc JOIN s ON pc.place_id = s.place_id)"""

RECOMMEND_ALL_DINERS_SQL = _ALL_DINERS + """
SELECT user_id, place_id, avg_rating, CAST(pos AS INTEGER) AS rec_rank
FROM fans JOIN ranked ON fans.fav = ranked.cuisine WHERE pos <= $n"""

RECOMMEND_UNVISITED_ALL_DINERS_SQL = _ALL_DINERS + """,
visited AS (
  SELECT DISTINCT user_id, place_id FROM visit_facts
  WHERE user_id IS NOT NULL AND place_id IS NOT NULL),
open AS (
  SELECT f.user_id, r.place_id, r.avg_rating,
    row_number() OVER (PARTITION BY f.user_id ORDER BY r.pos) AS rec_rank
  FROM fans f JOIN ranked r ON f.fav = r.cuisine
  WHERE NOT EXISTS (
    SELECT 1 FROM visited x WHERE x.user_id = f.user_id AND x.place_id = r.place_id))
SELECT user_id, place_id, avg_rating, CAST(rec_rank AS INTEGER) AS rec_rank
FROM open WHERE rec_rank <= $n"""
