"""The standard reports, each a function of (spark, root).

``root`` is a directory holding the stored tables as ``<table>.parquet``.
Each job opens what it needs and runs one operator with the standard report
parameters below; callers wanting other parameters use the operators directly.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visit_analytics.operators import approx, cuisines, gaps, quality, ratings, recommend, sales
from visit_analytics.operators import backtest, forecast, history, learned, merge, open_hours, retention, segments
from visit_analytics.operators import summaries, together
from visit_analytics.plans.questions import QuestionParameters, answer_all_questions, answers_as_rows
from visit_analytics.schema import VISIT_COLUMNS, VISIT_FACTS
from visit_analytics.sources.fs import shared_folder, write_shared
from visit_analytics.sources.tables import (
    open_star_schema,
    read_feed_table,
    read_table,
    sql_over_views,
    star_schema_tables,
    table_path,
)

# Standard report parameters.
PERIOD_START = "2024-06-01"
PERIOD_END = "2024-06-30"
EARLIER_START = "2024-05-01"
EARLIER_END = "2024-05-31"
GAP_DAY = "2024-06-01"
DINER = "U000000002"
FALLBACK_DINER = "U000000005"
TOP_N = 3
RECOMMEND_N = 10
TOP_K_PLACES = 10
FORECAST_DAY = dt.date(2024, 12, 1)


def _visits(spark, root) -> DataFrame:
    return read_table(spark, root, "visit_facts")


def _restaurants(spark, root) -> DataFrame:
    return read_table(spark, root, "restaurant_profiles")


def _diners(spark, root) -> DataFrame:
    return read_table(spark, root, "diner_profiles")


def star_schema_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return star_schema_tables(open_star_schema(spark, root))


# An example of caller SQL over the registered views, with bound parameters.
DAILY_VISITS_QUERY = """
SELECT visit_day, count(*) AS visits, count(DISTINCT user_id) AS diners
FROM visit_facts WHERE visit_day BETWEEN :start AND :end GROUP BY visit_day"""


def daily_visits_via_sql(spark: SparkSession, root: str) -> DataFrame:
    star = open_star_schema(spark, root)
    return sql_over_views(spark, star, DAILY_VISITS_QUERY, {"start": PERIOD_START, "end": PERIOD_END})


def first_feed_file(lines: DataFrame):
    """The name of the earliest feed file among landed feed lines, as a scalar subquery."""
    return lines.agg(F.min("feed_file")).scalar()


def dedupe_first_restaurant_file(spark: SparkSession, root: str) -> DataFrame:
    lines = read_feed_table(spark, root, "restaurant_feed")
    return merge.dedupe_feed_batch(lines.where(F.col("feed_file") == first_feed_file(lines)))


def all_questions(spark: SparkSession, root: str) -> DataFrame:
    params = QuestionParameters(PERIOD_START, PERIOD_END, TOP_N, GAP_DAY, DINER, RECOMMEND_N)
    return answers_as_rows(answer_all_questions(open_star_schema(spark, root), params))


def visits_in_period(spark: SparkSession, root: str) -> DataFrame:
    return sales.visits_in_period(_visits(spark, root), PERIOD_START, PERIOD_END)


def explode_cuisines(spark: SparkSession, root: str) -> DataFrame:
    return cuisines.explode_cuisines(_restaurants(spark, root))


def distinct_cuisines(spark: SparkSession, root: str) -> DataFrame:
    return cuisines.distinct_cuisines(_restaurants(spark, root))


def cuisine_label_variants(spark: SparkSession, root: str) -> DataFrame:
    return cuisines.cuisine_label_variants(_restaurants(spark, root), _diners(spark, root))


def place_sales_in_period(spark: SparkSession, root: str) -> DataFrame:
    return sales.place_sales_in_period(_visits(spark, root), PERIOD_START, PERIOD_END)


def cuisine_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    return sales.cuisine_sales_ranking(
        _restaurants(spark, root), _visits(spark, root), PERIOD_START, PERIOD_END
    )


def top_n_by_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_n_by_sales(
        _restaurants(spark, root), _visits(spark, root), PERIOD_START, PERIOD_END, TOP_N
    )


def top_n_by_sales_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_n_by_sales_with_ties(
        _restaurants(spark, root), _visits(spark, root), PERIOD_START, PERIOD_END, TOP_N
    )


def nth_by_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.nth_by_sales(
        _restaurants(spark, root), _visits(spark, root), PERIOD_START, PERIOD_END, TOP_N
    )


def nth_by_sales_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return sales.nth_by_sales_with_ties(
        _restaurants(spark, root), _visits(spark, root), PERIOD_START, PERIOD_END, TOP_N
    )


def top_n_by_sales_per_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_n_by_sales_per_month(_restaurants(spark, root), _visits(spark, root), TOP_N)


def cuisine_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.cuisine_daily_sales(_restaurants(spark, root), _visits(spark, root))


def sales_rank_movement(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_rank_movement(
        _restaurants(spark, root),
        _visits(spark, root),
        EARLIER_START,
        EARLIER_END,
        PERIOD_START,
        PERIOD_END,
    )


def favourite_cuisine_demand(spark: SparkSession, root: str) -> DataFrame:
    return sales.favourite_cuisine_demand(
        _restaurants(spark, root), _diners(spark, root), _visits(spark, root)
    )


def avg_visit_gap(spark: SparkSession, root: str) -> DataFrame:
    return gaps.avg_visit_gap(_visits(spark, root), GAP_DAY)


def avg_visit_gap_rounded(spark: SparkSession, root: str) -> DataFrame:
    return gaps.avg_visit_gap_rounded(_visits(spark, root), GAP_DAY)


def visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    return gaps.visit_gaps(_visits(spark, root), GAP_DAY)


def avg_visit_gap_all_days(spark: SparkSession, root: str) -> DataFrame:
    return gaps.avg_visit_gap_all_days(_visits(spark, root))


def avg_rating_by_place(spark: SparkSession, root: str) -> DataFrame:
    return ratings.avg_rating_by_place(_visits(spark, root))


def restaurant_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return ratings.restaurant_rating_summary(_visits(spark, root))


def cuisine_rating_ranking(spark: SparkSession, root: str) -> DataFrame:
    return ratings.cuisine_rating_ranking(_restaurants(spark, root), _visits(spark, root), TOP_N)


def first_favourite_cuisine(spark: SparkSession, root: str) -> DataFrame:
    return recommend.first_favourite_cuisine(_diners(spark, root))


def _recommend(spark, root, user, exclude_visited, fallback_to_all, n):
    star = open_star_schema(spark, root)
    return recommend.recommend(
        star.restaurants,
        star.diners,
        star.visits,
        user,
        n,
        exclude_visited=exclude_visited,
        fallback_to_all=fallback_to_all,
    )


def recommend_for_diner(spark: SparkSession, root: str) -> DataFrame:
    return _recommend(spark, root, DINER, False, False, RECOMMEND_N)


def recommend_unvisited_for_diner(spark: SparkSession, root: str) -> DataFrame:
    return _recommend(spark, root, DINER, True, False, RECOMMEND_N)


def recommend_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    return _recommend(spark, root, FALLBACK_DINER, False, True, TOP_N)


def recommend_unvisited_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    return _recommend(spark, root, FALLBACK_DINER, True, True, TOP_N)


def recommend_all_diners(spark: SparkSession, root: str) -> DataFrame:
    star = open_star_schema(spark, root)
    return recommend.recommend_all_diners(star.restaurants, star.diners, star.visits, TOP_N)


def recommend_unvisited_all_diners(spark: SparkSession, root: str) -> DataFrame:
    star = open_star_schema(spark, root)
    return recommend.recommend_unvisited_all_diners(
        star.restaurants, star.diners, star.visits, TOP_N
    )


def learned_place_recommendations(spark: SparkSession, root: str) -> DataFrame:
    star = open_star_schema(spark, root)
    sums = write_shared(learned.diner_places(star.visits))
    return learned.learned_place_recommendations(
        star.restaurants, star.diners, star.visits, RECOMMEND_N, sums=sums
    )


def typed_visits(spark: SparkSession, root: str) -> DataFrame:
    return quality.typed_visits(_visits(spark, root))


def quarantine_bad_visits(spark: SparkSession, root: str) -> DataFrame:
    """Write good and failing visits to a new folder and return the failing ones."""
    _, failing = quality.write_quarantine(_visits(spark, root), f"{shared_folder(spark)}/visits-{uuid.uuid4().hex}")
    return failing.select(*VISIT_COLUMNS, "reasons")


def _regular_visits(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(VISIT_FACTS).parquet(table_path(root, "regular_visits"))


def also_visited_places(spark: SparkSession, root: str) -> DataFrame:
    return together.also_visited_places(_regular_visits(spark, root), RECOMMEND_N)


def backtest_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return backtest.backtest_recommendations(
        _restaurants(spark, root), _diners(spark, root), _regular_visits(spark, root), RECOMMEND_N
    )


def diner_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention.diner_retention(_visits(spark, root))


def forecast_place_sales(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_place_sales(_visits(spark, root), FORECAST_DAY)


def diner_profile_history(spark: SparkSession, root: str) -> DataFrame:
    return history.diner_profile_history(read_feed_table(spark, root, "diner_feed"))


def visits_outside_open_hours(spark: SparkSession, root: str) -> DataFrame:
    return open_hours.visits_outside_open_hours(_restaurants(spark, root), _visits(spark, root))


def diner_segment_sales(spark: SparkSession, root: str) -> DataFrame:
    return segments.diner_segment_sales(_diners(spark, root), _visits(spark, root))


def orphan_visits(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_visits(_visits(spark, root), _restaurants(spark, root))


def duplicate_visit_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_visit_rows(_visits(spark, root))


def late_visits(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_visits(_visits(spark, root))


def duplicate_profile_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_profile_keys(_restaurants(spark, root), _diners(spark, root))


def diner_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.diner_visit_summary(_visits(spark, root))


def places_visited_by_diner(spark: SparkSession, root: str) -> DataFrame:
    return summaries.places_visited_by_diner(_visits(spark, root), DINER)


def approx_distinct_visitors_per_place(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_visitors_per_place(_visits(spark, root))


def approx_distinct_diners_per_cuisine(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_diners_per_cuisine(_visits(spark, root), _restaurants(spark, root))


def approx_sales_quantiles_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_sales_quantiles_by_cuisine(_visits(spark, root), _restaurants(spark, root))


def approx_top_places_by_visits(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_places_by_visits(_visits(spark, root), TOP_K_PLACES)


STANDARD_PARAMETERS = {
    "start": PERIOD_START,
    "end": PERIOD_END,
    "start_a": EARLIER_START,
    "end_a": EARLIER_END,
    "day": GAP_DAY,
    "n": TOP_N,
    "k": TOP_K_PLACES,
}


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what each standard job returns, with its parameters filled in.

    Keys are the job function names of this module. Jobs whose answer is an
    estimate, or not fixed, have no entry.
    """
    from visit_analytics.functions.reference_sql import render
    from visit_analytics.operators import approx as A
    from visit_analytics.operators import cuisines as C
    from visit_analytics.operators import gaps as G
    from visit_analytics.operators import quality as Q
    from visit_analytics.operators import ratings as RT
    from visit_analytics.operators import recommend as RC
    from visit_analytics.operators import sales as S
    from visit_analytics.operators import summaries as SM
    from visit_analytics.sources import tables as TB

    p = STANDARD_PARAMETERS
    one = dict(user=DINER, n=RECOMMEND_N)
    fallback = dict(user=FALLBACK_DINER, n=TOP_N)
    templates = {
        "star_schema_row_counts": (TB.STAR_SCHEMA_TABLES_SQL, {}),
        "visits_in_period": (S.VISITS_IN_PERIOD_SQL, p),
        "explode_cuisines": (C.EXPLODE_CUISINES_SQL, {}),
        "distinct_cuisines": (C.DISTINCT_CUISINES_SQL, {}),
        "cuisine_label_variants": (C.CUISINE_LABEL_VARIANTS_SQL, {}),
        "place_sales_in_period": (S.PLACE_SALES_IN_PERIOD_SQL, p),
        "cuisine_sales_ranking": (S.CUISINE_SALES_RANKING_SQL, p),
        "top_n_by_sales": (S.TOP_N_BY_SALES_SQL, p),
        "top_n_by_sales_with_ties": (S.TOP_N_BY_SALES_WITH_TIES_SQL, p),
        "nth_by_sales": (S.NTH_BY_SALES_SQL, p),
        "nth_by_sales_with_ties": (S.NTH_BY_SALES_WITH_TIES_SQL, p),
        "top_n_by_sales_per_month": (S.TOP_N_BY_SALES_PER_MONTH_SQL, p),
        "cuisine_daily_sales": (S.CUISINE_DAILY_SALES_SQL, {}),
        "sales_rank_movement": (S.SALES_RANK_MOVEMENT_SQL, p),
        "favourite_cuisine_demand": (S.FAVOURITE_CUISINE_DEMAND_SQL, {}),
        "avg_visit_gap": (G.AVG_VISIT_GAP_SQL, p),
        "avg_visit_gap_rounded": (G.AVG_VISIT_GAP_ROUNDED_SQL, p),
        "visit_gaps": (G.VISIT_GAPS_SQL, p),
        "avg_visit_gap_all_days": (G.AVG_VISIT_GAP_ALL_DAYS_SQL, {}),
        "avg_rating_by_place": (RT.AVG_RATING_BY_PLACE_SQL, {}),
        "restaurant_rating_summary": (RT.RESTAURANT_RATING_SUMMARY_SQL, {}),
        "cuisine_rating_ranking": (RT.CUISINE_RATING_RANKING_SQL, p),
        "first_favourite_cuisine": (RC.FIRST_FAVOURITE_CUISINE_SQL, {}),
        "recommend_for_diner": (RC.RECOMMEND_SQL, one),
        "recommend_unvisited_for_diner": (RC.RECOMMEND_UNVISITED_SQL, one),
        "recommend_with_fallback": (RC.RECOMMEND_WITH_FALLBACK_SQL, fallback),
        "recommend_unvisited_with_fallback": (RC.RECOMMEND_UNVISITED_WITH_FALLBACK_SQL, fallback),
        "recommend_all_diners": (RC.RECOMMEND_ALL_DINERS_SQL, p),
        "recommend_unvisited_all_diners": (RC.RECOMMEND_UNVISITED_ALL_DINERS_SQL, p),
        "typed_visits": (Q.TYPED_VISITS_SQL, {}),
        "quarantine_bad_visits": (Q.QUARANTINE_BAD_VISITS_SQL, {}),
        "orphan_visits": (Q.ORPHAN_VISITS_SQL, {}),
        "duplicate_visit_rows": (Q.DUPLICATE_VISIT_ROWS_SQL, {}),
        "late_visits": (Q.LATE_VISITS_SQL, {}),
        "duplicate_profile_keys": (Q.DUPLICATE_PROFILE_KEYS_SQL, {}),
        "also_visited_places": (together.ALSO_VISITED_PLACES_SQL, {"n": RECOMMEND_N}),
        "backtest_recommendations": (backtest.BACKTEST_RECOMMENDATIONS_SQL, {"n": RECOMMEND_N}),
        "diner_retention": (retention.DINER_RETENTION_SQL, {}),
        "diner_profile_history": (history.DINER_PROFILE_HISTORY_SQL, {}),
        "diner_segment_sales": (segments.DINER_SEGMENT_SALES_SQL, {}),
        "diner_visit_summary": (SM.DINER_VISIT_SUMMARY_SQL, {}),
        "places_visited_by_diner": (SM.PLACES_VISITED_BY_DINER_SQL, {"user": DINER}),
        "approx_top_places_by_visits": (A.APPROX_TOP_PLACES_BY_VISITS_SQL, p),
    }
    templates["daily_visits_via_sql"] = (_DAILY_VISITS_SQL, p)
    templates["dedupe_first_restaurant_file"] = (
        merge.DEDUPE_FEED_BATCH_SQL.replace(
            "$feed_file", "(SELECT min(feed_file) FROM restaurant_feed)"
        ),
        {},
    )
    out = {}
    for name, (template, params) in templates.items():
        used = {k: v for k, v in params.items() if f"${k}" in template}
        out[name] = render(template, **used)
    return out


_DAILY_VISITS_SQL = """
SELECT visit_day, count(*) AS visits, count(DISTINCT user_id) AS diners
FROM visit_facts WHERE visit_day BETWEEN $start AND $end GROUP BY visit_day"""
