"""The five questions over the star schema, answered together.

1. The top N restaurants per cuisine by sales in a period.
2. The Nth restaurant per cuisine by sales in a period.
3. Mean hours between consecutive visits of each diner on a day.
4. The top N restaurants by rating in a diner's favourite cuisine.
5. The same, leaving out places the diner has visited.

Each question has a per-position form (unique positions, empty cuisines kept,
fallback to all cuisines for a diner without favourites) and a with-ties form
(dense ranks, no padding, no fallback); ``with_ties`` picks the form.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.operators import gaps, recommend, sales
from visit_analytics.sources.tables import StarSchema


@dataclass(frozen=True)
class QuestionParameters:
    start: str | dt.date
    end: str | dt.date
    n: int
    day: str | dt.date
    user_id: str
    recommend_n: int


def answer_all_questions(
    star: StarSchema, p: QuestionParameters, with_ties: bool = False
) -> dict[str, DataFrame]:
    r, d, v = star.restaurants, star.diners, star.visits
    if with_ties:
        return {
            "top_n_by_sales": sales.top_n_by_sales_with_ties(r, v, p.start, p.end, p.n),
            "nth_by_sales": sales.nth_by_sales_with_ties(r, v, p.start, p.end, p.n),
            "avg_visit_gap": gaps.avg_visit_gap(v, p.day),
            "recommend": recommend.recommend(r, d, v, p.user_id, p.recommend_n),
            "recommend_unvisited": recommend.recommend(
                r, d, v, p.user_id, p.recommend_n, exclude_visited=True
            ),
        }
    return {
        "top_n_by_sales": sales.top_n_by_sales(r, v, p.start, p.end, p.n),
        "nth_by_sales": sales.nth_by_sales(r, v, p.start, p.end, p.n),
        "avg_visit_gap": gaps.avg_visit_gap_rounded(v, p.day),
        "recommend": recommend.recommend(r, d, v, p.user_id, p.recommend_n, fallback_to_all=True),
        "recommend_unvisited": recommend.recommend(
            r, d, v, p.user_id, p.recommend_n, exclude_visited=True, fallback_to_all=True
        ),
    }


def answers_as_rows(answers: dict[str, DataFrame]) -> DataFrame:
    """All answers in one table: the question and each answer row as JSON text."""
    parts = [
        df.select(F.lit(name).alias("question"), F.to_json(F.struct(*df.columns)).alias("answer"))
        for name, df in answers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
