"""Hand-checked answers on the small golden star schema."""

from __future__ import annotations

import pytest

from tests.fixtures import golden_star
from visit_analytics.operators import recommend, sales, summaries

START, END, DAY = "2020-05-09", "2020-05-10", "2020-05-10"


@pytest.fixture(scope="module")
def star(spark):
    return golden_star(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_top_n_keeps_empty_cuisines_and_breaks_ties_by_place(star):
    out = sales.top_n_by_sales(star.restaurants, star.visits, START, END, 1)
    assert sorted(out.collect(), key=str) == sorted(
        [("Bar", "P1"), ("Mexican", "P1"), ("Thai", None)], key=str
    )


def test_top_n_with_ties_keeps_every_tied_place(star):
    out = sales.top_n_by_sales_with_ties(star.restaurants, star.visits, START, END, 1)
    assert rows(out.select("place_id", "cuisine", "sales_rank")) == [
        ("P1", "Bar", 1),
        ("P1", "Mexican", 1),
        ("P2", "Mexican", 1),
    ]
    assert {float(r.total_sales) for r in out.collect()} == {50.0}


def test_nth_by_sales(star):
    out = sales.nth_by_sales(star.restaurants, star.visits, START, END, 2)
    assert sorted(out.collect(), key=str) == sorted(
        [("Bar", "P4"), ("Mexican", "P2"), ("Thai", None)], key=str
    )


def test_nth_by_sales_with_ties(star):
    out = sales.nth_by_sales_with_ties(star.restaurants, star.visits, START, END, 2)
    assert rows(out.select("place_id", "cuisine", "sales_rank")) == [("P3", "Mexican", 2), ("P4", "Bar", 2)]


def texts(df):
    """Rows with every value as text, None kept, in order."""
    return sorted((tuple(None if v is None else str(v) for v in r) for r in df.collect()), key=str)


def test_cuisine_daily_sales(star):
    assert texts(sales.cuisine_daily_sales(star.restaurants, star.visits)) == [
        ("2020-05-09", "Mexican", "1", "1", "10.00"),
        ("2020-05-10", "Bar", "3", "2", "90.00"),
        ("2020-05-10", "Mexican", "3", "2", "100.00"),
        ("2020-05-11", "Bar", "1", "1", "99.00"),
        ("2020-05-11", "Mexican", "1", "1", "99.00"),
    ]


def test_favourite_cuisine_demand(star):
    assert texts(sales.favourite_cuisine_demand(star.restaurants, star.diners, star.visits)) == [
        ("Bar", "1", "2", "189.00"),
        ("Korean", "1", "0", None),
        ("Mexican", "1", "3", "209.00"),
        ("Thai", "0", "1", None),
    ]


def test_sales_rank_movement(star):
    out = sales.sales_rank_movement(star.restaurants, star.visits, "2020-05-09", "2020-05-09", "2020-05-10", "2020-05-11")
    assert texts(out) == [
        ("Bar", "P1", None, None, "149.00", "1"),
        ("Bar", "P4", None, None, "40.00", "2"),
        ("Mexican", "P1", None, None, "149.00", "1"),
        ("Mexican", "P2", None, None, "50.00", "2"),
        ("Mexican", "P3", "10.00", "1", None, None),
    ]


def test_top_n_by_sales_per_month(star):
    assert texts(sales.top_n_by_sales_per_month(star.restaurants, star.visits, 2)) == [
        ("2020-05", "P1", "Bar", "149.00", "1"),
        ("2020-05", "P1", "Mexican", "149.00", "1"),
        ("2020-05", "P2", "Mexican", "50.00", "2"),
        ("2020-05", "P4", "Bar", "40.00", "2"),
    ]


def test_diner_visit_summary(star):
    out = summaries.diner_visit_summary(star.visits)
    out = out.withColumns({c: out[c].cast("string") for c in ("first_visit", "last_visit")})
    assert texts(out) == [
        ("U1", "3", "2", "1", "100.00", "2020-05-10 08:00:00", "2020-05-10 15:00:00"),
        ("U2", "3", "3", "3", "149.00", "2020-05-09 23:00:00", "2020-05-11 00:00:00"),
        ("U3", "2", "1", "1", "10.00", "2020-05-10 09:00:00", "2020-05-10 09:00:00"),
        ("U4", "4", "1", "1", "4.00", "2020-05-10 07:00:00", "2020-05-10 07:00:43"),
    ]


def test_nth_is_contained_in_top_n(star):
    top = {tuple(r) for r in sales.top_n_by_sales(star.restaurants, star.visits, START, END, 2).collect()}
    nth = sales.nth_by_sales(star.restaurants, star.visits, START, END, 2).collect()
    assert all(tuple(r) in top for r in nth if r.place_id is not None)


@pytest.mark.parametrize(
    "user,expected",
    [
        ("U1", {"a": [("P3", 2.0), ("P1", 1.67)], "b": [("P3", 2.0), ("P1", 1.67)], "c": [("P3", 2.0)], "d": [("P3", 2.0)]}),
        ("U2", {"a": [("P1", 1.67), ("P4", 0.0)], "b": [("P1", 1.67), ("P4", 0.0)], "c": [], "d": []}),
        ("U3", {"a": [("P3", 2.0), ("P1", 1.67)], "b": [], "c": [("P3", 2.0), ("P1", 1.67)], "d": []}),
        ("U9", {"a": [("P3", 2.0), ("P1", 1.67)], "b": [], "c": [("P3", 2.0), ("P1", 1.67)], "d": []}),
        ("U4", {"a": [], "b": [], "c": [], "d": []}),
    ],
)
def test_recommendations(star, user, expected):
    def run(exclude, fallback):
        df = recommend.recommend(
            star.restaurants, star.diners, star.visits, user, 2,
            exclude_visited=exclude, fallback_to_all=fallback,
        )
        return [tuple(r) for r in df.collect()]

    assert run(False, True) == expected["a"]
    assert run(False, False) == expected["b"]
    assert run(True, True) == expected["c"]
    assert run(True, False) == expected["d"]


def test_all_diner_recommendations_equal_single_diner_results(star):
    every = recommend.recommend_unvisited_all_diners(star.restaurants, star.diners, star.visits, 2)
    for user in ["U1", "U2", "U4"]:
        one = recommend.recommend(star.restaurants, star.diners, star.visits, user, 2, exclude_visited=True)
        mine = sorted((r.rec_rank, r.place_id, r.avg_rating) for r in every.collect() if r.user_id == user)
        assert [(p, s) for _, p, s in mine] == [tuple(r) for r in one.collect()]


def test_all_questions_return_each_operator_answer(star):
    from pyspark.sql import functions as F

    from visit_analytics.plans.questions import QuestionParameters, answer_all_questions, answers_as_rows

    params = QuestionParameters(START, END, 1, DAY, "U1", 2)
    for with_ties in (False, True):
        answers = answer_all_questions(star, params, with_ties=with_ties)
        combined = answers_as_rows(answers).collect()
        for name, df in answers.items():
            want = sorted(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())
            assert sorted(r.answer for r in combined if r.question == name) == want
    assert {r.question for r in combined} == {
        "top_n_by_sales", "nth_by_sales", "avg_visit_gap", "recommend", "recommend_unvisited"
    }
