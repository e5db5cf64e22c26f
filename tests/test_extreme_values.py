"""Amounts and ratings of any size, against Python's exact fractions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

from pyspark.sql import functions as F

from tests.fixtures import LOADED, golden_star
from visit_analytics.functions import mean_of_total, rated_count, rating_total
from visit_analytics.operators import ratings, sales, summaries
from visit_analytics.schema import VISIT_FACTS


def visit(place: str, rating: str | None, amount: float | None, time: str = "2020-05-10 08:00:00") -> tuple:
    return ("U1", place, rating, rating, rating, amount, time, "2020-05-10", LOADED)


def test_large_amounts_count(spark):
    visits = spark.createDataFrame(
        [visit("P1", "1", 1e10), visit("P1", "1", 0.25), visit("P1", "1", None), visit("P2", "1", 1e30), visit("P3", "1", -2e12)], VISIT_FACTS
    )
    totals = {r.place_id: r.total_sales for r in sales.place_sales_in_period(visits, "2020-05-10", "2020-05-10").collect()}
    # A float holds 2e12 as 1999999991808; no total can hold 1e30.
    assert totals == {"P1": Decimal("10000000000.25"), "P2": None, "P3": Decimal("-1999999991808.00")}
    restaurants = golden_star(spark).restaurants
    daily = {r.cuisine: r.total_sales for r in sales.cuisine_daily_sales(restaurants, visits).collect()}
    assert daily["Bar"] == Decimal("10000000000.25") and daily["Mexican"] == Decimal("-1989999991807.75")
    assert summaries.diner_visit_summary(visits).first().total_sales == Decimal("-1989999991807.75")


def half_up(x: Fraction) -> float:
    with localcontext() as exact:
        exact.prec = 80
        size = (Decimal(abs(x).numerator) / Decimal(abs(x).denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return float(size if x >= 0 else -size)


def test_means_of_any_ratings(spark):
    rng = random.Random(8)
    cases = [["1e20"], ["0.0049999999999999"], ["0.005"], ["-0.005"], ["-0.0049999999999999"], ["2", "-0.5", "x", None, ""], ["1e20", "1", "-1e20"],
             ["123456789012345678.125"], ["999999999999.995"], ["1e-30", "0.01"], ["-3", "-4.015"]]
    cases += [[f"{rng.uniform(-5, 5):.{rng.randint(0, 20)}f}" for _ in range(rng.randint(1, 9))] for _ in range(80)]
    rows = [(k, r) for k, case in enumerate(cases) for r in case]
    df = spark.createDataFrame(rows, "k int, r string").groupBy("k").agg(rating_total("r").alias("t"), rated_count("r").alias("n"))
    got = {r.k: r.m for r in df.select("k", mean_of_total(F.col("t"), F.col("n")).alias("m")).collect()}
    for k, case in enumerate(cases):
        values = [Fraction(r) for r in case if r not in ("x", None, "")]
        assert got[k] == half_up(sum(values) / len(values)), case


def test_rating_reports_read_extreme_ratings(spark):
    visits = spark.createDataFrame([visit("P1", "1e20", 1.0), visit("P2", "0.0049999999999999", 1.0), visit("P3", "?", 1.0)], VISIT_FACTS)
    assert {r.place_id: (r.rated, r.avg_rating) for r in ratings.avg_rating_by_place(visits).collect()} == {
        "P1": (1, 1e20), "P2": (1, 0.0), "P3": (0, None)}
