"""Randomised checks against brute-force Python, plus partitioning invariance."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.fixtures import golden_star
from visit_analytics.functions import round2_ratio
from visit_analytics.operators import sales

SETTINGS = settings(max_examples=8, deadline=None)


def half_up_2(p: int, q: int) -> float:
    return float((Decimal(p) / Decimal(q)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_rounding_is_exact_half_up(spark, pairs):
    # Include exact halves, which doubles cannot hold.
    pairs = pairs + [(2 * q * (k % 10**6) + q, 200 * q) for k, q in pairs[:5] if q < 10**6]
    df = spark.createDataFrame(pairs, "p long, q long")
    got = [r[0] for r in df.select(round2_ratio(F.col("p"), F.col("q"))).collect()]
    assert got == [half_up_2(p, q) for p, q in pairs]


DAY = "2024-03-10"
visit = st.tuples(
    st.sampled_from(["a", "b", "c", None]),
    st.integers(0, 86399),
    st.booleans(),
)


def brute_gaps(visits):
    times = {}
    for user, sec, readable in visits:
        if readable:
            times.setdefault(user, []).append(sec)
    # A diner without a readable time still has a visit on the day.
    once, each = {user: -9994.0 for user, _, _ in visits}, {}
    for user, ts in times.items():
        ts.sort()
        g = [b - a for a, b in zip(ts, ts[1:])]
        if not g:
            once[user] = each[user] = -9994.0
            continue
        once[user] = half_up_2(sum(g), 3600 * len(g))
        cents = [int((Decimal(x) / 36).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for x in g]
        each[user] = half_up_2(sum(cents), 100 * len(g))
    return once, each


def test_results_do_not_depend_on_input_partitioning(spark):
    star = golden_star(spark)
    spread = star.visits.repartition(7, "visit_date")

    def answer(v):
        return sorted(map(repr, sales.cuisine_sales_ranking(star.restaurants, v, "2020-05-09", "2020-05-10").collect()))

    assert answer(star.visits) == answer(spread) == answer(star.visits.coalesce(1))
