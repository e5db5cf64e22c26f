"""Sketch-based estimates stay within their stated bounds, checked by brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from visit_analytics.functions import amount
from visit_analytics.operators import approx
from visit_analytics.operators.cuisines import place_cuisines
from visit_analytics.sources.tables import open_star_schema


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return open_star_schema(spark, os.path.join(data_dir, "sf0.01"))


def test_distinct_visitors_within_five_percent(star):
    est = {r.place_id: r.visitors for r in approx.approx_distinct_visitors_per_place(star.visits).collect()}
    exact = {
        r.place_id: r.n
        for r in star.visits.where("place_id IS NOT NULL").groupBy("place_id")
        .agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for p, n in exact.items():
        assert abs(est[p] - n) <= 0.05 * n


def test_distinct_diners_per_cuisine_within_five_percent(star):
    est = {(r.month, r.cuisine): r.diners for r in approx.approx_distinct_diners_per_cuisine(star.visits, star.restaurants).collect()}
    day = F.col("visit_day").try_cast("date")
    v = star.visits.where(F.col("visit_day").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & day.isNotNull())
    exact = {
        (r.month, r.cuisine): r.n
        for r in v.join(place_cuisines(star.restaurants), "place_id")
        .groupBy(F.date_format(day, "yyyy-MM").alias("month"), "cuisine")
        .agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(star):
    got = {r.cuisine: (r.p50, r.p90) for r in approx.approx_sales_quantiles_by_cuisine(star.visits, star.restaurants).collect()}
    amounts = (
        star.visits.where("place_id IS NOT NULL")
        .select("place_id", amount().cast("double").alias("a"))
        .where("a IS NOT NULL")
        .join(place_cuisines(star.restaurants), "place_id")
        .groupBy("cuisine")
        .agg(F.sort_array(F.collect_list("a")).alias("xs"))
        .collect()
    )
    assert set(got) == {r.cuisine for r in amounts}
    for r in amounts:
        xs, n = r.xs, len(r.xs)
        for q, value in zip((0.5, 0.9), got[r.cuisine]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks, (r.cuisine, value)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_places_are_the_heaviest(star):
    got = approx.approx_top_places_by_visits(star.visits, 5).collect()
    exact = (
        star.visits.where("place_id IS NOT NULL").groupBy("place_id").count()
        .orderBy(F.desc("count"), "place_id").limit(5).collect()
    )
    assert [(r.place_id, r.visits) for r in got] == [(r.place_id, float(r["count"])) for r in exact]


def test_the_empty_user_id_counts_as_a_diner(spark):
    rows = [("P1", "", "2024-01-01"), ("P1", "U1", "2024-01-01"), ("P2", "", "2024-01-01"), ("P3", None, "2024-01-01")]
    visits = spark.createDataFrame(rows, "place_id string, user_id string, visit_day string")
    got = {r.place_id: round(r.visitors) for r in approx.approx_distinct_visitors_per_place(visits).collect()}
    assert got == {"P1": 2, "P2": 1, "P3": 0}
