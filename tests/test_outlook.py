"""The forecast against a direct definition and against what happened, and recommendations replayed by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.test_diner_reports import visit
from visit_analytics.operators import backtest, forecast, retention
from visit_analytics.plans import standard
from visit_analytics.schema import VISIT_FACTS

DAY = dt.date(2024, 12, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_last_four_weeks(spark, data_dir, folder):
    e = forecast.forecast_errors(standard._visits(spark, os.path.join(data_dir, folder)), DAY).first()
    assert e.visits_error <= 0.85 * e.visits_baseline and e.sales_error <= 0.85 * e.sales_baseline


def test_forecast_reads_the_past_only(spark):
    past = [visit("u", "a", "2024-11-01 10:00:00", amount=None), visit(None, "a", "2024-11-30 10:00:00"), visit("u", "b", "2023-11-30 10:00:00")]
    odd = [visit("u", None, "2024-11-01 10:00:00"), visit("u", "c", None), visit("u", "d", "N/A"), visit("u", "e", "2024-12-01 00:00:00")]
    one, two = (
        {r.place_id: (r.expected_visits, r.expected_sales) for r in forecast.forecast_place_sales(spark.createDataFrame(rows, VISIT_FACTS), DAY).collect()}
        for rows in (past, past + odd)
    )
    assert one == two and one.keys() == {"a", "b"} and None not in one["a"] + one["b"]
    days = sum(0.5 ** (k / 365) for k in range(1, 368))
    assert one["a"][0] == pytest.approx(28 * (0.5 ** (30 / 365) + 0.5 ** (1 / 365)) / days)
    assert forecast.forecast_place_sales(spark.createDataFrame([], VISIT_FACTS), DAY).count() == 0


def test_replayed_recommendations(spark):
    places = spark.createDataFrame([(p, ["x"]) for p in "abc"] + [("d", ["y"])], "place_id string, served_cuisines array<string>")
    diners = spark.createDataFrame([("u", ["x"]), ("v", ["x"]), ("w", ["z"]), ("t", None)], "user_id string, fav_cuisines array<string>")
    at = lambda u, p, month, rating="1": visit(u, p, f"2024-{month:02d}-05 10:00:00", rating)
    rows = [at("s", "a", 1, "2"), at("s", "b", 1, "1"), at("u", "a", 1, "2"), at("s", "d", 1)]
    # In February u knows a, so b is the best new place; v is told a but goes to b.
    rows += [at("u", "b", 2), at("v", "b", 2), at("w", "a", 2), at("t", "a", 2)]
    # In April u knows all places rated so far; v is told a and goes there.
    rows += [at("u", "c", 4), at("v", "a", 4), at("v", None, 4)]
    got = backtest.backtest_recommendations(places, diners, spark.createDataFrame(rows, VISIT_FACTS), 1).collect()
    assert sorted(map(tuple, got)) == [("2024-02", 2, 1, 0.5), ("2024-04", 1, 1, 1.0)]


def test_returning_diners(spark):
    rows = [visit("u", "a", "2023-12-31 10:00:00"), visit("u", "a", "2024-02-01 10:00:00", amount=None), visit("v", "a", "2023-12-01 10:00:00"), visit(None, "a", "2024-01-01 10:00:00")]
    got = sorted(map(tuple, retention.diner_retention(spark.createDataFrame(rows, VISIT_FACTS)).collect()))
    assert [r[:5] for r in got] == [("2023-12", 0, 2, 1.0, 2), ("2023-12", 2, 1, 0.5, 1)]
    assert [r[5] and float(r[5]) for r in got] == [2.0, None]
