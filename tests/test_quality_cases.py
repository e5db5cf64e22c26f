"""Typed readings and quality reports on hand-made odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from visit_analytics.operators import cuisines, quality, recommend
from visit_analytics.schema import DINER_PROFILES, PROFILE_ATTRIBUTES, RESTAURANT_PROFILES, VISIT_FACTS

L = dt.datetime(2024, 1, 3, 1, 0)


def visits(spark, rows):
    full = [
        (u, p, r, r, r, a, d, d[:10] if d else None, l or L)
        for u, p, r, a, d, l in rows
    ]
    return spark.createDataFrame(full, VISIT_FACTS)


def test_typed_readings(spark):
    df = visits(spark, [
        ("U1", "P1", " 2", 12.345, "2024-01-01T10:00:00.75", None),
        ("U1", "P1", "1.0", 9999.99, "2024-01-01", None),
        ("U1", "P1", "?", -3.0, "0000-00-00 00:00:00", None),
        ("U1", "P1", "", None, "31/12/2024 20:15", None),
        ("U1", "P1", None, 0.0, "2024-02-30 10:00:00", None),
    ])
    got = [tuple(r) for r in quality.typed_visits(df).collect()]
    assert [g[2] for g in got] == [2.0, 1.0, None, None, None]
    assert [None if g[5] is None else str(g[5]) for g in got] == ["12.35", "9999.99", "-3.00", None, "0.00"]
    assert [g[6] for g in got] == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1), None, None, None]
    assert [None if g[7] is None else str(g[7]) for g in got] == ["2024-01-01", "2024-01-01", None, None, None]


def test_reasons_in_order(spark):
    df = visits(spark, [
        (" ", None, "x", -1.0, "N/A", None),
        ("U1", "P1", "2", 1.0, "2024-01-01 10:00:00", None),
        ("U1", "P1", "2", None, "2024-01-01 10:00:00", None),
    ])
    got = sorted(tuple(r.reasons) for r in quality.quarantine_bad_visits(df).collect())
    assert got == [("bad_amount",), ("no_user", "no_place", "bad_rating", "bad_time", "bad_amount")]


def test_orphans_compare_keys_exactly(spark):
    places = spark.createDataFrame([("P7", ["A"], None, None, None, L)], RESTAURANT_PROFILES)
    df = visits(spark, [
        ("U1", "P7", "1", 1.0, "2024-01-01", None),
        ("U1", "p7", "1", 1.004, "2024-01-01", None),
        ("U1", "P7 ", "1", None, "2024-01-01", None),
        ("U1", None, "1", 1.0, "2024-01-01", None),
    ])
    got = {r.place_id: (r.visits, None if r.total_sales is None else str(r.total_sales)) for r in quality.orphan_visits(df, places).collect()}
    assert got == {"p7": (1, "1.00"), "P7 ": (1, None)}


def test_late_rows_use_the_utc_load_date(spark):
    df = visits(spark, [
        ("U1", "P1", "1", 1.0, "2024-01-01 10:00:00", dt.datetime(2024, 1, 2, 23, 59)),
        ("U1", "P1", "1", 1.0, "2024-01-01 11:00:00", dt.datetime(2024, 1, 3, 0, 1)),
        ("U1", "P1", "1", 1.0, "2024-01-01 11:00:00", dt.datetime(2024, 1, 3, 0, 1)),
        ("U1", "P1", "1", 1.0, "junk", dt.datetime(2024, 3, 1)),
    ])
    assert [tuple(r) for r in quality.late_visits(df).collect()] == [(dt.date(2024, 1, 1), 2, 2)]


def test_duplicate_keys_count_distinct_rows(spark):
    places = spark.createDataFrame([
        ("P1", ["A", "B"], None, None, None, L),
        ("P1", ["B", "A"], None, None, None, L),
        ("P1", ["A", "B"], None, None, None, L),
        (None, None, None, None, None, L),
        (None, None, None, None, None, L),
        ("P2", ["A"], None, None, None, L),
    ], RESTAURANT_PROFILES)
    diners = spark.createDataFrame([("U1", *[None] * len(PROFILE_ATTRIBUTES), None, None, L)], DINER_PROFILES)
    got = sorted((r.key or "", r.rows, r.distinct_rows) for r in quality.duplicate_profile_keys(places, diners).collect())
    assert got == [("", 2, 1), ("P1", 3, 2)]


def test_label_variants_and_first_favourites(spark):
    places = spark.createDataFrame([
        ("P1", ["Mexican", "Poké"], None, None, None, L),
        ("P2", ["mexican ", None], None, None, None, L),
        ("P3", ["Thai"], None, None, None, L),
    ], RESTAURANT_PROFILES)
    diners = spark.createDataFrame([
        (u, *[None] * len(PROFILE_ATTRIBUTES), None, f, L)
        for u, f in [("U1", ["POKÉ"]), ("U1", ["Bar"]), ("U2", [None, "Thai"]), ("U3", []), ("U4", None)]
    ], DINER_PROFILES)
    got = sorted(tuple(r) for r in cuisines.cuisine_label_variants(places, diners).collect())
    assert got == [
        ("mexican", "Mexican", 1, 0), ("mexican", "mexican ", 1, 0),
        ("poké", "POKÉ", 0, 1), ("poké", "Poké", 1, 0),
    ]
    favs = {r.user_id: (r.fav_cuisine, r.has_list) for r in recommend.first_favourite_cuisine(diners).collect()}
    assert favs == {"U1": ("Bar", True), "U2": (None, True), "U3": (None, False), "U4": (None, False)}


def test_means_are_exact_for_any_rating(spark):
    from visit_analytics.operators import ratings

    texts = {
        "P1": ["99999999999"] * 120, "P2": ["1"], "P3": ["1000000000000"], "P4": ["0.0049999"], "P5": ["0.005"],
        "P6": ["-1.005", "-1.005"], "P7": ["?", None], "P8": ["1", "1e3", "0.00001"], "P9": ["1", "2", "2"],
    }
    df = visits(spark, [("U1", p, r, 1.0, "2024-01-01", None) for p, rs in texts.items() for r in rs])
    got = {r.place_id: (r.rated, r.avg_rating) for r in ratings.avg_rating_by_place(df).collect()}
    assert got == {
        "P1": (120, 99999999999.0), "P2": (1, 1.0), "P3": (1, 1e12), "P4": (1, 0.0), "P5": (1, 0.01),
        "P6": (2, -1.01), "P7": (0, None), "P8": (3, 333.67), "P9": (3, 1.67),
    }
    summary = {r.place_id: r.avg_food for r in ratings.restaurant_rating_summary(df).collect()}
    assert summary == {p: mean for p, (_, mean) in got.items()}


def test_quarantine_tables_hold_the_whole_input_once(spark, scratch_dir):
    rows = [("U1", "P1", "1", 1.0, "2024-01-01", None)] * 2 + [("", "P1", "?", 1.0, "", None), ("U2", "P1", "1", -1.0, "junk", None)]
    df = visits(spark, rows)
    good, failing = quality.write_quarantine(df, scratch_dir)
    assert good.count() == 2 and sorted(map(len, (r.reasons for r in failing.collect()))) == [2, 3]
    together = good.union(failing.drop("reasons"))
    assert sorted(map(repr, together.collect())) == sorted(map(repr, df.collect()))
    with pytest.raises(Exception):
        quality.write_quarantine(df, scratch_dir)
    assert good.count() == 2
