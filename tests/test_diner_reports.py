"""Shared diners, profile history, opening hours and segments against direct definitions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

from tests.fixtures import LOADED
from visit_analytics.operators import history, open_hours, segments, together
from visit_analytics.schema import DINER_COLUMNS, DINER_PROFILES, PROFILE_ATTRIBUTES, RESTAURANT_PROFILES, VISIT_FACTS


def visit(user: str | None, place: str | None, time: str | None = None, rating: str | None = "1", amount: float | None = 1.0) -> tuple:
    return (user, place, rating, rating, rating, amount, time, time and time[:10], LOADED)


def test_shared_diners_equal_all_pairs(spark):
    rng = random.Random(3)
    seen = {(rng.choice([*"abcdefgh", None]), rng.choice([*(f"P{k}" for k in range(30)), "p1", "P1 ", None])) for _ in range(150)}
    # One diner who has been everywhere.
    seen |= {("all", f"P{k}") for k in range(90)}
    df = spark.createDataFrame([visit(u, p) for u, p in seen] * 2, VISIT_FACTS)
    diners = defaultdict(set)
    for u, p in seen:
        if u is not None and p is not None:
            diners[p].add(u)
    everything = {(p, q): len(diners[p] & diners[q]) for p, q in itertools.permutations(diners, 2) if diners[p] & diners[q]}
    for slices in (7, 200):
        got = together.also_visited_places(df, 10**6, slices).collect()
        assert {(r.place_id, r.other_place_id): r.shared_diners for r in got} == everything
        assert len(got) == len(everything) and all(r.share == r.shared_diners / len(diners[r.place_id]) for r in got)
    top = together.also_visited_places(df, 2).collect()
    for p in diners:
        best = sorted((-n, q) for (a, q), n in everything.items() if a == p)[:2]
        assert sorted((r.pair_rank, r.other_place_id) for r in top if r.place_id == p) == [(k, q) for k, (_, q) in enumerate(best, 1)]


def test_a_diner_of_many_places_gives_every_pair_once(spark):
    visited = spark.createDataFrame([("all", f"P{k}") for k in range(1000)], "user_id string, place_id string")
    pairs = together.shared_diners(visited, 50)
    assert pairs.count() == 1000 * 999 // 2 and pairs.where("shared <> 1 or place_a >= place_b").count() == 0


def test_pairs_of_places_are_made_once(spark):
    df = spark.createDataFrame([visit("u", "p"), visit("u", "q")], VISIT_FACTS)
    plan = together.also_visited_places(df, 2)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Join Inner.*low#.*high#", plan)) == 1


def test_profile_versions(spark):
    def line(user, file, no, budget, fav=("a",)):
        row = dict.fromkeys(DINER_COLUMNS) | {"user_id": user, "budget": budget, "fav_cuisines": None if fav is None else list(fav)}
        return (*(row[c] for c in DINER_COLUMNS), file, no)

    fields = ", ".join(f"{c} {'array<string>' if c in ('payment_methods', 'fav_cuisines') else 'string'}" for c in DINER_COLUMNS)
    lines = [
        line("u", "f1", 1, "low"), line("u", "f1", 2, "mid"), line("u", "f2", 5, "mid"), line("u", "f4", 1, None), line("u", "f5", 1, None),
        line("u", "f6", 9, "mid"), line("u", "f6", 3, "low"), line("u", "f7", 1, "mid", None), line("u", "f8", 1, "mid", ()), line("u", "f9", 1, "mid", (None,)),
        line(None, "f1", 1, "x"), line(None, "f2", 1, "y"), line("U", "f2", 1, "x"),
    ]
    got = history.diner_profile_history(spark.createDataFrame(lines, f"{fields}, feed_file string, line_no long")).collect()
    assert sorted((r.user_id or "", r.version, r.budget or "", r.valid_from, r.valid_to or "") for r in got) == [
        ("", 1, "x", "f1", "f2"), ("", 2, "y", "f2", ""), ("U", 1, "x", "f2", ""),
        ("u", 1, "mid", "f1", "f4"), ("u", 2, "", "f4", "f6"), ("u", 3, "mid", "f6", "f7"), ("u", 4, "mid", "f7", "f8"),
        ("u", 5, "mid", "f8", "f9"), ("u", 6, "mid", "f9", ""),
    ]


def open_minutes(entries: list[tuple[str | None, str | None] | None]) -> set[int]:
    minutes = set()
    for entry in entries or []:
        for hours in (entry and entry[0] or "").split(";"):
            for day in (entry and entry[1] or "").split(";"):
                if not re.fullmatch("([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]", hours) or day not in open_hours.DAYS:
                    continue
                a, b = (int(x[:2]) * 60 + int(x[3:]) for x in hours.split("-"))
                start = open_hours.DAYS.index(day) * 1440 + a
                minutes |= {m % 10080 for m in range(start, start + (b - a if b > a else b - a + 1440))}
    return minutes


def test_opening_hours_minute_by_minute(spark):
    rng = random.Random(12)
    clock = lambda: f"{rng.randint(0, 23):02}:{rng.choice([0, 1, 30, 59]):02}"

    def entry():
        hours = ";".join(rng.choice([f"{clock()}-{clock()}"] * 8 + ["closed", "8:00-9:00", "", " 10:00-11:00", "24:00-25:00"]) for _ in range(rng.randint(1, 3)))
        days = ";".join(rng.sample([*open_hours.DAYS, "mon", "Funday"], rng.randint(1, 4)))
        return rng.choice([(hours + ";", days + ";")] * 8 + [(None, days), (hours, None), None])

    places = [(f"P{k % 25}", rng.choice([[entry() for _ in range(rng.randint(0, 4))]] * 9 + [None])) for k in range(35)]
    places += [("never", [("closed", "Mon")]), ("always", [("00:00-00:00", ";".join(open_hours.DAYS))]), (None, [("10:00-12:00", "Mon")])]
    start = dt.datetime(2024, 2, 26)
    times = [(p, start + dt.timedelta(seconds=rng.randint(0, 10**6))) for p in [*{p for p, _ in places}, "unknown"] for _ in range(40)]
    text = lambda t: rng.choice([t.isoformat(sep=" "), t.isoformat(), t.isoformat() + ".999"])
    visits = [visit("u", p, text(t)) for p, t in times] + [visit("u", "always", x) for x in ("2024-02-26", "N/A", None, "2024-02-30 10:00:00")]
    restaurants = spark.createDataFrame([(p, None, None, h, None, LOADED) for p, h in places], RESTAURANT_PROFILES)
    minutes: dict = defaultdict(set)
    for p, h in places:
        minutes[p] |= open_minutes(h)
    expected = {}
    for p in {p for p in minutes if p and minutes[p]}:
        own = [t.weekday() * 1440 + t.hour * 60 + t.minute for q, t in times if q == p]
        expected[p] = (len(own), sum(m not in minutes[p] for m in own))
    got = open_hours.visits_outside_open_hours(restaurants, spark.createDataFrame(visits, VISIT_FACTS)).collect()
    assert {r.place_id: (r.visits, r.outside) for r in got} == expected
    for r in open_hours.weekly_hours(restaurants).collect():
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
        assert {m for s in r.spans for m in range(s.start, s.end)} == minutes[r.place_id]


def test_segments_count_each_diner_once(spark):
    def diner(user, **values):
        return (user, *(values.get(a) for a in PROFILE_ATTRIBUTES), None, None, LOADED)

    diners = [diner("a", smoker="yes", budget="low"), diner("a", smoker="yes", budget="high"), diner("b", smoker="yes"), diner(None, smoker="yes"), diner("c", smoker="?")]
    visits = [visit("a", "P", rating=" 2", amount=10.0), visit("a", "P", rating="0.005", amount=None), visit("b", None, rating="x", amount=2.5), visit(None, "P")]
    got = segments.diner_segment_sales(spark.createDataFrame(diners, DINER_PROFILES), spark.createDataFrame(visits, VISIT_FACTS)).collect()
    found = {(r.attribute, r.value): (r.diners, r.visits, r.avg_rest, None if r.total_sales is None else float(r.total_sales)) for r in got}
    assert found == {
        ("smoker", "yes"): (2, 3, 1.0, 12.5), ("smoker", "?"): (1, 0, None, None), ("budget", "low"): (1, 2, 1.0, 10.0), ("budget", "high"): (1, 2, 1.0, 10.0),
    }
    assert Counter(r.attribute for r in got) == {"smoker": 2, "budget": 2}
