"""Streaming loads and rollups survive a stop and restart and equal the batch answers.

All feed records below are made up for the test.
"""

from __future__ import annotations

import json
import os

from tests.fixtures import golden_star
from visit_analytics.plans.loads import load_restaurant_file
from visit_analytics.sources.warehouse import Warehouse
from visit_analytics.streaming import feeds as streams

DINER_FILES = {
    "userdetails_2025-01-01_000.json": [
        {"userID": "U1", "budget": "low", "placeInteractionDetails": [
            {"placeID": "P1", "restRating": "2", "salesAmount": 10.0, "visitDate": "2025-01-01 08:00:00"},
            {"placeID": "P1", "restRating": "2", "salesAmount": 10.0, "visitDate": "2025-01-01 09:30:00"}]},
        {"userID": "U2", "placeInteractionDetails": None},
    ],
    "userdetails_2025-01-02_000.json": [
        {"userID": "U1", "budget": "high", "placeInteractionDetails": [
            {"placeID": "P4", "restRating": "1", "salesAmount": 5.5, "visitDate": "2025-01-01 12:00:00"}]},
        {"userID": "U3", "placeInteractionDetails": [
            {"placeID": "P9", "restRating": "1", "salesAmount": None, "visitDate": "junk"}]},
    ],
    "userdetails_2025-01-03_000.json": [
        {"userID": "U1", "budget": "mid", "placeInteractionDetails": [
            {"placeID": "P2", "restRating": "0", "salesAmount": 1.25, "visitDate": "2025-01-02 10:00:00"}]},
    ],
}


def land(folder, files, names):
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            for r in files[name]:
                f.write(json.dumps(r) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def run(query):
    (query[0] if isinstance(query, tuple) else query).awaitTermination()
    return query


def two_runs(scratch, start):
    landing, ck = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    names = sorted(DINER_FILES)
    land(landing, DINER_FILES, names[:2])
    run(start(landing, ck))
    land(landing, DINER_FILES, names)
    return run(start(landing, ck))


def fresh_warehouse(spark, scratch):
    star = golden_star(spark)
    return Warehouse(spark, os.path.join(scratch, "wh")).create(star.restaurants, star.diners, star.visits)


def test_visits_stream_appends_each_visit_once(spark, scratch_dir):
    wh = fresh_warehouse(spark, scratch_dir)
    before = wh.visits().count()
    two_runs(scratch_dir, lambda lnd, ck: streams.append_visits_stream(wh, lnd, ck))
    assert wh.visits().count() == before + 5
    assert len(wh.commits("visits")) == 2  # one micro-batch per run


def test_streams_with_their_own_checkpoints_do_not_skip_each_other(spark, scratch_dir):
    wh = fresh_warehouse(spark, scratch_dir)
    before = wh.visits().count()
    for k, name in enumerate(sorted(DINER_FILES)[:2]):
        landing = os.path.join(scratch_dir, f"landing{k}")
        land(landing, DINER_FILES, [name])
        run(streams.append_visits_stream(wh, landing, os.path.join(scratch_dir, f"ck{k}")))
    assert wh.visits().count() == before + 4


def test_restaurant_stream_keeps_the_newest_line(spark, scratch_dir):
    wh = fresh_warehouse(spark, scratch_dir)
    files = {
        "placedetails_2025-01-01_000.json": [{"placeId": "P1", "servedCuisines": ["Old"]}, {"placeId": "P8"}],
        "placedetails_2025-01-02_000.json": [{"placeId": "P1", "servedCuisines": ["New"]}],
    }
    landing = os.path.join(scratch_dir, "places")
    land(landing, files, sorted(files))
    run(streams.upsert_restaurants_stream(wh, landing, os.path.join(scratch_dir, "ck")))
    got = {r.place_id: r.served_cuisines for r in wh.restaurants().collect()}
    assert got["P1"] == ["New"] and got["P8"] is None and got["P2"] == ["Mexican"]
    assert len(got) == wh.restaurants().count()


def test_an_older_file_that_arrives_late_changes_nothing_newer(spark, scratch_dir):
    wh = fresh_warehouse(spark, scratch_dir)
    files = {
        "placedetails_2025-01-01_000.json": [{"placeId": "P1", "servedCuisines": ["Old"]}, {"placeId": "P8"}],
        "placedetails_2025-01-02_000.json": [{"placeId": "P1", "servedCuisines": ["New"]}],
    }
    landing, ck = os.path.join(scratch_dir, "places"), os.path.join(scratch_dir, "ck")
    for name in sorted(files, reverse=True):
        land(landing, files, [name])
        run(streams.upsert_restaurants_stream(wh, landing, ck))
    got = {r.place_id: r.served_cuisines for r in wh.restaurants().collect()}
    assert got["P1"] == ["New"] and "P8" in got and len(got) == wh.restaurants().count()
    # A file loaded on purpose wins whatever a stream wrote before.
    load_restaurant_file(wh, os.path.join(landing, min(files)))
    assert {r.place_id: r.served_cuisines for r in wh.restaurants().collect()}["P1"] == ["Old"]


def test_profile_stream_keeps_the_newest_line(spark, scratch_dir):
    wh = fresh_warehouse(spark, scratch_dir)
    two_runs(scratch_dir, lambda lnd, ck: streams.upsert_diners_stream(wh, lnd, ck))
    got = {r.user_id: r for r in wh.diners().collect()}
    assert len(got) == wh.diners().count()
    assert got["U1"].budget == "mid" and "U2" in got and got["U4"].fav_cuisines == ["Korean"]


def test_rollups_equal_batch_answers(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "results"))
    restaurants = golden_star(spark).restaurants
    _, log = two_runs(
        os.path.join(scratch_dir, "a"),
        lambda lnd, ck: streams.cuisine_daily_sales_stream(wh, lnd, ck, restaurants),
    )
    got = sorted((str(r.visit_day), r.cuisine, r.visits, float(r.total_sales)) for r in log.read().collect())
    assert got == [
        ("2025-01-01", "Bar", 3, 25.5),
        ("2025-01-01", "Mexican", 2, 20.0),
        ("2025-01-02", "Mexican", 1, 1.25),
    ]
    _, gaps = two_runs(os.path.join(scratch_dir, "b"), lambda lnd, ck: streams.avg_visit_gap_stream(wh, lnd, ck))
    got = sorted((str(r.visit_day), r.user_id, r.avg_gap_hours) for r in gaps.read().collect())
    assert got == [("2025-01-01", "U1", 2.0), ("2025-01-02", "U1", -9994.0)]


def test_change_log_reads_the_same_after_folding(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "results"))
    checkpoint = os.path.join(scratch_dir, "ck")
    os.makedirs(checkpoint)
    with open(os.path.join(checkpoint, "metadata"), "w") as f:
        json.dump({"id": "made-up-query-id"}, f)
    log = streams.ChangeLog(wh, "demo", ["k"], checkpoint, fold_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)]]
    for i, rows in enumerate(batches):
        log.apply(spark.createDataFrame(rows, "k string, v int"), i)
    log.apply(spark.createDataFrame([("a", 99)], "k string, v int"), 4)  # a replayed batch is skipped
    assert sorted(map(tuple, log.read().collect())) == [("a", 5), ("b", 4), ("c", 3)]
    assert any(c.source.startswith("snapshot#") for c in wh.commits(log.stream))


def test_many_small_files_are_one_micro_batch(spark, scratch_dir):
    wh = fresh_warehouse(spark, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    files = {f"userdetails_2025-01-01_{k:03d}.json": [{"userID": "U1", "budget": str(k)}] for k in range(20)}
    land(landing, files, sorted(files))
    run(streams.upsert_diners_stream(wh, landing, os.path.join(scratch_dir, "ck")))
    # The stored dimension is written once per batch, so more files must not mean more batches.
    assert len(wh.commits("diner")) == 1
    assert [r.budget for r in wh.diners().where("user_id = 'U1'").collect()] == ["19"]
