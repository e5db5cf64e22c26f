"""Warehouse loads: batch-wins merges, appends by day, exactly-once restarts, compaction.

All feed records below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden_star
from visit_analytics.operators import merge
from visit_analytics.plans import loads
from visit_analytics.sources import feed
from visit_analytics.sources.tables import open_catalog_schema
from visit_analytics.sources.warehouse import Warehouse

T1 = dt.datetime(2025, 1, 2, 2, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 1, 3, 2, 0, tzinfo=dt.timezone.utc)


class _Stopped(Exception):
    """Stands in for a job killed part-way."""


def stop(*_):
    raise _Stopped


def write_lines(folder, name, records):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        for r in records:
            f.write((r if isinstance(r, str) else json.dumps(r)) + "\n")
    return path


@pytest.fixture()
def wh(spark, scratch_dir):
    star = golden_star(spark)
    extra = spark.createDataFrame(
        [("P4", ["Pub"], None, None, None, dt.datetime(2020, 1, 1)), (None, ["Odd"], None, None, None, dt.datetime(2020, 1, 1))],
        star.restaurants.schema,
    )
    return Warehouse(spark, os.path.join(scratch_dir, "wh")).create(
        star.restaurants.unionByName(extra), star.diners, star.visits
    )


def by_key(df, key):
    out = {}
    for r in df.collect():
        assert r[key] not in out, f"key {r[key]} twice"
        out[r[key]] = r
    return out


def test_restaurant_file_wins_per_key(spark, wh, scratch_dir):
    path = write_lines(scratch_dir, "placedetails_2025-01-02_000.json", [
        {"placeId": "P1", "servedCuisines": ["Old"]},
        {"placeId": "P1", "servedCuisines": ["New", None, "New"]},
        {"placeId": "P7", "servedCuisines": ["Thai"], "parkingType": ["yes"]},
        {"placeId": None, "servedCuisines": ["Null key"]},
        {"placeId": "p2", "servedCuisines": ["Lower case key"]},
    ])
    loads.load_restaurant_file(wh, path, T1)
    got = by_key(wh.restaurants(), "place_id")
    assert got["P1"].served_cuisines == ["New", None, "New"]
    assert got["P1"].accepted_payments is None  # a missing field overwrites with NULL
    assert got["P1"].loaded_at.replace(tzinfo=dt.timezone.utc) == T1
    assert got[None].served_cuisines == ["Null key"]
    assert got["P2"].served_cuisines == ["Mexican"] and got["p2"].served_cuisines == ["Lower case key"]
    assert got["P4"].served_cuisines in (["Bar"], ["Pub"])  # a stored duplicate keeps one of its rows
    assert got["P7"].parking_types == ["yes"]
    assert set(got) == {"P1", "P2", "P3", "P4", "P5", "P6", "P7", "p2", None}


def test_only_the_resumable_job_skips_loaded_files(spark, wh, scratch_dir):
    path = write_lines(scratch_dir, "placedetails_2025-01-02_000.json", [{"placeId": "P8"}])

    def loaded_at():
        return wh.restaurants().where("place_id = 'P8'").first().loaded_at.replace(tzinfo=dt.timezone.utc)

    loads.load_restaurant_file(wh, path, T1)
    assert loads.load_files(wh, [path], "restaurant", lambda _: T2)[0].skipped
    assert loaded_at() == T1
    loads.load_restaurant_file(wh, path, T2)
    assert loaded_at() == T2


def one_visit(user, day="2025-01-02"):
    visit = {"placeID": "P1", "restRating": "1", "salesAmount": 1.0, "visitDate": day and f"{day} 10:00:00"}
    return {"userID": user, "placeInteractionDetails": [visit]}


def users(wh):
    return sorted(r.user_id for r in wh.visits().where("user_id LIKE 'new%'").collect())


def test_loading_a_file_again_appends_its_visits_again(spark, wh, scratch_dir):
    path = write_lines(scratch_dir, "userdetails_2025-01-02_000.json", [one_visit("new1")])
    profiles = wh.diners().count()
    for t in (T1, T2):
        result = loads.append_diner_visits(wh, path, t)
        added = loads.appended_visits(wh, result).collect()
        assert [(r.user_id, r.loaded_at.replace(tzinfo=dt.timezone.utc)) for r in added] == [("new1", t)]
    assert users(wh) == ["new1", "new1"] and wh.diners().count() == profiles


def test_files_of_one_name_in_two_folders_are_both_loaded(spark, wh, scratch_dir):
    paths = []
    for k in ("new1", "new2"):
        os.makedirs(os.path.join(scratch_dir, k))
        paths.append(write_lines(os.path.join(scratch_dir, k), "userdetails_2025-01-02_000.json", [one_visit(k)]))
    loads.load_files(wh, paths, "diner")
    loads.load_files(wh, paths, "diner")
    assert users(wh) == ["new1", "new2"]


def test_next_load_publishes_what_a_stopped_one_committed(spark, wh, scratch_dir, monkeypatch):
    paths = [write_lines(scratch_dir, f"userdetails_2025-01-0{k}_000.json", [one_visit(f"new{k}")]) for k in (1, 2, 3)]
    for path in paths[:2]:
        with monkeypatch.context() as m:
            m.setattr(Warehouse, "publish_pending", lambda self: None)
            m.setattr(Warehouse, "publish", stop)
            with pytest.raises(_Stopped):
                loads.load_diner_file(wh, path, T1)
    assert users(wh) == []
    loads.load_diner_file(wh, paths[2], T2)
    assert users(wh) == ["new1", "new2", "new3"]


def test_compaction_finished_late_keeps_visits_loaded_meanwhile(spark, wh, scratch_dir, monkeypatch):
    for k in (1, 2, 3):
        loads.load_diner_file(wh, write_lines(scratch_dir, f"u{k}.json", [one_visit(f"new{k}")]), T1)
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_move_all", stop)
        with pytest.raises(_Stopped):
            wh.compact_visits()
    loads.load_diner_file(wh, write_lines(scratch_dir, "u4.json", [one_visit("new4")]), T1)
    wh.finish_compactions()
    assert users(wh) == ["new1", "new2", "new3", "new4"]


def test_empty_and_missing_days_stay_apart(spark, wh, scratch_dir):
    records = [one_visit("new1"), one_visit("new2", None), one_visit("new3")]
    records[2]["placeInteractionDetails"][0]["visitDate"] = ""
    path = write_lines(scratch_dir, "userdetails_2025-01-02_000.json", records)
    loads.load_diner_file(wh, path, T1)
    loads.load_diner_file(wh, path, T1)
    days = {"new1": "2025-01-02", "new2": None, "new3": ""}
    for _ in range(2):
        got = wh.visits().where("user_id LIKE 'new%'").collect()
        assert len(got) == 6 and all(r.visit_day == days[r.user_id] for r in got)
        assert wh.visits().where("visit_day = ''").count() == 2
        wh.compact_visits()


def test_a_failed_move_raises(wh, scratch_dir):
    with pytest.raises(Exception):
        wh.fs.rename(os.path.join(scratch_dir, "missing"), os.path.join(scratch_dir, "target"))


def test_empty_file_changes_nothing(spark, wh, scratch_dir):
    before = sorted(map(repr, wh.restaurants().collect()))
    path = write_lines(scratch_dir, "placedetails_2025-01-02_000.json", [])
    loads.load_restaurant_file(wh, path, T1)
    assert sorted(map(repr, wh.restaurants().collect())) == before  # repeated P4 rows kept


def test_bad_file_fails_without_changes(spark, wh, scratch_dir):
    before_r = sorted(map(repr, wh.restaurants().collect()))
    before_v = wh.visits().count()
    path = write_lines(scratch_dir, "userdetails_2025-01-02_000.json", [{"userID": "U1"}, '{"userID": '])
    with pytest.raises(Exception):
        loads.load_diner_file(wh, path, T1)
    assert sorted(map(repr, wh.restaurants().collect())) == before_r
    assert wh.visits().count() == before_v
    assert wh.commits("diner") == []


def test_diner_file_appends_visits_and_merges_profiles(spark, wh, scratch_dir):
    before = wh.visits().count()
    path = write_lines(scratch_dir, "userdetails_2025-01-02_000.json", [
        {"userID": "U1", "favCuisine": ["Thai"], "placeInteractionDetails": [
            {"placeID": "P5", "restRating": "2", "salesAmount": 7.25, "visitDate": "2020-05-10 20:00:00"},
            {"placeID": "P5", "restRating": "?", "salesAmount": None, "visitDate": "N/A"},
            None,
        ]},
        {"userID": "U5", "placeInteractionDetails": []},
        {"userID": "U6"},
        {"userID": "U1", "favCuisine": ["Bar"], "placeInteractionDetails": [
            {"placeID": "P1", "restRating": "1", "salesAmount": 3.0, "visitDate": "2019-12-31T23:59:59.5"}]},
    ])
    result = loads.load_diner_file(wh, path, T1)
    assert wh.visits().count() == before + 4
    added = wh.visits().where(F.col("loaded_at") == F.lit(T1)).collect()
    assert sorted((r.place_id, r.visit_day) for r in added if r.place_id) == [
        ("P1", "2019-12-31"), ("P5", "2020-05-10"), ("P5", "N/A")]
    assert sum(1 for r in added if r.place_id is None and r.user_id == "U1") == 1
    assert loads.appended_visits(wh, result).count() == 4
    diners = by_key(wh.diners(), "user_id")
    assert diners["U1"].fav_cuisines == ["Bar"]  # the later line wins
    assert {"U5", "U6"} <= set(diners)


def test_restart_after_a_stop_applies_each_file_once(spark, wh, scratch_dir):
    files = [
        write_lines(scratch_dir, f"userdetails_2025-01-0{d}_000.json", [
            {"userID": f"U{d}", "budget": str(d), "placeInteractionDetails": [
                {"placeID": "P1", "restRating": "1", "salesAmount": 1.0, "visitDate": f"2025-01-0{d} 10:00:00"}]}
        ])
        for d in (2, 3, 4)
    ]
    before = wh.visits().count()
    loads.load_files(wh, files[:1], "diner")
    # A run stopped after committing the second file but before publishing its visits.
    lines = feed.read_diner_feed(spark, files[1])
    staged = wh.stage_visits(merge.flatten_visits(lines, T2))
    version = wh.write_version("diner_profiles", merge.upsert_diners(wh.diners(), lines, T2))
    wh.commit("diner", loads.source_of(wh, files[1]), version, staged)
    # A run stopped while writing the third file, before its commit.
    wh.stage_visits(merge.flatten_visits(feed.read_diner_feed(spark, files[2]), T2))
    loads.load_files(wh, files, "diner")
    loads.load_files(wh, files, "diner")
    assert wh.visits().count() == before + 3
    assert by_key(wh.diners(), "user_id")["U4"].budget == "4"


def test_compaction_keeps_every_row_and_is_idempotent(spark, wh):
    star = golden_star(spark)
    for _ in range(3):
        star.visits.repartition(3).write.mode("append").partitionBy("visit_day").parquet(wh.fact_path)
    before = sorted(map(repr, wh.visits().collect()))
    files_before = len(wh.fs.list_files(wh.fact_path))
    rewritten = wh.compact_visits(target_file_bytes=1 << 20)
    assert rewritten
    assert sorted(map(repr, wh.visits().collect())) == before
    assert len(wh.fs.list_files(wh.fact_path)) < files_before
    assert wh.compact_visits(target_file_bytes=1 << 20) == []


def test_recommendations_from_the_stored_rollup_match_the_fact(spark, wh):
    from visit_analytics.operators import recommend

    wh.refresh_place_ratings()
    for user in ["U1", "U2", "U3", "U9"]:
        direct = recommend.recommend(wh.restaurants(), wh.diners(), wh.visits(), user, 3, fallback_to_all=True)
        rolled = recommend.recommend(
            wh.restaurants(), wh.diners(), wh.visits(), user, 3, fallback_to_all=True, scores=wh.place_scores()
        )
        assert direct.collect() == rolled.collect()


def test_compaction_stopped_mid_swap_is_finished_by_the_next_run(spark, wh, monkeypatch):
    from visit_analytics.sources.fs import HadoopFs

    star = golden_star(spark)
    for _ in range(3):
        star.visits.repartition(3).write.mode("append").partitionBy("visit_day").parquet(wh.fact_path)
    before = sorted(map(repr, wh.visits().collect()))
    real_rename = HadoopFs.rename
    calls = {"n": 0}

    def rename_then_stop(self, src, dst):
        calls["n"] += 1
        if calls["n"] == 2:  # the first day's old folder is moved away, the new one not yet in
            raise _Stopped()
        return real_rename(self, src, dst)

    monkeypatch.setattr(HadoopFs, "rename", rename_then_stop)
    with pytest.raises(_Stopped):
        wh.compact_visits(target_file_bytes=1 << 20)
    monkeypatch.setattr(HadoopFs, "rename", real_rename)
    assert sorted(map(repr, wh.visits().collect())) != before  # a day is missing while stopped
    wh.compact_visits(target_file_bytes=1 << 20)
    assert sorted(map(repr, wh.visits().collect())) == before
    assert wh.compact_visits(target_file_bytes=1 << 20) == []


def test_unreferenced_folders_are_reported_not_removed(spark, wh, scratch_dir):
    first = write_lines(scratch_dir, "placedetails_2025-01-02_000.json", [{"placeId": "P8"}])
    second = write_lines(scratch_dir, "placedetails_2025-01-03_000.json", [{"placeId": "P9"}])
    loads.load_files(wh, [first, second], "restaurant")
    current = wh.current_version("restaurant_profiles")
    garbage = wh.unreferenced_folders()
    versions = [g for g in garbage if "/restaurant_profiles/" in g]
    assert len(versions) == 2 and not any(g.endswith(current) for g in versions)
    assert any("/_staging/" in g for g in garbage)
    assert all(wh.fs.exists(g) for g in garbage)
    assert {"P8", "P9"} <= {r.place_id for r in wh.restaurants().collect()}


def test_an_empty_warehouse_takes_loads(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "new")).create_empty()
    assert wh.visits().isEmpty() and wh.restaurants().isEmpty() and wh.diners().isEmpty()
    loads.load_diner_file(wh, write_lines(scratch_dir, "userdetails_2025-01-02_000.json", [one_visit("new1")]))
    assert users(wh) == ["new1"] and wh.diners().count() == 1


def test_star_schema_opens_from_catalog_tables(spark):
    star = golden_star(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS dining")
    for name, df in star.as_dict().items():
        df.write.mode("overwrite").saveAsTable(f"dining.{name}")
    opened = open_catalog_schema(spark, "dining")
    for name, df in star.as_dict().items():
        assert opened.as_dict()[name].schema.fieldNames() == df.schema.fieldNames()
        assert opened.as_dict()[name].exceptAll(df).isEmpty() and df.exceptAll(opened.as_dict()[name]).isEmpty()


def test_files_loaded_together_end_as_one_by_one(spark, wh, scratch_dir, monkeypatch):
    paths = [
        write_lines(scratch_dir, f"user details_2025-01-0{k}_000.json", [] if k == 3 else [
            {"userID": "U1", "budget": f"old{k}"}, one_visit(f"new{k}") | {"budget": str(k)}, {"userID": "U1", "budget": str(k)}])
        for k in (1, 2, 3, 4)
    ]
    before = by_key(wh.diners(), "user_id")
    written = []
    write_version = Warehouse.write_version
    monkeypatch.setattr(Warehouse, "write_version", lambda self, *a: written.append(a) or write_version(self, *a))
    results = loads.load_files(wh, paths, "diner", lambda name: T1 if "01-01" in name else T2)
    # The stored dimension is written once, however many files the feed comes in.
    assert len(written) == 1 and [r.skipped for r in results] == [False] * 4
    assert users(wh) == ["new1", "new2", "new4"]
    for k, path in zip((1, 2, 2, 4), paths):
        after = by_key(loads.dimension_after(wh, "diner", path), "user_id")
        assert after["U1"].budget == str(k)
        assert set(after) == set(before) | {f"new{j}" for j in (1, 2, 4) if j <= k}
        assert after["new1"].loaded_at.replace(tzinfo=dt.timezone.utc) == T1
    assert by_key(wh.diners(), "user_id") == after
    assert {r.user_id: r.loaded_at for r in wh.visits().where("user_id LIKE 'new%'").collect()} == {
        f"new{k}": after[f"new{k}"].loaded_at for k in (1, 2, 4)}
    assert all(r.skipped for r in loads.load_files(wh, paths, "diner")) and len(written) == 1


def test_files_before_a_bad_one_are_loaded(spark, wh, scratch_dir):
    paths = [write_lines(scratch_dir, f"u{k}.json", [one_visit(f"new{k}")]) for k in (1, 2, 4)]
    paths.append(write_lines(scratch_dir, "u3.json", ['{"userID": ']))
    with pytest.raises(Exception):
        loads.load_files(wh, paths, "diner")
    assert users(wh) == ["new1", "new2"]
