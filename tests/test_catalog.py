"""The star schema in the catalog: whole states for readers, resets, erasure and repair."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, normalised
from tests.fixtures import LOADED, golden_star
from visit_analytics.plans import maintenance
from visit_analytics.schema import VISIT_FACTS
from visit_analytics.sources.catalog import StarCatalog
from visit_analytics.sources.tables import open_star_schema, read_feed_table


@pytest.fixture()
def catalog(spark, scratch_dir) -> StarCatalog:
    return StarCatalog(spark, f"star_{uuid.uuid4().hex[:8]}", f"{scratch_dir}/star tables").reset(8)


def rows(df) -> list[tuple]:
    return normalised(df.collect())


def visit(user: str | None, place: str, time: str | None, loaded: dt.datetime = LOADED, amount: float = 1.0) -> tuple:
    return (user, place, "1", "1", "1", amount, time, None if time is None else time[:10], loaded)


def text_in_files(folder: str, text: str) -> bool:
    """Whether any Parquet value below a folder equals the text, replaced and hidden files included."""
    names = subprocess.run(["find", folder, "-name", "*.parquet"], capture_output=True, text=True).stdout.split("\n")
    tables = (pq.read_table(n, partitioning=None) for n in names if n)
    return any("user_id" in t.column_names and text in t.column("user_id").to_pylist() for t in tables)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_rebuild_holds_the_feeds_alone(spark, catalog, data_dir, folder):
    root = os.path.join(data_dir, folder)
    catalog.copy_from(golden_star(spark))
    feeds = [read_feed_table(spark, root, t) for t in ("restaurant_feed", "diner_feed")]
    for _ in range(2):
        star = maintenance.rebuild(catalog, *feeds, F.lit(LOADED))
        assert_same_rows(maintenance.visits_with_profiles(star), root, maintenance.REBUILD_STAR_SCHEMA_SQL)
    # A reset leaves no file of what was there before.
    assert not text_in_files(catalog._detail("visit_facts", "Location").removeprefix("file:"), "U4")


def test_reset_spares_tables_of_others(spark, catalog):
    spark.sql(f"DROP TABLE {catalog.name('visit_facts')}")
    spark.sql(f"CREATE TABLE {catalog.name('visit_facts')} (a INT) USING parquet")
    with pytest.raises(ValueError, match="not created by this library"):
        catalog.reset()
    assert spark.catalog.tableExists(catalog.name("diner_profiles"))


def test_every_value_survives_storage(spark, catalog, data_dir):
    star = open_star_schema(spark, os.path.join(data_dir, "odd"))
    odd = spark.createDataFrame([visit("u", "p", t) for t in (None, "", "a'b\\c/d", "x=y %2F", "__x__")], VISIT_FACTS)
    visits = star.visits.unionByName(odd)
    catalog.copy_from(star)
    catalog.append_visits(odd)
    assert rows(catalog.table("visit_facts")) == rows(visits)
    for table in ("restaurant_profiles", "diner_profiles"):
        assert rows(catalog.table(table)) == rows(star.as_dict()[table])


def test_running_queries_see_whole_states(spark, catalog, monkeypatch):
    """Each day reads as before or after a load or compaction at every step of it, never in between."""
    day = lambda d, n: spark.createDataFrame([visit(f"u{k}", "p", f"2024-01-0{d} 10:00:00") for k in range(n)], VISIT_FACTS)
    catalog.append_visits(day(1, 50).unionByName(day(2, 50)).repartition(5))
    started = catalog.table("visit_facts").where("visit_day = '2024-01-01'")
    started.explain()
    seen, run = set(), spark.sql

    def watched(text, *args, **kwargs):
        counts = {r.visit_day: r["count"] for r in catalog.table("visit_facts").groupBy("visit_day").count().collect()} if text.startswith("ALTER") else None
        result = run(text, *args, **kwargs)
        if counts:
            seen.update(counts.items())
        return result

    monkeypatch.setattr(spark, "sql", watched)
    catalog.append_visits(day(1, 5).unionByName(day(2, 5)))
    assert seen == {("2024-01-01", 50), ("2024-01-02", 50), ("2024-01-01", 55)}
    seen.clear()
    catalog.compact_visits(most_files=0)
    assert seen == {("2024-01-01", 55), ("2024-01-02", 55)}
    # A query planned before the changes still finds its files.
    assert len(started.collect()) == 50
    assert catalog.purge_replaced() > 0 and catalog.table("visit_facts").count() == 110


def test_upsert_rewrites_only_touched_parts(spark, catalog):
    star = golden_star(spark)
    catalog.copy_from(star)
    before = set(catalog._files(spark.table(catalog.name("diner_profiles"))))
    one = star.diners.where("user_id = 'U2'").withColumn("budget", F.lit("high"))
    assert len(catalog.upsert_profiles("diner_profiles", one, F.lit(LOADED))) == 1
    after = set(catalog._files(spark.table(catalog.name("diner_profiles"))))
    assert len(before - after) == 1 and len(before & after) == len(before) - 1
    assert {(r.user_id, r.budget) for r in catalog.table("diner_profiles").collect()} == {("U1", "x"), ("U2", "high"), ("U3", "x"), ("U4", "x")}


def test_erased_diners_are_in_no_file(spark, catalog, data_dir):
    star = open_star_schema(spark, os.path.join(data_dir, "odd"))
    catalog.copy_from(star)
    catalog.append_visits(spark.createDataFrame([visit("gone", "p", "2024-01-01 10:00:00"), visit("Gone", "p", None), visit(None, "p", None)], VISIT_FACTS))
    gone = ["gone", "U000000001", "U000000003", "nobody", None]
    expected = rows(catalog.table("visit_facts").where("user_id is null or user_id not in ('gone', 'U000000001', 'U000000003')"))
    maintenance.erase_diners(catalog, gone)
    maintenance.erase_diners(catalog, [])
    assert rows(catalog.table("visit_facts")) == expected
    assert catalog.table("diner_profiles").where("user_id in ('U000000001', 'U000000003')").count() == 0
    place = catalog._detail("visit_facts", "Location").removeprefix("file:").rsplit("/", 1)[0]
    assert text_in_files(place, "Gone") and not any(text_in_files(place, u) for u in gone[:3])


def test_repair_of_keys_and_replays(spark, catalog):
    later = LOADED + dt.timedelta(days=3)
    t = "2020-05-10 08:00:00"
    star = golden_star(spark)
    places = star.restaurants.union(star.restaurants.where("place_id in ('P1', 'P2')").replace({"P1": "ÄB", "P2": "p2"}, subset=["place_id"]))
    given = [
        visit("a", " p1 ", t), visit("a", "P1", t, later), visit("a", "P1", t), visit("a", "P1 ", t), visit("a", "P1", t, amount=2.0),
        visit("a", "äb", t), visit("a", "P2 ", t), visit("a", "P99", t), visit(None, "P3", None, later), visit(None, "P3", None), visit("a", "P3\t", ""),
    ]
    catalog.copy_from(type(star)(places, star.diners, spark.createDataFrame(given, VISIT_FACTS)))
    expected = [
        *[visit("a", "P1", t)] * 3, visit("a", "P1", t, amount=2.0), visit("a", "ÄB", t), visit("a", "P2 ", t), visit("a", "P99", t),
        visit(None, "P3", None), visit("a", "P3\t", ""),
    ]
    assert len(maintenance.repair_visits(catalog)) == 2
    assert rows(catalog.table("visit_facts")) == rows(spark.createDataFrame(expected, VISIT_FACTS))
    assert maintenance.repair_visits(catalog) == []


def test_repair_matches_reference_sql(spark, catalog, data_dir):
    root = os.path.join(data_dir, "odd")
    catalog.copy_from(open_star_schema(spark, root))
    maintenance.repair_visits(catalog)
    assert_same_rows(catalog.table("visit_facts"), root, maintenance.repair.REPAIR_VISIT_FACTS_SQL)
