"""The JSON feed reader: fixed schema, keys in any case, strict failures, line numbers.

All records below are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest

from visit_analytics.sources import feed


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in lines))
    return path


RESTAURANT_LINES = [
    json.dumps({"placeId": "P1", "servedCuisines": ["Mexican", None, "Mexican"], "openHours": [{"hours": "08:00", "days": "Mon;"}, None]}),
    json.dumps({"PLACEID": "P2", "Served_Cuisines": [], "acceptedPayments": ["cash"], "parkingType": ["none"]}),
    "",
    json.dumps({"placeid": None, "OPENHOURS": [{"HOURS": "x", "Days": "y"}], "extraField": {"a": 1}}),
    json.dumps({"place_id": "p1 ", "servedCuisines": None}),
]


def test_reads_values_exactly_with_keys_in_any_case(spark, scratch_dir):
    path = write_lines(scratch_dir, "placedetails_2025-01-01_000.json", RESTAURANT_LINES)
    got = {r.line_no: r for r in feed.read_restaurant_feed(spark, path).collect()}
    assert sorted(got) == [1, 2, 4, 5]
    assert got[1].place_id == "P1"
    assert got[1].served_cuisines == ["Mexican", None, "Mexican"]
    assert [None if h is None else tuple(h) for h in got[1].open_hours] == [("08:00", "Mon;"), None]
    assert got[1].accepted_payments is None
    assert got[2].place_id == "P2" and got[2].served_cuisines == [] and got[2].parking_types == ["none"]
    assert got[4].place_id is None and [tuple(h) for h in got[4].open_hours] == [("x", "y")]
    assert got[5].place_id == "p1 " and got[5].served_cuisines is None


def test_diner_lines_keep_visits_as_text(spark, scratch_dir):
    line = {
        "userID": "U1",
        "budget": "?",
        "favCuisine": [None, "Bar"],
        "placeInteractionDetails": [
            {"placeID": "P1", "restRating": " 2", "salesAmount": 12.5, "visitDate": "N/A"},
            None,
        ],
    }
    path = write_lines(scratch_dir, "userdetails_2025-01-01_000.json", [json.dumps(line), json.dumps({"userId": "U2"})])
    got = {r.line_no: r for r in feed.read_diner_feed(spark, path).collect()}
    assert got[1].user_id == "U1" and got[1].budget == "?" and got[1].fav_cuisines == [None, "Bar"]
    first, second = got[1].place_interactions
    assert (first.place_id, first.rest_rating, first.sales_amount, first.visit_date) == ("P1", " 2", 12.5, "N/A")
    assert first.food_rating is None and second is None
    assert got[2].user_id == "U2" and got[2].place_interactions is None


@pytest.mark.parametrize(
    "bad",
    [
        '{"placeId": "P1", ',
        '["P1"]',
        '{"placeId": "P1", "servedCuisines": "Mexican"}',
        '{"placeId": "P1", "PlaceID": "P2"}',
        '{"placeId": 7}',
        '{"placeId": "P1", "openHours": [{"hours": 8}]}',
        '{"placeId": "P1", "parkingType": ["yes", 1]}',
        '{"placeId": "P1"} {"placeId": "P2"}',
        '{"placeId": "P1"},{"placeId": "P2"}',
        '{"placeId": "P1"} and more',
        '{"placeId": "P1"}] and more',
    ],
)
def test_bad_record_fails_the_read(spark, scratch_dir, bad):
    path = write_lines(scratch_dir, "bad.json", [RESTAURANT_LINES[0], bad])
    with pytest.raises(Exception):
        feed.read_restaurant_feed(spark, path).collect()
    with pytest.raises(Exception):
        feed.read_restaurant_feed(spark, path).count()
    with pytest.raises(Exception):
        feed.read_restaurant_feed(spark, path).select("line_no").collect()


def test_diner_amount_must_be_a_number(spark, scratch_dir):
    line = {"userID": "U1", "placeInteractionDetails": [{"placeID": "P1", "salesAmount": "12.5"}]}
    path = write_lines(scratch_dir, "bad_amount.json", [json.dumps(line)])
    with pytest.raises(Exception):
        feed.read_diner_feed(spark, path).collect()


def test_byte_order_mark_and_windows_line_ends_are_accepted(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bom.json")
    with open(path, "w", newline="") as f:
        f.write("\ufeff" + json.dumps({"placeId": "P1"}) + "\r\n" + json.dumps({"placeId": "P2"}) + "\r\n")
    got = sorted((r.line_no, r.place_id) for r in feed.read_restaurant_feed(spark, path).collect())
    assert got == [(1, "P1"), (2, "P2")]


def test_empty_file_gives_no_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty.json")
    open(path, "w").close()
    assert feed.read_restaurant_feed(spark, path).count() == 0


def test_line_numbers_hold_across_many_splits(spark, scratch_dir):
    lines = [json.dumps({"placeId": f"P{i}", "parkingType": ["x" * 50]}) for i in range(1, 401)]
    path = write_lines(scratch_dir, "big.json", lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = feed.read_restaurant_feed(spark, path)
        assert df.rdd.getNumPartitions() > 10
        got = {r.line_no: r.place_id for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i: f"P{i}" for i in range(1, 401)}
