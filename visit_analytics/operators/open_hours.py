"""Visits compared with the restaurants' weekly opening hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visit_analytics.functions import visit_time

DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
DAY = 24 * 60
WEEK = 7 * DAY
RANGE_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]$"


def _minutes(text: Column) -> Column:
    return F.substring(text, 1, 2).cast("int") * 60 + F.substring(text, 4, 2).cast("int")


def weekly_hours(restaurants: DataFrame) -> DataFrame:
    """(place_id, spans): when each place is open, as sorted (start, end) minutes of the week that do not touch.

    Each readable range holds on each readable day of its entry. A range that does
    not end after its start ends on the next day. A place is open in the ranges of
    all its profile rows; places that never are, are left out.
    """
    entries = restaurants.where("place_id is not null").select("place_id", F.explode("open_hours").alias("entry"))
    ranges = entries.select("place_id", "entry.days", F.explode(F.split("entry.hours", ";")).alias("range")).where(F.col("range").rlike(RANGE_PATTERN))
    days = ranges.select("place_id", "range", F.explode(F.split("days", ";")).alias("day")).distinct()
    number = F.array_position(F.array(*(F.lit(d) for d in DAYS)), F.col("day")) - 1
    first, last = _minutes(F.substring("range", 1, 5)), _minutes(F.substring("range", 7, 5))
    start = (number * DAY + first).cast("int")
    end = (number * DAY + F.when(last <= first, last + DAY).otherwise(last)).cast("int")
    # Sunday nights go on at the start of the week.
    span = lambda a, b: F.struct(a.cast("int").alias("start"), b.cast("int").alias("end"))
    parts = F.array(span(start, F.least(end, F.lit(WEEK))), F.when(end > WEEK, span(F.lit(0), end - WEEK)))
    spans = days.where(number >= 0).select("place_id", F.explode(F.array_compact(parts)).alias("span"))

    def merge(done: Column, new: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(span(last["start"], F.greatest(last["end"], new["end"]))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= new["start"]), longer).otherwise(F.concat(done, F.array(new)))

    empty = F.array().cast("array<struct<start: int, end: int>>")
    merged = F.aggregate(F.array_sort("spans"), empty, merge)
    return spans.groupBy("place_id").agg(F.collect_set("span").alias("spans")).select("place_id", merged.alias("spans"))


def visits_outside_open_hours(restaurants: DataFrame, visits: DataFrame) -> DataFrame:
    """Per place with opening hours: its visits with a time of day, and how many fall outside the hours.

    Visits are first counted per place and minute of the week, at most 10,080 rows
    for a place, so that the most visited place is as cheap as any other.
    """
    # A bare date has no time of day.
    t = F.when(F.length("visit_date") > 10, visit_time())
    minute = F.weekday(t) * DAY + F.hour(t) * 60 + F.minute(t)
    timed = visits.where("place_id is not null").select("place_id", minute.alias("minute")).where("minute is not null")
    counts = timed.groupBy("place_id", "minute").agg(F.count(F.lit(1)).alias("visits"))
    is_open = F.exists("spans", lambda s: (s["start"] <= F.col("minute")) & (F.col("minute") < s["end"]))
    return (
        counts.join(weekly_hours(restaurants), "place_id").groupBy("place_id")
        .agg(F.sum("visits").alias("visits"), F.sum(F.when(is_open, 0).otherwise(F.col("visits"))).alias("outside"))
    )
