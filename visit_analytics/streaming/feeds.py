"""Continuous loads and rollups over a landing folder of JSON feed files.

Feed files land in a folder and are picked up in arrival order by Spark's
file source, whose offsets live in the query's checkpoint. Every micro-batch
is applied through ``foreachBatch`` with the warehouse's commit records keyed
by (query id, batch id): a batch replayed after a restart finds its record and is
skipped, so each line counts exactly once however often the job stops. The query
id comes from the checkpoint, so streams that share a name stay apart.

Running rollups keep their totals in Spark's state store (in the checkpoint)
and emit changed rows in update mode. Each batch's changes are appended to the
result's change log; the current result is the latest row per key. Late
visits simply update their own day's key, so nothing is dropped for lateness.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visit_analytics.functions import day_of, money_sum, round2_ratio, visit_time
from visit_analytics.operators import merge
from visit_analytics.operators.cuisines import place_cuisines
from visit_analytics.operators.gaps import NO_GAP
from visit_analytics.schema import DINER_COLUMNS, RESTAURANT_COLUMNS
from visit_analytics.sources import feed
from visit_analytics.sources.fs import HadoopFs
from visit_analytics.sources.warehouse import LOAD_BYTES, Warehouse, _new_id

def feed_lines(spark: SparkSession, landing: str, batch_bytes: int = LOAD_BYTES) -> DataFrame:
    """A stream of raw feed lines with their file position columns.

    A micro-batch takes waiting files up to a size, not a number, so a feed that comes
    in more files needs no more batches. The newest line per key is chosen by (feed_file,
    line_no), within a batch and against the stored row, so neither this size nor
    the order in which files arrive changes the result.
    """
    text = (
        spark.readStream.schema("value string")
        .option("maxBytesPerTrigger", batch_bytes)
        .text(landing)
    )
    return text.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def _numbered(batch: DataFrame) -> DataFrame:
    return feed.number_lines(batch.withColumn("row_id", F.monotonically_increasing_id()))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _start(df_stream: DataFrame, name: str, checkpoint: str, handler, once: bool) -> StreamingQuery:
    writer = (
        df_stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave a streaming query when it first used its checkpoint."""
    return json.loads(HadoopFs(spark, checkpoint).read_text(f"{checkpoint}/metadata"))["id"]


def _source(wh: Warehouse, checkpoint: str, batch_id: int) -> str:
    return f"stream:{query_id(wh.spark, checkpoint)}#{batch_id}"


def upsert_restaurants_stream(
    wh: Warehouse, landing: str, checkpoint: str, name: str = "restaurant-feed", once: bool = True
) -> StreamingQuery:
    """Merge arriving restaurant feed lines into the dimension, newest line winning per key."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        source = _source(wh, checkpoint, batch_id)
        if wh.has_loaded("restaurant", source):
            return
        lines = feed.parse_restaurant_lines(_numbered(batch), keep=("feed_file", "line_no"))
        staged = wh.path("_staging", _new_id(), "feed")
        lines.write.parquet(staged)
        lines = wh.spark.read.parquet(staged)
        if lines.isEmpty():
            wh.commit("restaurant", source, None, None)
            return
        stored = wh.stored_dimension("restaurant_profiles")
        latest = merge.newer_than_stored(merge.latest_across_files(lines, "place_id", RESTAURANT_COLUMNS), stored, "place_id")
        merged = merge.upsert(stored, latest, "place_id", RESTAURANT_COLUMNS, _now())
        wh.commit("restaurant", source, wh.write_version("restaurant_profiles", merged), None)

    return _start(feed_lines(wh.spark, landing, wh.load_bytes("restaurant_profiles")), name, checkpoint, apply, once)


def upsert_diners_stream(
    wh: Warehouse, landing: str, checkpoint: str, name: str = "diner-profiles", once: bool = True
) -> StreamingQuery:
    """Merge arriving diner profiles into the dimension, newest line winning per key."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        source = _source(wh, checkpoint, batch_id)
        if wh.has_loaded("diner", source):
            return
        lines = feed.parse_diner_lines(_numbered(batch), keep=("feed_file", "line_no"))
        staged = wh.path("_staging", _new_id(), "feed")
        lines.drop("place_interactions").write.parquet(staged)
        lines = wh.spark.read.parquet(staged)
        if lines.isEmpty():
            wh.commit("diner", source, None, None)
            return
        stored = wh.stored_dimension("diner_profiles")
        latest = merge.newer_than_stored(merge.latest_across_files(lines, "user_id", DINER_COLUMNS), stored, "user_id")
        merged = merge.upsert(stored, latest, "user_id", DINER_COLUMNS, _now())
        wh.commit("diner", source, wh.write_version("diner_profiles", merged), None)

    return _start(feed_lines(wh.spark, landing, wh.load_bytes("diner_profiles")), name, checkpoint, apply, once)


def append_visits_stream(
    wh: Warehouse, landing: str, checkpoint: str, name: str = "diner-visits", once: bool = True
) -> StreamingQuery:
    """Flatten arriving diner feed lines into visit rows, appended by day exactly once."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        source = _source(wh, checkpoint, batch_id)
        if wh.has_loaded("visits", source):
            return
        lines = feed.parse_diner_lines(batch, keep=())
        staged = wh.stage_visits(merge.flatten_visits(lines, _now()))
        wh.commit("visits", source, None, staged)
        wh.publish(staged)

    wh.publish_pending()
    return _start(feed_lines(wh.spark, landing), name, checkpoint, apply, once)


def stream_visits(spark: SparkSession, landing: str, batch_bytes: int = LOAD_BYTES) -> DataFrame:
    """Arriving feed visits: one row per element of each line's visit array."""
    lines = feed.parse_diner_lines(feed_lines(spark, landing, batch_bytes), keep=())
    return merge.flatten_visits(lines, F.current_timestamp())


class ChangeLog:
    """A result table kept as committed per-batch changes; reading takes the latest row per key.

    Every ``fold_every`` batches the current result is written as a snapshot,
    and reads start from the newest snapshot, so their cost does not grow
    with the number of batches. The log belongs to one streaming query, known by
    its checkpoint: a new checkpoint starts new totals and so a new log.
    """

    def __init__(self, wh: Warehouse, name: str, keys: list[str], checkpoint: str, fold_every: int = 50):
        self.wh = wh
        self.name = name
        self.keys = keys
        self.fold_every = fold_every
        self.checkpoint = checkpoint

    @cached_property
    def stream(self) -> str:
        return f"result-{self.name}-{query_id(self.wh.spark, self.checkpoint)}"

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        source = f"batch#{batch_id}"
        if self.wh.has_loaded(self.stream, source):
            return
        folder = self.wh.path("results", self.name, f"_b{_new_id()}")
        changes.withColumn("_batch", F.lit(batch_id).cast("long")).write.parquet(folder)
        self.wh.commit(self.stream, source, folder, None)
        if batch_id > 0 and batch_id % self.fold_every == 0:
            self.fold(batch_id)

    def _folders(self) -> list[str]:
        """Committed folders from the newest snapshot on, oldest first."""
        folders = []
        for name in reversed(self.wh.record_names(self.stream)):
            c = self.wh.read_commit(self.stream, name)
            folders.append(c.version)
            if c.source.startswith("snapshot#"):
                break
        return list(reversed(folders))

    def _latest(self, folders: list[str]) -> DataFrame:
        changes = self.wh.spark.read.parquet(*folders)
        cols = [c for c in changes.columns if c not in self.keys]
        latest = F.max_by(F.struct(*cols), "_batch").alias("row")
        return changes.groupBy(*self.keys).agg(latest).select(*self.keys, "row.*")

    def fold(self, batch_id: int) -> None:
        """Write the current result as a snapshot that later reads start from."""
        folder = self.wh.path("results", self.name, f"_s{_new_id()}")
        self._latest(self._folders()).write.parquet(folder)
        self.wh.commit(self.stream, f"snapshot#{batch_id}", folder, None)

    def read(self) -> DataFrame:
        folders = self._folders()
        if not folders:
            raise ValueError(f"result {self.name} has no committed batches")
        return self._latest(folders).drop("_batch")


def cuisine_daily_sales_stream(
    wh: Warehouse,
    landing: str,
    checkpoint: str,
    restaurants: DataFrame,
    name: str = "cuisine-daily-sales",
    once: bool = True,
) -> tuple[StreamingQuery, ChangeLog]:
    """Running visits and exact sales per (visit_day, cuisine) from arriving feed visits."""
    visits = stream_visits(wh.spark, landing)
    day = day_of("visit_day")
    dated = visits.where(day.isNotNull() & F.col("place_id").isNotNull()).select(
        day.alias("visit_day"), "place_id", "sales_amount"
    )
    totals = (
        dated.join(place_cuisines(restaurants), "place_id")
        .groupBy("visit_day", "cuisine")
        .agg(F.count(F.lit(1)).alias("visits"), money_sum().alias("total_sales"))
    )
    log = ChangeLog(wh, name, ["visit_day", "cuisine"], checkpoint)
    q = (
        totals.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.apply)
    )
    q = q.trigger(availableNow=True) if once else q.trigger(processingTime="1 minute")
    return q.start(), log


def avg_visit_gap_stream(
    wh: Warehouse, landing: str, checkpoint: str, name: str = "avg-visit-gap", once: bool = True
) -> tuple[StreamingQuery, ChangeLog]:
    """Running mean same-day gap per (visit_day, user_id) from arriving feed visits.

    The state per key is (first time, last time, count): the mean of the
    consecutive gaps of sorted times is (last - first) / (count - 1).
    """
    visits = stream_visits(wh.spark, landing)
    day = day_of(F.substring("visit_date", 1, 10))
    timed = visits.select(day.alias("visit_day"), "user_id", visit_time().alias("t")).where(
        F.col("visit_day").isNotNull() & F.col("t").isNotNull()
    )
    spans = timed.groupBy("visit_day", "user_id").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("k")
    )
    span = F.timestamp_diff("SECOND", F.col("first_t"), F.col("last_t"))
    avg = F.when(F.col("k") >= 2, round2_ratio(span, (F.col("k") - 1) * 3600)).otherwise(
        F.lit(NO_GAP)
    )
    out = spans.select("visit_day", "user_id", avg.alias("avg_gap_hours"))
    log = ChangeLog(wh, name, ["visit_day", "user_id"], checkpoint)
    q = (
        out.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.apply)
    )
    q = q.trigger(availableNow=True) if once else q.trigger(processingTime="1 minute")
    return q.start(), log
