"""The star schema as a folder of Parquet tables with exactly-once loads.

Layout under ``root``::

    restaurant_profiles/_v<id>/      one folder per dimension version
    diner_profiles/_v<id>/
    visit_facts/visit_day=<day>/     the fact, partitioned by day
    restaurant_profiles/_c<id>/      what each of several files loaded together changed
    diner_profiles/_c<id>/
    _loads/<stream>/<record>         commit records, one per applied batch
    _pending/<id>/                   visits written but not yet published
    _staging/<id>/                   work files of loads, and pending folders once published

A load writes everything it changes to new folders first: the merged
dimension as a new version, the new visits into a pending folder. Writing one
small commit record (an atomic rename) then makes the load visible: readers
take each dimension's version from the newest record. Committed pending visits
are finally moved into their day partitions; every later load first finishes the
moves that a stopped run left over. A batch without a record left nothing
visible, and resumable jobs skip those that have one, so they apply every feed
file and every streaming micro-batch exactly once.

A partition folder's name cannot tell an empty ``visit_day`` from a NULL one, so
the data files carry a ``blank_day`` flag from which reads restore the empty text.

There is one writer at a time. Nothing is ever deleted: replaced partitions of
a compaction and unreferenced versions stay behind for inspection.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visit_analytics.schema import ORIGIN, TABLE_SCHEMAS
from visit_analytics.sources.fs import HadoopFs
from visit_analytics.sources.tables import TABLE_NAMES, StarSchema

BASE_VERSION = "_v0"
# Which load stream owns which dimension.
STREAM_TABLES = {"restaurant": "restaurant_profiles", "diner": "diner_profiles"}
STORED_VISITS = T.StructType([*TABLE_SCHEMAS["visit_facts"].fields, T.StructField("blank_day", T.BooleanType())])
# Feed files are loaded together up to this size, or that of the stored dimension if it is larger.
# Every load writes the dimension anew, so all loads together write in proportion to feed and dimension.
LOAD_BYTES = 1 << 30
# Renames wait for the file system, not for the processor.
PARALLEL_MOVES = 16


@dataclass(frozen=True)
class Commit:
    seq: int
    source: str
    version: str | None
    staged_visits: str | None
    # For files loaded together: all of them in file order (``source`` is the last), the
    # version before them, and the folder with what each of them changed.
    sources: tuple[str, ...] = ()
    base: str | None = None
    changes: str | None = None


def _new_id() -> str:
    return uuid.uuid4().hex[:16]


def _digest(source: str) -> str:
    """A short file-name-safe form of a source, however long its path is."""
    return hashlib.sha256(source.encode()).hexdigest()[:32]


def stored_form(visits: DataFrame) -> DataFrame:
    """Visit rows as the fact's data files hold them."""
    blank = F.when(F.col("visit_day") == "", True)
    return visits.select(*TABLE_SCHEMAS["visit_facts"].fieldNames(), blank.alias("blank_day"))


def restored_form(stored: DataFrame) -> DataFrame:
    """Visit rows from the fact's data files.

    Only the partition without a day needs the flag; the others are read apart
    from it, so filters on the day still skip partitions.
    """
    cols = TABLE_SCHEMAS["visit_facts"].fieldNames()
    undated = stored.where(F.col("visit_day").isNull())
    undated = undated.withColumn("visit_day", F.when(F.col("blank_day"), F.lit("")))
    return stored.where(F.col("visit_day").isNotNull()).select(*cols).union(undated.select(*cols))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFs(spark, self.root)

    # ----- layout -----------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def fact_path(self) -> str:
        return self.path("visit_facts")

    def create(self, restaurants: DataFrame, diners: DataFrame, visits: DataFrame) -> "Warehouse":
        """Write the initial star schema. ``root`` must not hold a warehouse yet."""
        if self.fs.exists(self.path("_loads")) or self.fs.exists(self.fact_path):
            raise FileExistsError(f"a warehouse already exists at {self.root}")
        self.fs.mkdirs(self.path("_loads"))
        for name, df in (("restaurant_profiles", restaurants), ("diner_profiles", diners)):
            cols = TABLE_SCHEMAS[name].fieldNames()
            df.select(*cols).write.parquet(self.path(name, BASE_VERSION))
        self.write_fact_partitions(visits, self.fact_path, mode="errorifexists")
        return self

    def create_empty(self) -> "Warehouse":
        """Start with three empty tables.

        To reset a warehouse, create an empty one in a new folder; the old folder stays as it is.
        """
        return self.create(*(self.spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in TABLE_NAMES))

    def write_fact_partitions(self, visits: DataFrame, path: str, mode: str = "append") -> None:
        """Write visit rows under ``path`` partitioned by visit_day.

        The rebalance hint clusters rows by day and lets adaptive execution
        split a large day over several tasks (and merge small days), so a
        feed whose visits mostly fall on one day is not written by one task.
        """
        (
            stored_form(visits)
            .hint("rebalance", "visit_day")
            .write.mode(mode)
            .partitionBy("visit_day")
            .parquet(path)
        )

    # ----- reading ----------------------------------------------------------------
    def current_version(self, table: str, stream: str | None = None) -> str:
        """The committed version folder of a dimension (or of a result table's stream).

        Reads commit records newest first and stops at the first that names a
        version, so the cost does not grow with the number of past loads.
        """
        stream = stream or {v: k for k, v in STREAM_TABLES.items()}[table]
        for name in reversed(self.record_names(stream)):
            c = self.read_commit(stream, name)
            if c.version:
                return c.version
        return BASE_VERSION

    def table(self, name: str) -> DataFrame:
        if name == "visit_facts":
            return restored_form(self.stored_visits())
        return self.stored_dimension(name).select(*TABLE_SCHEMAS[name].fieldNames())

    def stored_dimension(self, name: str, version: str | None = None) -> DataFrame:
        """A dimension with the feed file and line of each row that a stream wrote (else NULL)."""
        schema = T.StructType([*TABLE_SCHEMAS[name].fields, *ORIGIN.fields])
        return self.spark.read.schema(schema).parquet(self.path(name, version or self.current_version(name)))

    def load_bytes(self, name: str) -> int:
        """How many bytes of feed files to merge into a dimension at a time."""
        folder = self.path(name, self.current_version(name))
        return max(LOAD_BYTES, self.fs.folder_bytes(folder))

    def stored_visits(self, files: Iterable[str] = ()) -> DataFrame:
        """The fact as its data files hold it: all of them, or only ``files``."""
        reader = self.spark.read.schema(STORED_VISITS).option("basePath", self.fact_path)
        return reader.parquet(*(list(files) or [self.fact_path]))

    def restaurants(self) -> DataFrame:
        return self.table("restaurant_profiles")

    def diners(self) -> DataFrame:
        return self.table("diner_profiles")

    def visits(self) -> DataFrame:
        return self.table("visit_facts")

    def star(self) -> StarSchema:
        return StarSchema(self.restaurants(), self.diners(), self.visits())

    # ----- commit records ---------------------------------------------------------
    def _ledger(self, stream: str) -> str:
        return self.path("_loads", stream)

    def record_names(self, stream: str) -> list[str]:
        """Commit record names of a stream, oldest first.

        Their parts: sequence, source digest, pending visits, and for files loaded together how many.
        """
        return sorted(n for n in self.fs.plain_names(self._ledger(stream)) if not n.startswith("."))

    def read_commit(self, stream: str, name: str) -> Commit:
        body = json.loads(self.fs.read_text(f"{self._ledger(stream)}/{name}"))
        together = tuple(body.get("sources", ())), body.get("base"), body.get("changes")
        return Commit(body["seq"], body["source"], body.get("version"), body.get("staged_visits"), *together)

    def commits(self, stream: str) -> list[Commit]:
        """Every commit record of a stream, oldest first."""
        return [self.read_commit(stream, n) for n in self.record_names(stream)]

    def not_loaded(self, stream: str, sources: Iterable[str]) -> set[str]:
        """The sources (feed files, micro-batches) without a commit record on a stream.

        One listing tells; only records of files loaded together are read.
        """
        names = self.record_names(stream)
        digests = {n.split("-")[1] for n in names}
        left = {s for s in sources if _digest(s) not in digests}
        for name in names:
            if left and name.count("-") > 2:
                left.difference_update(self.read_commit(stream, name).sources)
        return left

    def has_loaded(self, stream: str, source: str) -> bool:
        return not self.not_loaded(stream, [source])

    def commit(
        self,
        stream: str,
        source: str,
        version: str | None,
        staged_visits: str | None,
        sources: Iterable[str] = (),
        base: str | None = None,
        changes: str | None = None,
    ) -> Commit:
        """Atomically record an applied batch; from now on it is visible."""
        names = self.record_names(stream)
        seq = int(names[-1].split("-")[0]) + 1 if names else 1
        body = {"seq": seq, "source": source, "version": version, "staged_visits": staged_visits}
        pending = staged_visits.rstrip("/").rsplit("/", 1)[-1] if staged_visits else "none"
        name = f"{seq:010d}-{_digest(source)}-{pending}"
        sources = tuple(sources)
        if sources:
            body |= {"sources": sources, "base": base, "changes": changes}
            name += f"-{len(sources)}"
        self.fs.mkdirs(self._ledger(stream))
        self.fs.write_text(f"{self._ledger(stream)}/{name}", json.dumps(body))
        return Commit(seq, source, version, staged_visits, sources, base, changes)

    # ----- writing ----------------------------------------------------------------
    def write_version(self, table: str, rows: DataFrame) -> str:
        """Write a complete new version of a dimension; invisible until committed."""
        version = f"_v{_new_id()}"
        origin = [c for c in ORIGIN.fieldNames() if c in rows.columns]
        rows.select(*TABLE_SCHEMAS[table].fieldNames(), *origin).write.parquet(self.path(table, version))
        return version

    def stage_visits(self, visits: DataFrame) -> str:
        """Write new visit rows by day into a fresh pending folder; invisible until published."""
        staged = self.path("_pending", _new_id())
        self.write_fact_partitions(visits, staged, mode="errorifexists")
        return staged

    def _move_all(self, moves: list[tuple[str, str]]) -> None:
        """Rename many files at once; a rename that fails raises."""
        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            list(pool.map(lambda move: self.fs.rename(*move), moves))

    def publish(self, staged: str) -> list[str]:
        """Move the data files of a committed pending folder into the fact; return their new paths.

        A stopped call is finished by the next one, which moves what is left.
        """
        prefix = self.fs.qualify(staged).rstrip("/") + "/"
        moves = []
        for path, _ in self.fs.list_files(staged):
            rel = self.fs.qualify(path)[len(prefix):]
            if not rel.rsplit("/", 1)[-1].startswith(("_", ".")):
                moves.append((path, f"{self.fact_path}/{rel}"))
        self._move_all(moves)
        self.fs.rename(staged, self.path("_staging", staged.rstrip("/").rsplit("/", 1)[-1]))
        return [target for _, target in moves]

    def _committed_pending(self) -> list[str]:
        """Pending folders that a commit record of any stream names."""
        pending = set(self.fs.plain_names(self.path("_pending")))
        if not pending:
            return []
        streams = self.fs.plain_names(self.path("_loads"))
        named = {n.split("-")[2] for stream in streams for n in self.record_names(stream)}
        return [self.path("_pending", p) for p in sorted(pending & named)]

    def publish_pending(self) -> None:
        """Finish publishing every committed load that a stop left unpublished."""
        for folder in self._committed_pending():
            self.publish(folder)

    # ----- housekeeping -------------------------------------------------------------
    def unreferenced_folders(self) -> list[str]:
        """Folders no reader will use again, for an operator to remove.

        Dimension versions other than the current one, work folders of loads,
        visits of attempts that never committed, and compaction side folders
        whose swap is complete. The library itself never deletes anything.
        """
        out = []
        for table in STREAM_TABLES.values():
            current = self.current_version(table)
            out += [p for p in self.fs.list(self.path(table)) if p.rstrip("/").rsplit("/", 1)[-1] != current]
        awaited = {self.fs.qualify(p) for p in self._committed_pending()}
        out += [p for p in self.fs.list(self.path("_pending")) if self.fs.qualify(p) not in awaited]
        out += self.fs.list(self.path("_staging"))
        out += [j for j in self.fs.list(self.path("_compact")) if self.fs.exists(f"{j}/_done")]
        return sorted(out)

    # ----- derived rollups ---------------------------------------------------------
    def refresh_place_ratings(self) -> str:
        """Rebuild the per-place rating rollup from the fact and commit it as a new version.

        Run once per load cycle so that one-diner recommendations read a
        place-sized table instead of the whole fact on every request.
        """
        from visit_analytics.operators.ratings import place_rating_sums

        folder = self.path("place_ratings", f"_v{_new_id()}")
        place_rating_sums(self.visits()).write.parquet(folder)
        self.commit("place_ratings", f"refresh#{_new_id()}", folder, None)
        return folder

    def place_scores(self) -> DataFrame:
        """(place_id, rated, avg_rating) from the newest committed rating rollup."""
        from visit_analytics.operators.ratings import scores_from_sums

        for name in reversed(self.record_names("place_ratings")):
            c = self.read_commit("place_ratings", name)
            if c.version:
                return scores_from_sums(self.spark.read.parquet(c.version))
        raise ValueError("no place rating rollup yet: call refresh_place_ratings()")

    # ----- compaction -------------------------------------------------------------
    def compact_visits(self, target_file_bytes: int = 512 * 1024 * 1024) -> list[str]:
        """Rewrite day partitions holding more files than their size needs.

        Each chosen day is rewritten into ceil(bytes / target) files, rows and
        values unchanged. The new files are written to a side folder, and a plan
        that lists the files they replace is recorded before any file is
        swapped, so a stopped compaction is finished by the next call and never
        touches files that loads added in between. Returns the partition folders
        rewritten.
        """
        self.finish_compactions()
        wanted = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_file_bytes)).cast("int")
        todo = self.day_files().withColumn("wanted", wanted).where(F.size("names") > F.col("wanted")).collect()
        if not todo:
            return []
        job = self.path("_compact", _new_id())
        # One short row per day to rewrite; the plan holds the same days on the driver.
        days = F.broadcast(
            self.spark.createDataFrame([(self._partition_value(r.part), r.wanted) for r in todo], "day string, wanted int")
        )
        files = [f"{self.fact_path}/{r.part}/{name}" for r in todo for name in r.names]
        stored = self.stored_visits(files)
        rows = stored.join(days, F.col("visit_day").eqNullSafe(F.col("day")))
        bucket = F.pmod(F.xxhash64(*TABLE_SCHEMAS["visit_facts"].fieldNames()), F.col("wanted"))
        # Rows of one (day, bucket) meet in one task, so a day gets exactly its
        # wanted number of files however many tasks run; tasks follow the data size, and
        # hold less than a target file each where days are smaller, as rows to sort take
        # several times the room of compressed files.
        tasks = min(
            sum(r.wanted for r in todo),
            max(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                -(-8 * sum(r.bytes for r in todo) // target_file_bytes),
            ),
        )
        (
            rows.repartition(tasks, "visit_day", bucket)
            .select(*STORED_VISITS.fieldNames())
            .write.partitionBy("visit_day")
            .parquet(f"{job}/data")
        )
        plan = {r.part: r.names for r in todo}
        self.fs.write_text(f"{job}/_plan.json", json.dumps(plan))
        self.finish_compactions()
        return sorted(plan)

    def day_files(self) -> DataFrame:
        """(part, names, bytes): the data files of each day partition folder, listed by Spark.

        The binary-file source lists folders in parallel and reads no file
        contents when only path and length are selected.
        """
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(self.fact_path)
        )
        return (
            listing.select(
                F.regexp_extract("path", r"/(visit_day=[^/]*)/[^/]*$", 1).alias("part"),
                F.regexp_extract("path", r"[^/]*$", 0).alias("name"),
                "length",
            )
            .where(F.col("part") != "")
            .groupBy("part")
            .agg(F.collect_list("name").alias("names"), F.sum("length").alias("bytes"))
        )

    def finish_compactions(self) -> None:
        """Swap in every planned compaction that is not yet complete (idempotent)."""
        for job in self.fs.list(self.path("_compact")):
            if not self.fs.exists(f"{job}/_plan.json") or self.fs.exists(f"{job}/_done"):
                continue
            for part, names in json.loads(self.fs.read_text(f"{job}/_plan.json")).items():
                current = f"{self.fact_path}/{part}"
                present = set(self.fs.plain_names(current))
                self._move_all([(f"{current}/{n}", f"{job}/replaced/{part}/{n}") for n in names if n in present])
                new = [n for n in self.fs.plain_names(f"{job}/data/{part}") if not n.startswith(("_", "."))]
                self._move_all([(f"{job}/data/{part}/{n}", f"{current}/{n}") for n in new])
            self.fs.write_text(f"{job}/_done", "")

    _DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

    def _partition_value(self, part_dir: str) -> str | None:
        value = self.fs.unescape_partition(part_dir.split("=", 1)[1])
        return None if value == self._DEFAULT_PARTITION else value
