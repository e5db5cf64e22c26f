"""The star schema as catalog tables whose partitions are replaced whole.

Visits are partitioned by ``visit_day``, each dimension by a hash of its key. A
change first writes the complete new content of the partitions it touches to a
new folder. Pointing a partition at its new folder is one step in the catalog, so
a query sees each partition either before or after the change, and queries that
are already running finish on the old files.

Old folders stay until ``purge_replaced``, which drops them as partitions of the
table ``replaced_folders``. Files go only through such statements on tables that
this class created; it never deletes a path itself. One writer at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visit_analytics.operators import merge
from visit_analytics.schema import DINER_COLUMNS, RESTAURANT_COLUMNS, TABLE_KEYS, TABLE_SCHEMAS
from visit_analytics.sources.fs import HadoopFs
from visit_analytics.sources.tables import TABLE_NAMES, StarSchema
from visit_analytics.sources.warehouse import restored_form, stored_form

OWNER = "visit_analytics"
REPLACED = "replaced_folders"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
PARTITION = {"restaurant_profiles": "key_part", "diner_profiles": "key_part", "visit_facts": "visit_day"}
# Statements name up to so many partitions.
PARTITIONS_AT_ONCE = 200


def _literal(value: object) -> str:
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


class StarCatalog:
    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        """Use ``database``; where it does not exist, it is created (at ``location``, if given)."""
        self.spark = spark
        self.database = database
        place = f" LOCATION {_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _detail(self, table: str, field: str) -> str:
        row = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where(F.col("col_name") == field).first()
        return row["data_type"] if row else ""

    # ----- tables -----------------------------------------------------------------
    def reset(self, dimension_parts: int = 64) -> "StarCatalog":
        """Drop the three tables with all their data and create them empty.

        Only tables that this class created are dropped. ``dimension_parts`` is
        the number of parts in which each dimension is stored and rewritten.
        """
        tables = [*TABLE_NAMES, REPLACED]
        there = [t for t in tables if self.spark.catalog.tableExists(self.name(t))]
        for table in there:
            if f"owner_library={OWNER}" not in self._detail(table, "Table Properties"):
                raise ValueError(f"{self.name(table)} was not created by this library; drop it yourself to reset the schema")
        for table in there:
            self.spark.sql(f"DROP TABLE {self.name(table)}")
        for table in TABLE_NAMES:
            column = PARTITION[table]
            stored = T.StructType([f for f in TABLE_SCHEMAS[table].fields if f.name != column])
            extra = [T.StructField("blank_day", T.BooleanType())] if table == "visit_facts" else []
            kind = "STRING" if table == "visit_facts" else "INT"
            self._create(table, T.StructType([*stored.fields, *extra]), f"{column} {kind}", {"dimension_parts": dimension_parts})
        self._create(REPLACED, T.StructType([T.StructField("user_id", T.StringType())]), "folder STRING", {})
        return self

    def _create(self, table: str, schema: T.StructType, partition: str, properties: dict[str, object]) -> None:
        columns = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields), partition])
        texts = ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in ({"owner_library": OWNER} | properties).items())
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({columns}) USING parquet PARTITIONED BY ({partition.split()[0]}) TBLPROPERTIES ({texts})"
        )

    def table(self, table: str) -> DataFrame:
        rows = self.spark.table(self.name(table))
        return restored_form(rows) if table == "visit_facts" else rows.select(*TABLE_SCHEMAS[table].fieldNames())

    def star(self) -> StarSchema:
        return StarSchema(*(self.table(t) for t in TABLE_NAMES))

    def part_of(self, table: str) -> Column:
        """The partition that a row belongs to."""
        if table == "visit_facts":
            # A folder's name cannot tell an empty day from a missing one.
            return F.when(F.col("visit_day") != "", F.col("visit_day"))
        parts = int(self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)} ('dimension_parts')").first()["value"])
        return F.pmod(F.xxhash64(TABLE_KEYS[table]), F.lit(parts)).cast("int")

    def parts_holding(self, table: str, rows: DataFrame) -> list:
        """The distinct partitions that rows of a table belong to: at most one value per day or part."""
        return [r.part for r in rows.select(self.part_of(table).alias("part")).distinct().collect()]

    def _stored(self, table: str, parts: Iterable) -> DataFrame:
        """Some partitions of a table; the filter on the partition column skips all others."""
        column, parts = F.col(PARTITION[table]), list(parts)
        wanted = column.isin([p for p in parts if p is not None])
        return self.spark.table(self.name(table)).where(wanted | column.isNull() if None in parts else wanted)

    def rows_in(self, table: str, parts: Iterable) -> DataFrame:
        rows = self._stored(table, parts)
        return restored_form(rows) if table == "visit_facts" else rows.select(*TABLE_SCHEMAS[table].fieldNames())

    # ----- replacing partitions -------------------------------------------------------
    def _spec(self, table: str, part: object) -> str:
        return f"PARTITION ({PARTITION[table]} = {'null' if part is None else _literal(part)})"

    def _files(self, rows: DataFrame) -> list[str]:
        """Paths of the files that rows are read from, as the file system knows them."""
        fs = HadoopFs(self.spark, self._detail("visit_facts", "Location"))
        return [fs.unescape_partition(f) for f in rows.inputFiles()]

    def _folders(self, rows: DataFrame) -> set[str]:
        return {f.rsplit("/", 1)[0] for f in self._files(rows)}

    def replace(self, table: str, parts: Iterable, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of the partitions ``parts``.

        Every row must belong to one of them. Stopped before its end, a call has
        replaced some partitions and left the others as they were.
        """
        parts = list(parts)
        if not parts:
            return
        column = PARTITION[table]
        root = self._detail(table, "Location").rstrip("/")
        batch = f"{root}/batch-{uuid.uuid4().hex}"
        stored = stored_form(rows) if table == "visit_facts" else rows.select(*TABLE_SCHEMAS[table].fieldNames())
        day = self.part_of(table).alias(column)
        stored = stored.select(*(c for c in stored.columns if c != column), day)
        # Adaptive execution divides a large partition over tasks and merges small ones.
        stored.hint("rebalance", column).write.partitionBy(column).parquet(batch)

        fs = HadoopFs(self.spark, batch)
        written = {}
        for folder in fs.list(batch):
            head, _, value = folder.rsplit("/", 1)[1].partition("=")
            if head == column:
                written[fs.unescape_partition(value)] = folder
        listed = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        there = {fs.unescape_partition(r[0].partition("=")[2]) for r in listed}
        replaced = self._folders(self._stored(table, parts))
        if replaced:
            self._keep_replaced(replaced)
        new = []
        for part in parts:
            value = NO_VALUE if part is None else str(part)
            if value not in there:
                if value in written:
                    new.append(f"{self._spec(table, part)} LOCATION {_literal(written[value])}")
                continue
            folder = written.get(value)
            if folder is None:
                folder = f"{batch}/empty-{hashlib.sha256(value.encode()).hexdigest()[:16]}"
                fs.mkdirs(folder)
            self.spark.sql(f"ALTER TABLE {self.name(table)} {self._spec(table, part)} SET LOCATION {_literal(folder)}")
        for k in range(0, len(new), PARTITIONS_AT_ONCE):
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {' '.join(new[k : k + PARTITIONS_AT_ONCE])}")

    def _keep_replaced(self, folders: set[str]) -> None:
        """Note folders that partitions are about to leave, so that they can be dropped."""
        specs = [f"PARTITION (folder = {_literal(hashlib.sha256(f.encode()).hexdigest())}) LOCATION {_literal(f)}" for f in sorted(folders)]
        for k in range(0, len(specs), PARTITIONS_AT_ONCE):
            self.spark.sql(f"ALTER TABLE {self.name(REPLACED)} ADD IF NOT EXISTS {' '.join(specs[k : k + PARTITIONS_AT_ONCE])}")

    def purge_replaced(self) -> int:
        """Drop the files of replaced partitions; queries that still read them fail. Returns the number of folders."""
        live = {hashlib.sha256(f.encode()).hexdigest() for t in TABLE_NAMES for f in self._folders(self.spark.table(self.name(t)))}
        noted = [r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(REPLACED)}").collect()]
        # A stopped change may have noted folders that are still in use.
        gone = [f"PARTITION (folder = {_literal(n)})" for n in noted if n not in live]
        for k in range(0, len(gone), PARTITIONS_AT_ONCE):
            self.spark.sql(f"ALTER TABLE {self.name(REPLACED)} DROP {', '.join(gone[k : k + PARTITIONS_AT_ONCE])}")
        return len(gone)

    # ----- loads --------------------------------------------------------------------
    def copy_from(self, star: StarSchema) -> "StarCatalog":
        """Replace the content of all three tables by that of another star schema."""
        for table, rows in star.as_dict().items():
            held = self.parts_holding(table, self.table(table))
            self.replace(table, {*held, *self.parts_holding(table, rows)}, rows)
        return self

    def append_visits(self, visits: DataFrame) -> list:
        """Add visit rows to their days; each touched day is rewritten once, into few files."""
        days = self.parts_holding("visit_facts", visits)
        self.replace("visit_facts", days, self.rows_in("visit_facts", days).unionByName(visits))
        return days

    def upsert_profiles(self, table: str, latest: DataFrame, load_time: dt.datetime | Column) -> list:
        """Merge one row per key into a dimension; only the parts that hold its keys are rewritten."""
        columns = RESTAURANT_COLUMNS if table == "restaurant_profiles" else DINER_COLUMNS
        parts = self.parts_holding(table, latest)
        merged = merge.upsert(self.rows_in(table, parts), latest, TABLE_KEYS[table], columns, load_time)
        self.replace(table, parts, merged)
        return parts

    def load_feeds(self, restaurant_lines: DataFrame, diner_lines: DataFrame, load_time: dt.datetime | Column) -> None:
        """Apply feed lines with their ``feed_file`` and ``line_no``: profiles by the newest line per key, then every visit."""
        places = merge.latest_across_files(restaurant_lines, "place_id", RESTAURANT_COLUMNS)
        diners = merge.latest_across_files(diner_lines, "user_id", DINER_COLUMNS)
        self.upsert_profiles("restaurant_profiles", places, load_time)
        self.upsert_profiles("diner_profiles", diners, load_time)
        self.append_visits(merge.flatten_visits(diner_lines, load_time))

    def compact_visits(self, most_files: int = 4) -> list:
        """Rewrite the days that have more than ``most_files`` files."""
        rows = self.spark.table(self.name("visit_facts"))
        fs = HadoopFs(self.spark, self._detail("visit_facts", "Location"))
        files: dict[str, int] = {}
        for path in self._files(rows):
            value = fs.unescape_partition(path.rsplit("/", 2)[1].partition("=")[2])
            files[value] = files.get(value, 0) + 1
        days = sorted(d for d, n in files.items() if n > most_files)
        days = [None if d == NO_VALUE else d for d in days]
        self.replace("visit_facts", days, self.rows_in("visit_facts", days))
        return days
