"""Load JSON feed files into the warehouse, in file order.

Files are parsed once and written to staging as Parquet; that write checks
every line against the feed schema, so a bad file fails before anything of it is
committed. The merged dimension (and, for diner files, the new visits) are
then written to new folders and made visible together by one commit record.

Loading one file always applies it, also when it was loaded before. The job over
many files can be run again after a stop: it skips committed files and finishes
any publishing a stopped run left, so the end state equals one uninterrupted run.

That job loads many files together. What each file changes in the dimension is
stored by file, so the dimension after every single file can still be read, but the
whole dimension is written once for all of them: a feed that comes in more and more
files costs no more than one of the same size in few.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visit_analytics.operators import merge
from visit_analytics.schema import DINER_COLUMNS, RESTAURANT_COLUMNS
from visit_analytics.sources import feed
from visit_analytics.sources.warehouse import BASE_VERSION, STREAM_TABLES, Commit, Warehouse, _new_id, restored_form

LoadTime = Callable[[str], dt.datetime]
PARSERS = {"restaurant": feed.parse_restaurant_lines, "diner": feed.parse_diner_lines}
KEYS = {"restaurant": ("place_id", RESTAURANT_COLUMNS), "diner": ("user_id", DINER_COLUMNS)}


def now_utc(_source: str = "") -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class LoadResult:
    """``appended_files`` hold the visits of all files that were loaded together."""

    source: str
    commit: Commit | None
    skipped: bool
    appended_files: list[str] = field(default_factory=list)


def source_of(wh: Warehouse, path: str) -> str:
    """What a feed file is known by in commit records: its full path."""
    return wh.fs.qualify(path.rstrip("/"))


def _parse_once(wh: Warehouse, kind: str, paths: list[str], times: list[dt.datetime]) -> DataFrame:
    """Write parsed feed lines to staging and read them back: one parse, checked in full.

    ``file_no`` is the place of a line's file in ``paths``, ``loaded_at`` its load time.
    """
    lines = feed.numbered_lines(wh.spark, paths)
    if len(paths) == 1:
        lines = lines.withColumns({"file_no": F.lit(0), "loaded_at": F.lit(times[0]).cast("timestamp")})
    else:
        files = [(wh.fs.uri(path), k, t) for k, (path, t) in enumerate(zip(paths, times))]
        known = wh.spark.createDataFrame(files, "file string, known_no int, loaded_at timestamp")

        def plain(uri: str) -> Column:
            return F.regexp_replace(uri, "^([^:/]+:)/+", "$1/")

        lines = lines.join(F.broadcast(known), plain("file_path") == plain("file"), "left")
        missed = F.raise_error(F.concat(F.lit("not a file of this load: "), "file_path")).cast("int")
        lines = lines.withColumn("file_no", F.coalesce("known_no", missed))
    rows = PARSERS[kind](lines, keep=("line_no", "file_no", "loaded_at"))
    path = wh.path("_staging", _new_id(), "feed")
    rows.write.parquet(path)
    return wh.spark.read.schema(rows.schema).parquet(path)


def _load_together(
    wh: Warehouse, kind: str, paths: list[str], times: list[dt.datetime], append_visits: bool
) -> list[LoadResult]:
    """Merge feed files into their dimension in the given order, and append their visits; one commit."""
    sources = [source_of(wh, path) for path in paths]
    try:
        lines = _parse_once(wh, kind, paths, times)
    except (PySparkException, Py4JJavaError):
        if len(paths) == 1:
            raise
        # A bad file stops the load, but the files before it are loaded.
        half = len(paths) // 2
        first = _load_together(wh, kind, paths[:half], times[:half], append_visits)
        return first + _load_together(wh, kind, paths[half:], times[half:], append_visits)
    many = {"sources": sources} if len(paths) > 1 else {}
    if lines.isEmpty():
        commit = wh.commit(kind, sources[-1], None, None, **many)
        return [LoadResult(source, commit, skipped=False) for source in sources]
    staged = wh.stage_visits(merge.flatten_visits(lines, F.col("loaded_at"))) if append_visits else None
    table, (key, columns) = STREAM_TABLES[kind], KEYS[kind]
    changes = merge.latest_per_file(lines, key, columns)
    if many:
        many |= {"base": wh.current_version(table), "changes": f"_c{_new_id()}"}
        folder = wh.path(table, many["changes"])
        changes.write.parquet(folder)
        changes = wh.spark.read.schema(changes.schema).parquet(folder)
    version = wh.write_version(table, merge.apply_changes(wh.stored_dimension(table), changes, key, columns))
    commit = wh.commit(kind, sources[-1], version, staged, **many)
    appended = wh.publish(staged) if staged else []
    return [LoadResult(source, commit, skipped=False, appended_files=appended) for source in sources]


def load_restaurant_file(wh: Warehouse, path: str, load_time: dt.datetime | None = None) -> LoadResult:
    """Merge one restaurant feed file into the restaurant dimension (the file wins per key)."""
    return _load_together(wh, "restaurant", [path], [load_time or now_utc()], append_visits=False)[0]


def load_diner_file(
    wh: Warehouse, path: str, load_time: dt.datetime | None = None, append_visits: bool = True
) -> LoadResult:
    """Append one diner feed file's visits by day, then merge its profiles; one commit.

    With ``append_visits=False`` only the profiles are merged and the visit
    arrays are dropped.
    """
    wh.publish_pending()
    return _load_together(wh, "diner", [path], [load_time or now_utc()], append_visits)[0]


def append_diner_visits(wh: Warehouse, path: str, load_time: dt.datetime | None = None) -> LoadResult:
    """Append one diner feed file's visits by day and leave the profiles as they are."""
    wh.publish_pending()
    source = source_of(wh, path)
    lines = feed.read_diner_feed(wh.spark, path)
    staged = wh.stage_visits(merge.flatten_visits(lines, load_time or now_utc()))
    commit = wh.commit("visits", source, None, staged)
    return LoadResult(source, commit, skipped=False, appended_files=wh.publish(staged))


def appended_visits(wh: Warehouse, result: LoadResult) -> DataFrame:
    """The visit rows that a load added, as stored."""
    if not result.appended_files:
        return wh.visits().limit(0)
    return restored_form(wh.stored_visits(result.appended_files))


def _loaded_together(wh: Warehouse, paths: list[str], limit: int) -> Iterator[list[str]]:
    """Split ``paths`` into runs of files to load together; a folder or pattern is loaded by itself."""
    run, total = [], 0.0
    for path in paths:
        size = wh.fs.file_bytes(path)
        size = float("inf") if size is None else size
        if run and total + size > limit:
            yield run
            run, total = [], 0.0
        run.append(path)
        total += size
    if run:
        yield run


def load_files(
    wh: Warehouse,
    paths: Iterable[str],
    kind: str,
    load_time: LoadTime = now_utc,
) -> list[LoadResult]:
    """Load pending feed files of one kind in ascending file-name order.

    Files already committed are skipped, so this is also the restart job.
    """
    wh.publish_pending()
    ordered = {source_of(wh, p): p for p in sorted(paths, key=lambda p: (posixpath.basename(p.rstrip("/")), p))}
    left = wh.not_loaded(kind, ordered)
    results = {source: LoadResult(source, None, skipped=True) for source in ordered}
    pending = [path for source, path in ordered.items() if source in left]
    for run in _loaded_together(wh, pending, wh.load_bytes(STREAM_TABLES[kind])):
        times = [load_time(posixpath.basename(path.rstrip("/"))) for path in run]
        results |= {r.source: r for r in _load_together(wh, kind, run, times, append_visits=kind == "diner")}
    return list(results.values())


def dimension_after(wh: Warehouse, kind: str, path: str) -> DataFrame:
    """The restaurant or diner dimension as the last load of a feed file left it."""
    source, table, (key, columns) = source_of(wh, path), STREAM_TABLES[kind], KEYS[kind]
    found = version = None
    for commit in wh.commits(kind):
        version = commit.version or version
        if source == commit.source or source in commit.sources:
            found = commit, version
    if not found:
        raise ValueError(f"{path} was not loaded")
    commit, version = found
    if source == commit.source or not commit.changes:
        return wh.stored_dimension(table, version or BASE_VERSION).select(*columns, "loaded_at")
    changes = wh.spark.read.parquet(wh.path(table, commit.changes)).where(F.col("file_no") <= commit.sources.index(source))
    return merge.apply_changes(wh.stored_dimension(table, commit.base), changes, key, columns).select(*columns, "loaded_at")


def feed_files_in(wh: Warehouse, folder: str) -> list[str]:
    """The feed files directly inside a landing folder, hidden files excluded."""
    names = [p for p in wh.fs.list(folder) if not posixpath.basename(p).startswith((".", "_"))]
    return sorted(names, key=posixpath.basename)
