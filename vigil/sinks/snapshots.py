"""Compacted batch logs: a snapshot of the rows still needed, and the batches written after it.

A streaming job appends every micro-batch to its log as a folder `batch=<id>` and never waits for
anyone.  Compaction writes what the log's batches so far amount to as a snapshot named after the
last of them.  Readers take the newest committed snapshot and the committed batches after it, so
the switch to a new snapshot is one marker file, the job can go on writing, and a compaction that
fails halfway is not seen.  Batches that a snapshot holds stay where they are: their rejected rows
are the quarantine.  `superseded` names the folders that no reader of the table needs any more.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from vigil.sinks.store import current_version, write_version


def _numbered(spark: SparkSession, folder: str, prefix: str, after: int = -1) -> dict[int, str]:
    """Subfolders named `prefix` and a number above `after`, by number."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    found = {int(n[len(prefix):]): f"{folder}/{n}" for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()}
    return {n: found[n] for n in sorted(found) if n > after}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def newest_snapshot(spark: SparkSession, log: str) -> tuple[int, str | None]:
    """(last batch, path) of the newest committed snapshot of a log; (-1, None) without one."""
    for last, folder in reversed(_numbered(spark, f"{log}_snapshots", "through-").items()):
        if path := current_version(spark, folder):
            return last, path
    return -1, None


def _after(spark: SparkSession, log: str, last: int) -> dict[int, str]:
    """Committed batches of a log after batch `last`."""
    return {n: path for n, path in _numbered(spark, log, "batch=", last).items() if path_exists(spark, f"{path}/_SUCCESS")}


def _rows(spark: SparkSession, log: str, snapshot: str | None, batches: dict[int, str], part: str | None) -> DataFrame | None:
    paths = [f"{path}/{part}" for path in batches.values() if path_exists(spark, f"{path}/{part}")] if part else list(batches.values())
    parts = [spark.read.parquet(snapshot)] if snapshot else []
    if paths:
        written = spark.read.option("basePath", log).parquet(*paths)
        parts.append(written.drop(part.split("=")[0]) if part else written)
    return reduce(DataFrame.unionByName, parts) if parts else None


def read_compacted(spark: SparkSession, log: str, part: str | None = None) -> DataFrame | None:
    """The newest snapshot's rows and all rows of later batches, with their `batch`; None if there are neither.

    `part` limits the log to one of its partitions, such as 'outcome=accepted'.
    """
    last, snapshot = newest_snapshot(spark, log)
    return _rows(spark, log, snapshot, _after(spark, log, last), part)


def compact(spark: SparkSession, log: str, needed: Callable[[DataFrame], DataFrame], sort_within: list[str], part: str | None = None) -> bool:
    """Write the rows that are `needed` of a log's snapshot and later batches as its next snapshot.

    `needed` must keep the `batch` column and give the same rows when applied again.  Without new
    batches nothing is written, and the answer is False.
    """
    last, snapshot = newest_snapshot(spark, log)
    batches = _after(spark, log, last)
    if not batches:
        return False
    rows = _rows(spark, log, snapshot, batches, part)
    if rows is None:
        return False
    write_version(needed(rows), f"{log}_snapshots/through-{max(batches)}", sort_within=sort_within)
    return True


def superseded(spark: SparkSession, log: str) -> list[str]:
    """Folders of batches and older snapshots whose rows the newest snapshot holds or replaces."""
    last, path = newest_snapshot(spark, log)
    batches = [folder for n, folder in _numbered(spark, log, "batch=").items() if n <= last]
    return batches + [folder for n, folder in _numbered(spark, f"{log}_snapshots", "through-").items() if n < last]
