"""Stored counts of errors and affected users at every time grain, kept current from crash reports.

The counts form a pyramid.  A micro-batch of reports touches some 10 second buckets; these are
counted again from the current crash log, and then only the buckets above them, each from its
parts one grain below.  Buckets are replaced as a whole, so a corrected report moves from its old
group to the new one and replays change nothing.  Users are counted by mergeable sketches, which
also answer how many distinct users any set of buckets had.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.timebucket import GRAINS_MS, MS_PER_DAY, bucket_start, epoch_ms
from vigil.operators.keyed import latest
from vigil.sinks.snapshots import read_compacted
from vigil.sinks.store import new_run_dir
from vigil.sources.messages import stream_crash_reports
from vigil.sources.schemas import KEYS
from vigil.sources.tables import table_path
from vigil.streaming import ingest

GROUP = ["bucket", "errorcode", "doctype"]
SKETCH_BITS = 14  # a standard error below 1 %


def level(grain: str) -> str:
    """The name of the table that holds one grain of the roll-up."""
    return f"log_rollup_{grain}"


def _on_days_of(touched: DataFrame, time: str, edge: Callable[[Column], Column] = lambda ms: ms) -> Column:
    """Whether a column lies on a day that the touched buckets lie on; Parquet statistics can test it.

    `edge` turns epoch milliseconds into the column's type.
    """
    days = [r[0] for r in touched.select(bucket_start(F.col("bucket"), MS_PER_DAY)).distinct().collect()]
    return reduce(lambda a, b: a | b, [F.col(time).between(edge(F.lit(d)), edge(F.lit(d + MS_PER_DAY - 1))) for d in days], F.lit(False))


def refresh(spark: SparkSession, out_dir: str, arrived: DataFrame, batch_id: int) -> None:
    """Count the buckets that the `arrived` crash-log rows touch again, grain by grain."""
    finer, touched = None, arrived.select(epoch_ms(F.col("createdtime")).alias("bucket"))
    for grain, width in GRAINS_MS.items():
        bucket = bucket_start(F.col("bucket"), width).alias("bucket")
        touched = touched.select(bucket).distinct()
        if finer is None:
            log = read_compacted(spark, f"{out_dir}/error_log", f"outcome={ingest.ACCEPTED}")
            near = log.where(_on_days_of(touched, "createdtime", F.timestamp_millis))
            rows = latest(near, KEYS["error_log"], [*ingest.CRASH_ORDER, "batch"]).withColumn("bucket", epoch_ms(F.col("createdtime")))
            errors, users = F.count("*"), F.hll_sketch_agg("userid", F.lit(SKETCH_BITS))
        else:
            rows = read_compacted(spark, f"{out_dir}/{level(finer)}")
            rows = ingest.newest_buckets(rows.where(_on_days_of(touched, "bucket")))
            errors, users = F.sum("errors"), F.hll_union_agg("users")
        counts = rows.withColumn("bucket", bucket).join(touched, "bucket", "left_semi").groupBy(*GROUP)
        ingest.write_batch_once(counts.agg(errors.alias("errors"), users.alias("users")), f"{out_dir}/{level(grain)}", batch_id)
        finer = grain


def start_log_rollups(reports: DataFrame, out_dir: str, cadence: str | None = None) -> StreamingQuery:
    """Ingest crash reports into error_log and keep its roll-up current with every micro-batch."""
    return ingest.start_crash_ingest(reports, out_dir, cadence, then=lambda good, batch_id: refresh(good.sparkSession, out_dir, good, batch_id))


def stored(spark: SparkSession, out_dir: str) -> DataFrame:
    """(grain, bucket, errorcode, doctype, errors, users) with `users` as sketches."""
    levels = [ingest.newest_buckets(read_compacted(spark, f"{out_dir}/{level(g)}")).select(F.lit(g).alias("grain"), *GROUP, "errors", "users") for g in GRAINS_MS]
    return reduce(DataFrame.unionByName, levels)


def distinct_users(rows: DataFrame, *by: str) -> DataFrame:
    """How many distinct users any rows of one grain of `stored` had, in total or per value of `by`."""
    return rows.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))


def refresh_log_rollups(spark: SparkSession, root: str) -> DataFrame:
    """The roll-up at all grains after the stream of stored crash reports."""
    out_dir = new_run_dir(spark, "log_rollups")
    ingest._await(spark, [start_log_rollups(stream_crash_reports(spark, table_path(root, "crash_reports")), out_dir)])
    return stored(spark, out_dir).withColumn("users", F.hll_sketch_estimate("users"))
