"""Compaction of the tables that the ingest streams write, while the streams can go on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.timebucket import GRAINS_MS, MS_PER_DAY, bucket_start
from vigil.operators.keyed import latest
from vigil.sinks import snapshots
from vigil.sources.schemas import KEYS
from vigil.streaming import account_requests, failed_logins, ingest, rollups

# The keyed tables: the columns that order arrivals, and a row's own time in epoch milliseconds.
KEYED = {
    "user_logins": (ingest.ARRIVAL, "timestamp"),
    "error_msgs": (ingest.ARRIVAL, "error_time"),
    "rating_by_movie": (ingest.ARRIVAL, "timestamp"),
    "error_log": (ingest.CRASH_ORDER, "unix_millis(createdtime)"),
}
# Tables that log a row again whenever it changes: their newest rows, and the order within files.
UPDATED = {
    "first_crashes": (lambda log: latest(log, ["userid", "created_us"], ["batch"]), ["bucket"]),
    "crash_count": (ingest.newest_buckets, ["bucket"]),
    "login_count": (lambda log: latest(log, KEYS["login_count"], ["batch"]), ["bucket"]),
    "failed_logins": (failed_logins.newest, KEYS["user_logins"]),
    account_requests.STATE: (lambda log: latest(log, KEYS["accounts"], ["batch"]), KEYS["accounts"]),
    **{rollups.level(grain): (ingest.newest_buckets, ["bucket"]) for grain in GRAINS_MS},
}


def compact_tables(spark: SparkSession, out_dir: str) -> dict[str, bool]:
    """Compact every table found below `out_dir` to its current rows; says which had new batches.

    Keyed tables keep one row per key, the last arrival, with its arrival columns, so messages that
    come later replace it and older arrivals still don't.
    """
    done = {}
    for table, (order, _) in KEYED.items():
        done[table] = snapshots.compact(
            spark, f"{out_dir}/{table}", lambda rows, t=table, o=order: latest(rows, KEYS[t], [*o, "batch"]),
            KEYS[table], f"outcome={ingest.ACCEPTED}",
        )
    for table, (newest, sort_within) in UPDATED.items():
        done[table] = snapshots.compact(spark, f"{out_dir}/{table}", newest, sort_within)
    return done


def stored_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """(table_name, day, rows) of the newest snapshot of each keyed table: stored rows per UTC day."""
    parts = []
    for table, (_, ms) in KEYED.items():
        _, path = snapshots.newest_snapshot(spark, f"{out_dir}/{table}")
        if path:
            day = (bucket_start(F.expr(ms), MS_PER_DAY) / MS_PER_DAY).cast("bigint").alias("day")
            rows = spark.read.parquet(path).groupBy(F.lit(table).alias("table_name"), day)
            parts.append(rows.agg(F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, parts)
