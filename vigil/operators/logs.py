"""Crash-log and login analytics: time buckets, slices, clustering order, breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.parse import parse_offset_time
from vigil.functions.timebucket import GRAINS_MS, MS_PER_DAY, bucket_start, epoch_ms
from vigil.operators.ranking import positions


def is_crash(errorcode: Column) -> Column:
    """errorcode exactly 'Crash' (case counts; NULL is not a crash)."""
    return F.coalesce(errorcode == F.lit("Crash"), F.lit(False))


def crash_count(log: DataFrame, width_ms: int = 10_000) -> DataFrame:
    """Crashes per (useragent, doctype, bucket); bucket is the window start in epoch ms.

    NULL user agents or document types form groups of their own.  The count is
    aggregated partially before the shuffle, so a dominant user agent costs nothing.
    """
    return (
        log.filter(is_crash(F.col("errorcode")))
        .groupBy("useragent", "doctype", bucket_start(epoch_ms(F.col("createdtime")), width_ms).alias("bucket"))
        .agg(F.count("*").cast("int").alias("crashcount"))
    )


def login_count(logins: DataFrame, width_ms: int = 10_000, successes_only: bool = False) -> DataFrame:
    """Login attempts per (userid, bucket), userid as decimal text."""
    df = logins.filter(F.col("login_success")) if successes_only else logins
    return df.groupBy(
        F.col("user_id").cast("string").alias("userid"),
        bucket_start(F.col("timestamp"), width_ms).alias("bucket"),
    ).agg(F.count("*").cast("int").alias("logincount"))


def daily_success_count(logins: DataFrame) -> DataFrame:
    """Successful logins per user and UTC day; bucket is UTC midnight in epoch ms."""
    return login_count(logins, MS_PER_DAY, successes_only=True)


def time_slice(log: DataFrame, userid: str, lo: str, hi: str) -> DataFrame:
    """One user's rows with lo < createdtime < hi, both bounds exclusive (unordered).

    Bounds are 'yyyy-MM-dd HH:mm:ss[.SSS]+hhmm' text.  Both conditions are on key
    columns, so they reach the Parquet scan.
    """
    lo_t = parse_offset_time(F.lit(lo))
    hi_t = parse_offset_time(F.lit(hi))
    return log.filter(
        (F.col("userid") == F.lit(userid)) & (F.col("createdtime") > lo_t) & (F.col("createdtime") < hi_t)
    )


def newest_first(log: DataFrame) -> DataFrame:
    """Number each user's rows from newest (1) to oldest, the clustering order."""
    return positions(log.select("userid", "createdtime"), ["userid"], [F.col("createdtime").desc()])


def time_histogram(log: DataFrame, predicate: Column, grain_ms: int = 60_000) -> DataFrame:
    """Matching rows per time bucket of `grain_ms`."""
    return (
        log.filter(predicate)
        .groupBy(bucket_start(epoch_ms(F.col("createdtime")), grain_ms).alias("bucket"))
        .agg(F.count("*").alias("matches"))
    )


def crash_counts_by_grain(log: DataFrame, grains: dict[str, int] | None = None) -> DataFrame:
    """Crashes per (grain, bucket) for several grains in one pass.

    Counts are taken once at the finest grain, which divides every other, and the
    much smaller result is rolled up to the coarser grains.
    """
    grains = grains or GRAINS_MS
    finest = min(grains.values())
    if any(g % finest for g in grains.values()):
        raise ValueError("every grain must be a multiple of the finest grain")
    fine = (
        log.filter(is_crash(F.col("errorcode")))
        .groupBy(bucket_start(epoch_ms(F.col("createdtime")), finest).alias("b"))
        .agg(F.count("*").alias("n"))
    )
    spec = F.array(*[F.struct(F.lit(name).alias("grain"), F.lit(ms).cast("bigint").alias("ms")) for name, ms in grains.items()])
    return (
        fine.select("b", "n", F.explode(spec).alias("g"))
        .groupBy(F.col("g.grain").alias("grain"), (F.col("b") - F.pmod(F.col("b"), F.col("g.ms"))).alias("bucket"))
        .agg(F.sum("n").cast("bigint").alias("crashes"))
    )


def error_breakdown(log: DataFrame, dims: Sequence[str] = ("errorcode", "doctype")) -> DataFrame:
    """Counts by errorcode, by doctype, by both and in total (a cube).

    level is grouping_id(): 0 for both columns, 1 per errorcode, 2 per doctype, 3 total;
    a NULL value at levels 0 to 2 is a group of its own.
    """
    return (
        log.cube(*dims)
        .agg(F.grouping_id().cast("int").alias("level"), F.count("*").alias("errors"))
        .select("level", *dims, "errors")
    )
