"""Crash-log and login jobs over the current keyed tables: counts, slices, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import has_word
from vigil.functions.timebucket import bucket_start, epoch_ms
from vigil.operators import logs
from vigil.operators.keyed import insert_by_name, latest
from vigil.operators.ranking import positions
from vigil.operators.sessions import with_login
from vigil.plans import current as cur
from vigil.sinks.store import new_run_dir, read_versioned, write_version
from vigil.sources.tables import read_table

# Parameters of the dashboard lookups.
HOT_USER = "424242"
SLICE_LO = "2026-02-04 08:00:00-0100"
SLICE_HI = "2026-02-04 10:00:00-0100"
LOOKUP_DAY = 20488
HISTOGRAM_WORD = "sync"


CRASH_COUNT_KEY = ["useragent", "doctype", "bucket"]
LOGIN_COUNT_KEY = ["userid", "bucket"]


def replace_buckets(counts: DataFrame, table: DataFrame | None, covered: DataFrame | None = None) -> DataFrame:
    """The count table with every covered bucket replaced by its new value.

    `covered` holds the distinct buckets that were counted again; None stands for those
    in `counts`, which can't name a bucket left without any count.  Every old row of a
    covered bucket goes, also groups the recount no longer has.  Only the distinct
    buckets are shuffled against the old table.
    """
    if table is None:
        return counts
    fresh = counts.select("bucket").distinct() if covered is None else covered
    kept = table.join(fresh, "bucket", "left_anti")
    return kept.unionByName(counts)


def write_counts(counts: DataFrame, table_dir: str, key: list[str], covered: DataFrame | None = None) -> str:
    """Write counts as the next version of a count table, replacing the buckets they cover.

    Rows are sorted by bucket first, so Parquet statistics let a time-range read skip
    files; the previous version stays readable until this one is committed.
    """
    old = read_versioned(counts.sparkSession, table_dir)
    merged = replace_buckets(counts, old, covered)
    return write_version(merged, table_dir, sort_within=["bucket", *[k for k in key if k != "bucket"]])


def crash_counts_into(spark: SparkSession, root: str, table_dir: str) -> DataFrame:
    """Count crashes over the current crash log into the crash_count table at `table_dir`.

    The whole log is counted, so the whole table is replaced: a bucket without a crash left goes.
    """
    counts = logs.crash_count(cur.error_log_current(spark, root))
    path = write_version(counts, table_dir, sort_within=["bucket", "useragent", "doctype"])
    return spark.read.parquet(path).select(*CRASH_COUNT_KEY, "crashcount")


def crash_counts(spark: SparkSession, root: str) -> DataFrame:
    """Crashes per (useragent, doctype, 10 s bucket) over the current crash log, as written."""
    return crash_counts_into(spark, root, new_run_dir(spark, "crash_count"))


def repair_crash_counts(spark: SparkSession, root: str, table_dir: str) -> DataFrame:
    """Recount the buckets the raw reports cover and overwrite them in the crash_count table.

    Lateness drops nothing here, so this repairs buckets a watermarked stream gave
    up on.  A bucket is covered by any accepted report, so one whose only crash was
    corrected to another error loses its row.  The reports are decoded once, into a
    narrow staged table.  Returns the rows of the covered buckets as written.
    """
    from vigil.operators.decode import accepted

    last = latest(accepted(cur.decoded_reports(spark, root)), ["userid", "createdtime"], ["msg_offset"])
    staged = write_version(last.select("useragent", "doctype", "errorcode", "createdtime"), new_run_dir(spark, "counted_reports"))
    rows = spark.read.parquet(staged)
    covered = rows.select(bucket_start(epoch_ms(F.col("createdtime")), 10_000).alias("bucket")).distinct()
    path = write_counts(logs.crash_count(rows), table_dir, CRASH_COUNT_KEY, covered)
    written = spark.read.parquet(path).select(*CRASH_COUNT_KEY, "crashcount")
    return written.join(covered, "bucket", "left_semi").select(*CRASH_COUNT_KEY, "crashcount")


def crash_counts_from_reports(spark: SparkSession, root: str) -> DataFrame:
    """Crash counts rebuilt from the raw reports into a crash_count table."""
    return repair_crash_counts(spark, root, new_run_dir(spark, "crash_count"))


def reports_as_writes(spark: SparkSession, root: str, after_seq: int) -> DataFrame:
    """Accepted crash reports as error_log writes ordered after `after_seq`.

    A redelivered report (same msg_offset, identical by promise) is written once;
    write_seq follows the reports' arrival order, so a later report of a key wins.
    """
    from vigil.operators.decode import accepted

    reports = accepted(cur.decoded_reports(spark, root)).dropDuplicates(["msg_offset"])
    seq = F.lit(after_seq + 1) + F.col("msg_offset")  # offsets start at 0
    # The report's own column order differs from the table's; insertion is by name.
    return reports.select("useragent", "errorstring", "errorcode", "doctype", "createdtime", "userid",
                          seq.alias("write_seq"))


def insert_reports_into(spark: SparkSession, root: str, log_dir: str) -> DataFrame:
    """Insert the decoded crash reports into error_log by column name; the current log after.

    The stored log is only read: the inserted writes are appended as a new version
    under `log_dir`, and the current rows are the latest write per key over both.
    """
    stored = read_table(spark, root, "error_log").select(*cur.ERROR_LOG)
    last = stored.agg(F.max("write_seq")).first()[0] or 0
    writes = insert_by_name(reports_as_writes(spark, root, last), stored)
    path = write_version(writes, log_dir)
    log = stored.unionByName(spark.read.parquet(path))
    return latest(log, ["userid", "createdtime"], ["write_seq"]).select(*cur.ERROR_LOG)


def insert_reports(spark: SparkSession, root: str) -> DataFrame:
    """The current error_log after inserting every accepted crash report."""
    return insert_reports_into(spark, root, new_run_dir(spark, "error_log_inserts"))


def login_counts_into(spark: SparkSession, root: str, table_dir: str, width_ms: int = 10_000) -> DataFrame:
    """Count login attempts per (userid, bucket) into the login_count table at `table_dir`."""
    counts = logs.login_count(cur.user_logins_current(spark, root), width_ms)
    path = write_counts(counts, table_dir, LOGIN_COUNT_KEY)
    return spark.read.parquet(path).select(*LOGIN_COUNT_KEY, "logincount")


def login_counts(spark: SparkSession, root: str) -> DataFrame:
    """Login attempts per (userid, 10 s bucket) over the current login table, as written."""
    return login_counts_into(spark, root, new_run_dir(spark, "login_count"))


def daily_login_successes(spark: SparkSession, root: str) -> DataFrame:
    """Successful logins per (userid, UTC day) over the current login table."""
    return logs.daily_success_count(cur.user_logins_current(spark, root))


def user_time_slice(spark: SparkSession, root: str, userid: str = HOT_USER, after: str = SLICE_LO, before: str = SLICE_HI) -> DataFrame:
    """One user's crash-log rows strictly between two instants, newest first.

    userid and createdtime are key columns, so the filter runs (and is pushed to the
    scan) before the current row is chosen.
    """
    sliced = logs.time_slice(read_table(spark, root, "error_log"), userid, after, before)
    rows = latest(sliced, ["userid", "createdtime"], ["write_seq"])
    return rows.select(*cur.ERROR_LOG[:-1]).orderBy(F.col("createdtime").desc())


def write_clustered_log(log: DataFrame, table_dir: str) -> str:
    """Write the crash log range-partitioned by userid and sorted newest first per user.

    Range partitioning on (userid, createdtime) spreads a hot user over many files
    while keeping each file's rows in clustering order.
    """
    ordered = log.repartitionByRange(F.col("userid"), F.col("createdtime").desc())
    return write_version(ordered, table_dir, sort_within=[F.col("userid"), F.col("createdtime").desc()])


def clustered_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the current crash log in clustering order, then number rows newest first."""
    path = write_clustered_log(cur.error_log_current(spark, root), new_run_dir(spark, "error_log_clustered"))
    return logs.newest_first(spark.read.parquet(path))


def user_day(spark: SparkSession, root: str, user_id: int = int(HOT_USER), day: int = LOOKUP_DAY) -> DataFrame:
    """One user's logins on one UTC day (days since 1970) in time order, numbered from 1.

    The user and day are key columns, so the lookup prunes before the current row
    is chosen; numbering stays distributed even for the hot user.
    """
    key = (F.col("user_id") == user_id) & (F.col("day_offset") == day)
    rows = cur.user_logins_current(spark, root, key)
    return positions(rows.select("timestamp", "login_success", "error_id"), [], [F.col("timestamp").asc()])


def search_histogram(spark: SparkSession, root: str, word: str = HISTOGRAM_WORD, grain_ms: int = 60_000) -> DataFrame:
    """Current crash-log rows whose error text holds `word`, per minute or another grain."""
    found = cur.error_log_matches(spark, root, has_word(F.col("errorstring"), word), ["createdtime"])
    return logs.time_histogram(found, F.lit(True), grain_ms)


def crashes_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Every current crash with the login that opened its session and the time since then."""
    crashes = cur.error_log_current(spark, root).filter(logs.is_crash(F.col("errorcode")))
    logins = cur.user_logins_current(spark, root).filter("login_success")
    return with_login(
        crashes.select("userid", "createdtime", "doctype", "useragent"),
        logins.select(F.col("user_id").cast("string").alias("userid"), F.col("timestamp").alias("login_time")),
    )


def crash_grains(spark: SparkSession, root: str) -> DataFrame:
    """Crashes per bucket at the 10 s, 1 min, 10 min, 1 h and 1 day grains at once."""
    return logs.crash_counts_by_grain(cur.error_log_current(spark, root))


def breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Counts by errorcode, by doctype, by both and in total over the current crash log."""
    return logs.error_breakdown(cur.error_log_current(spark, root))


# Reference SQL (DuckDB, tables as views).
_LOG = cur.ERROR_LOG_CURRENT_SQL
_LOGINS = cur.USER_LOGINS_CURRENT_SQL
_WORDS = "regexp_extract_all(lower({c}), '[a-z0-9]+')"

CRASH_COUNT_SQL = f"""
SELECT useragent, doctype, (epoch_ms(createdtime) // 10000) * 10000 AS bucket, CAST(count(*) AS INTEGER) AS crashcount
FROM ({_LOG}) WHERE errorcode = 'Crash' GROUP BY ALL
"""

LOGIN_COUNT_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS userid, ("timestamp" // 10000) * 10000 AS bucket, CAST(count(*) AS INTEGER) AS logincount
FROM ({_LOGINS}) GROUP BY ALL
"""

LOGIN_SUCCESS_COUNT_DAILY_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS userid, ("timestamp" // 86400000) * 86400000 AS bucket,
       CAST(count(*) AS INTEGER) AS logincount
FROM ({_LOGINS}) WHERE login_success GROUP BY ALL
"""

# 09:00 and 11:00 UTC on 2026-02-04 in epoch milliseconds.
TIME_SLICE_SQL = f"""
SELECT userid, createdtime, doctype, errorcode, errorstring, useragent FROM ({_LOG})
WHERE userid = '424242' AND epoch_ms(createdtime) > 1770195600000 AND epoch_ms(createdtime) < 1770202800000
ORDER BY createdtime DESC
"""

NEWEST_FIRST_SQL = f"""
SELECT userid, createdtime, CAST(row_number() OVER (PARTITION BY userid ORDER BY createdtime DESC) AS INTEGER) AS position
FROM ({_LOG})
"""

USER_DAY_LOGINS_SQL = f"""
SELECT "timestamp", login_success, error_id, CAST(row_number() OVER (ORDER BY "timestamp") AS INTEGER) AS position
FROM ({_LOGINS}) WHERE user_id = 424242 AND day_offset = 20488
"""

TIME_HISTOGRAM_SQL = f"""
SELECT (epoch_ms(createdtime) // 60000) * 60000 AS bucket, count(*) AS matches
FROM ({_LOG}) WHERE list_contains({_WORDS.format(c='errorstring')}, 'sync') GROUP BY ALL
"""

CRASH_COUNTS_BY_GRAIN_SQL = f"""
WITH c AS (SELECT epoch_ms(createdtime) AS ms FROM ({_LOG}) WHERE errorcode = 'Crash'),
g(grain, w) AS (VALUES ('10s', 10000), ('1m', 60000), ('10m', 600000), ('1h', 3600000), ('1d', 86400000))
SELECT grain, (ms // w) * w AS bucket, count(*) AS crashes FROM c, g GROUP BY ALL
"""

ERROR_BREAKDOWN_SQL = f"""
SELECT CAST(grouping(errorcode, doctype) AS INTEGER) AS level, errorcode, doctype, count(*) AS errors
FROM ({_LOG}) GROUP BY CUBE (errorcode, doctype)
"""

CRASHES_BY_SESSION_SQL = f"""
SELECT c.userid, c.createdtime, c.doctype, c.useragent, l.login_time, epoch_ms(c.createdtime) - l.login_time AS session_ms
FROM (SELECT * FROM ({cur.ERROR_LOG_CURRENT_SQL}) WHERE errorcode = 'Crash') c
ASOF LEFT JOIN (SELECT DISTINCT CAST(user_id AS VARCHAR) AS userid, "timestamp" AS login_time
                FROM ({cur.USER_LOGINS_CURRENT_SQL}) WHERE login_success) l
ON c.userid = l.userid AND epoch_ms(c.createdtime) >= l.login_time
"""
