"""Current rows of the stored keyed tables, and the tables the ingest jobs keep.

A stored keyed table is a log of writes: the highest `write_seq` per key is
current.  Ingested message tables order arrivals by (broker_time, part_no,
msg_offset), crash reports by msg_offset.  Filters on key columns may run before
the choice of the current row (they drop whole keys, and reach the Parquet scan);
filters on other columns must run after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import decode
from vigil.operators.keyed import latest
from vigil.sources.messages import read_crash_reports, read_messages
from vigil.sources.schemas import KEYS
from vigil.sources.tables import read_table, table_path

ERROR_LOG = ["userid", "createdtime", "doctype", "errorcode", "errorstring", "useragent", "write_seq"]
USER_LOGINS = ["user_id", "day_offset", "timestamp", "login_success", "error_id", "write_seq"]
MOVIE_RATINGS = ["movie_id", "user_id", "rating", "timestamp", "write_seq"]

ARRIVAL = ["broker_time", "part_no", "msg_offset"]


def current(df: DataFrame, table: str, columns: list[str], key_filter: Column | None = None) -> DataFrame:
    """Latest write per key of a stored keyed table, optionally narrowed by a key filter."""
    if key_filter is not None:
        df = df.filter(key_filter)
    return latest(df, KEYS[table], ["write_seq"]).select(*columns)


def error_log_current(spark: SparkSession, root: str, key_filter: Column | None = None) -> DataFrame:
    """Current error_log rows: the last write per (userid, createdtime)."""
    return current(read_table(spark, root, "error_log"), "error_log", ERROR_LOG, key_filter)


def error_log_matches(spark: SparkSession, root: str, test: Column, columns: list[str]) -> DataFrame:
    """`columns` of the current error_log rows that pass `test`, a condition on any of the log's columns.

    The test runs before the current row is chosen and its outcome is decided after, so an
    overwritten match stays hidden while only the text of matching rows is shuffled.
    """
    key = KEYS["error_log"]
    tested = read_table(spark, root, "error_log").withColumn("_found", test)
    kept = [F.when(F.col("_found"), F.col(c)).alias(c) for c in columns if c not in key]
    return latest(tested.select(*key, "write_seq", "_found", *kept), key, ["write_seq"]).filter("_found").select(*columns)


def user_logins_current(spark: SparkSession, root: str, key_filter: Column | None = None) -> DataFrame:
    """Current user_logins rows: the last write per (user_id, day_offset, timestamp)."""
    return current(read_table(spark, root, "user_logins"), "user_logins", USER_LOGINS, key_filter)


def ratings_current(spark: SparkSession, root: str, key_filter: Column | None = None) -> DataFrame:
    """Current movie_ratings rows: the last write per (movie_id, user_id)."""
    return current(read_table(spark, root, "movie_ratings"), "movie_ratings", MOVIE_RATINGS, key_filter)


def movies(spark: SparkSession, root: str) -> DataFrame:
    """The movie catalogue (one row per movie_id)."""
    return read_table(spark, root, "movies")


# Tables the ingest jobs keep from broker messages: the last accepted arrival per key.


def logins_table(decoded_accepted: DataFrame) -> DataFrame:
    """user_logins as login ingest leaves it, one row per (user_id, day_offset, timestamp)."""
    return latest(decoded_accepted, KEYS["user_logins"], ARRIVAL).select(*decode.LOGIN_TABLE_COLUMNS)


def error_msgs_table(decoded_accepted: DataFrame) -> DataFrame:
    """error_msgs as error ingest leaves it, one row per error_id."""
    return latest(decoded_accepted, KEYS["error_msgs"], ARRIVAL).select(*decode.ERROR_COLUMNS)


def rating_by_movie_table(decoded_accepted: DataFrame) -> DataFrame:
    """rating_by_movie as rating ingest leaves it, one row per (movie_id, user_id)."""
    return latest(decoded_accepted, KEYS["rating_by_movie"], ARRIVAL).select(
        "movie_id", "user_id", "rating", "timestamp"
    )


def error_log_from_reports(decoded_accepted: DataFrame) -> DataFrame:
    """error_log as crash-report ingest leaves it: the last arrival (msg_offset) per key."""
    return latest(decoded_accepted, KEYS["error_log"], ["msg_offset"]).select(*decode.CRASH_COLUMNS)


def error_msgs(spark: SparkSession, root: str) -> DataFrame:
    """The error_msgs table rebuilt from the stored error messages."""
    msgs = read_messages(spark, table_path(root, "broker_messages"), "error_msgs")
    return error_msgs_table(decode.accepted(decode.decode_errors(msgs)))


def decoded_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every stored crash report decoded, with its reason (NULL when accepted)."""
    return decode.decode_crash_reports(read_crash_reports(spark, table_path(root, "crash_reports")))


# Reference SQL (DuckDB, tables as views): the current rows of each stored keyed table.
ERROR_LOG_CURRENT_SQL = """
SELECT userid, createdtime, doctype, errorcode, errorstring, useragent, write_seq
FROM error_log
QUALIFY row_number() OVER (PARTITION BY userid, createdtime ORDER BY write_seq DESC) = 1
"""

USER_LOGINS_CURRENT_SQL = """
SELECT user_id, day_offset, "timestamp", login_success, error_id, write_seq
FROM user_logins
QUALIFY row_number() OVER (PARTITION BY user_id, day_offset, "timestamp" ORDER BY write_seq DESC) = 1
"""

RATINGS_CURRENT_SQL = """
SELECT movie_id, user_id, rating, "timestamp", write_seq
FROM movie_ratings
QUALIFY row_number() OVER (PARTITION BY movie_id, user_id ORDER BY write_seq DESC) = 1
"""

# Decoding of `::` messages in SQL: fields trimmed of characters up to U+0020.
_FIELD = "regexp_replace(string_split(msg_value, '::')[{i}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_INT = "CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS {t}) END"


def _int_field(i: int, sql_type: str = "INTEGER") -> str:
    f = _FIELD.format(i=i)
    return _INT.format(f=f, t=sql_type)


ERROR_MSGS_DECODED_SQL = f"""
SELECT part_no, msg_offset, broker_time, {_int_field(1)} AS error_id, {_FIELD.format(i=2)} AS error_msg,
       {_int_field(3, 'BIGINT')} AS error_time
FROM broker_messages
WHERE topic = 'error_msgs' AND msg_value IS NOT NULL AND len(string_split(msg_value, '::')) >= 3
"""

ERROR_MSGS_TABLE_SQL = f"""
SELECT error_id, error_msg, error_time FROM ({ERROR_MSGS_DECODED_SQL})
WHERE error_id IS NOT NULL AND error_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY error_id ORDER BY broker_time DESC, part_no DESC, msg_offset DESC) = 1
"""
