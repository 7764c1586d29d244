"""Explicit schemas of the stored tables and of the raw message sources."""

from __future__ import annotations

from pyspark.sql import types as T

BROKER_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

CRASH_REPORTS = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("report", T.StringType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

ACCOUNT_REQUESTS = T.StructType(
    [
        T.StructField("req_seq", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("expect_status", T.StringType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("requested_ms", T.LongType()),
    ]
)

# Fields of one crash report; `userid` as text also renders a JSON number as its digits.
CRASH_REPORT_JSON = T.StructType(
    [
        T.StructField("userid", T.StringType()),
        T.StructField("createdtime", T.StringType()),
        T.StructField("doctype", T.StringType()),
        T.StructField("errorcode", T.StringType()),
        T.StructField("errorstring", T.StringType()),
        T.StructField("useragent", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

ERROR_LOG_COLUMNS = ["userid", "createdtime", "doctype", "errorcode", "errorstring", "useragent"]

# Primary keys of the keyed tables; the highest `write_seq` per key is current.
KEYS = {
    "error_log": ["userid", "createdtime"],
    "user_logins": ["user_id", "day_offset", "timestamp"],
    "movie_ratings": ["movie_id", "user_id"],
    "movies": ["movie_id"],
    "accounts": ["userid"],
    "error_msgs": ["error_id"],
    "rating_by_movie": ["movie_id", "user_id"],
    "ratings_by_user": ["user_id", "movie_id"],
    "crash_count": ["useragent", "doctype", "bucket"],
    "login_count": ["userid", "bucket"],
}

TOPICS = ("login_msgs", "error_msgs", "ratings")
