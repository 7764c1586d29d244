"""Encoding rows as broker messages in the `::` wire format, and writing them.

Keys keep one entity's messages in one broker partition, so retries repeat the
same key and a user's messages stay in order.  Rows that cannot be encoded so that
decoding gives them back are refused and returned beside the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.parse import FIELD_SEPARATOR


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _split(rows: DataFrame, ok: Column, topic: str, key: Column, value: Column) -> tuple[DataFrame, DataFrame]:
    good = rows.filter(ok).select(F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"))
    return good, rows.filter(~ok)


def login_messages(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, refused rows) for login rows: value user_id::login_success::error_id::timestamp."""
    cols = ["user_id", "login_success", "error_id", "timestamp"]
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    value = F.concat_ws(
        FIELD_SEPARATOR, _text("user_id"), F.lower(_text("login_success")), _text("error_id"), _text("timestamp")
    )
    return _split(rows, ok, "login_msgs", _text("user_id"), value)


def error_messages(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, refused rows) for error rows: value error_id::error_msg::error_time.

    Text holding '::' or ending in ':' would move the field boundary, so it is refused.
    """
    msg = F.col("error_msg")
    ok = (
        F.col("error_id").isNotNull()
        & msg.isNotNull()
        & F.col("error_time").isNotNull()
        & ~msg.contains(FIELD_SEPARATOR)
        & ~msg.endswith(":")
    )
    value = F.concat_ws(FIELD_SEPARATOR, _text("error_id"), msg, _text("error_time"))
    return _split(rows, F.coalesce(ok, F.lit(False)), "error_msgs", _text("error_id"), value)


def write_message_files(messages: DataFrame, path: str) -> None:
    """Write (topic, key, value) messages as Parquet message files, one folder per topic."""
    messages.write.mode("errorifexists").parquet(path)


def send_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, key, value) messages to Kafka (needs the Kafka connector)."""
    (
        messages.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
