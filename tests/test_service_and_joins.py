"""The ingest service, and failed logins joined with their error text, on messages made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.conftest import table_dirs
from tests.sqlcheck import assert_same, duck
from vigil.sinks.store import read_versioned
from vigil.sources.schemas import BROKER_MESSAGES
from vigil.streaming import compaction, failed_logins, ingest

START = datetime(2026, 2, 3)


def arrive(spark, folder: str, rows: list[tuple[int, str, str]]) -> None:
    """Messages as (minute of arrival, topic, value), the minute being their offset too."""
    made = [(topic, 0, minute, None, value, START + timedelta(minutes=minute)) for minute, topic, value in rows]
    spark.createDataFrame(made, BROKER_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_either_message_may_come_first_and_later_ones_correct_earlier_rows(spark, tmp_path):
    out, arrived = f"{tmp_path}/out", f"{tmp_path}/in"

    def table() -> list[tuple]:
        ingest._await(spark, [failed_logins.start_failed_logins(spark, arrived, out)])
        return sorted((r.user_id, r.error_id, r.error_msg) for r in failed_logins.failed_logins(spark, out).collect())

    arrive(spark, arrived, [(1, "login_msgs", "1::false::7::10"), (2, "error_msgs", "8::eight::5"), (3, "login_msgs", "5::true::0::10")])
    assert table() == [(1, 7, None)]
    arrive(spark, arrived, [(4, "error_msgs", "7::seven::5"), (5, "login_msgs", "2::false::8::10"), (6, "login_msgs", "3::false::0::10")])
    assert table() == [(1, 7, "seven"), (2, 8, "eight"), (3, 0, None)]
    assert compaction.compact_tables(spark, out)["failed_logins"]
    arrive(spark, arrived, [(5000, "error_msgs", "7::again::5"), (0, "error_msgs", "8::older::5"), (5001, "login_msgs", "2::true::0::10"), (5002, "error_msgs", "0::zero::5")])
    assert table() == [(1, 7, "again"), (3, 0, "zero")]
    assert table() == [(1, 7, "again"), (3, 0, "zero")]  # started again without new messages


def test_failed_logins_equal_sql(spark, data_dir):
    for root in table_dirs(data_dir):
        assert_same(failed_logins.stream_failed_logins(spark, root), duck(root), failed_logins.FAILED_LOGINS_SQL)
