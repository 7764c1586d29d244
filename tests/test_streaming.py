"""Streaming ingest ends in the same tables as the batch backfill, and restarts change nothing."""

from __future__ import annotations

import os

from tests.conftest import table_dirs
from tests.sqlcheck import rows_of
from vigil.plans import crashlog, current, ratings
from vigil.sinks.store import new_run_dir, read_versioned
from vigil.sources.tables import table_path
from vigil.streaming import ingest as streaming


def test_restart_and_replay_change_nothing(spark, data_dir):
    root = table_dirs(data_dir)[1]
    out = new_run_dir(spark, "restart_test")
    path = table_path(root, "broker_messages")
    for _ in range(2):
        q = streaming.start_topic_ingest(spark, path, "login_msgs", out)
        q.awaitTermination()
    logged = streaming.table_log(spark, out, "user_logins")
    assert logged.select("batch").distinct().count() == 1
    first = rows_of(streaming.current_table(spark, out, "user_logins", ["user_id", "day_offset", "timestamp"], streaming.ARRIVAL))
    streaming.write_batch_once(logged.limit(0), f"{out}/user_logins", 0)
    again = rows_of(streaming.current_table(spark, out, "user_logins", ["user_id", "day_offset", "timestamp"], streaming.ARRIVAL))
    assert first == again


def test_telemetry_accounts_for_every_message(spark, data_dir):
    root = table_dirs(data_dir)[0]
    summary = {r.topic: r for r in streaming.stream_telemetry(spark, root).collect()}
    assert set(summary) == {"login_msgs", "error_msgs"}
    for r in summary.values():
        assert r.accepted + r.rejected == r.messages
    assert summary["error_msgs"].keys == current.error_msgs(spark, root).count()


def test_crash_count_from_reports_and_preview(spark, data_dir):
    root = table_dirs(data_dir)[1]
    counts = crashlog.crash_counts_from_reports(spark, root)
    assert counts.filter("crashcount <= 0").count() == 0
    preview = streaming.stream_preview(spark, root)
    assert 0 < preview.count() <= streaming.PREVIEW_ROWS * max(1, len(os.listdir(root)))
    assert ratings.refresh(spark, root).count() == 4
