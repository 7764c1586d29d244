"""Streams that go on after catching up, and stop together.  All messages are made up for these tests."""

from __future__ import annotations

import time
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from vigil.operators import decode
from vigil.sinks.store import new_run_dir
from vigil.sources.messages import reports_of, stream_messages
from vigil.sources.schemas import BROKER_MESSAGES
from vigil.streaming import ingest

REPORT = '{"userid": "u%d", "createdtime": "2026-02-03 10:00:00+0000", "doctype": "sheet", "useragent": "a", "errorstring": "x"}'


def add_report(spark, folder, n):
    row = {"topic": "reports", "part_no": 0, "msg_offset": n, "msg_key": None, "msg_value": REPORT % n, "broker_time": datetime(2026, 2, 3, 10, tzinfo=timezone.utc)}
    rows = spark.createDataFrame([tuple(row[f.name] for f in BROKER_MESSAGES)], BROKER_MESSAGES)
    rows.coalesce(1).write.mode("append").parquet(folder)


def users(spark, out):
    if not ingest._exists(spark, f"{out}/error_log/batch=0/_SUCCESS"):
        return []
    return sorted(r.userid for r in ingest.current_table(spark, out, "error_log", decode.CRASH_COLUMNS, ingest.CRASH_ORDER).collect())


def test_service_takes_messages_that_arrive_after_it_caught_up(spark, tmp_path):
    folder, out = str(tmp_path / "messages"), new_run_dir(spark, "service_test")
    add_report(spark, folder, 1)
    query = ingest.start_crash_ingest(reports_of(stream_messages(spark, folder)), out, cadence="200 milliseconds")
    seen, until = [], time.monotonic() + 60

    def stopping():
        query.processAllAvailable()
        seen.append(users(spark, out))
        if len(seen) == 1:
            add_report(spark, folder, 2)
        return seen[-1] == ["u1", "u2"] or time.monotonic() > until

    ingest.run_until(stopping, [query])
    assert seen[0] == ["u1"] and seen[-1] == ["u1", "u2"] and not query.isActive


def test_one_failure_stops_the_service(spark, tmp_path):
    folder = str(tmp_path / "messages")
    add_report(spark, folder, 1)
    messages = stream_messages(spark, folder)

    def fail(batch, batch_id):
        raise ValueError("made to fail")

    going = messages.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).trigger(processingTime="1 second").start()
    failing = messages.writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "b")).trigger(processingTime="1 second").start()
    with pytest.raises(StreamingQueryException):
        ingest.run_until(lambda: False, [going, failing])
    assert not going.isActive
