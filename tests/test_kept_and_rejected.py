"""Nothing that arrives late is lost, and nothing malformed or out of range stops a job.

The reports and messages are made up for these tests, some of them malformed on purpose.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from vigil.operators import decode
from vigil.plans import crashlog
from vigil.sources.messages import stream_crash_reports
from vigil.streaming import ingest

GOOD = '{"userid":"1","createdtime":"2026-02-03 04:05:06+0000"}'


def test_archive_keeps_reports_of_any_age_once(spark, tmp_path):
    schema = "msg_offset long, part_no int, msg_key string, report string, broker_time timestamp"
    days = {1: 20, 2: 21, 3: 10, 4: 22}

    def arrive(offsets: list[int]) -> None:
        for i in offsets:
            row = (i, 0, None, GOOD, datetime(2026, 2, days[i]))
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    def archive() -> list[int]:
        reports = stream_crash_reports(spark, f"{tmp_path}/in")
        ingest._await(spark, [ingest.start_archive(reports, f"{tmp_path}/archive", f"{tmp_path}/checkpoint")])
        return sorted(r.msg_offset for r in spark.read.parquet(f"{tmp_path}/archive").collect())

    arrive([1, 2])
    assert archive() == [1, 2]
    arrive([4, 3, 1])  # one ten days older, one delivered again after a restart
    assert archive() == [1, 2, 3, 4]


def test_only_one_whole_json_object_is_a_report(spark):
    texts = [GOOD, GOOD + " x", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), "null", "[]", ""]
    texts += [GOOD + end for end in ("]", "] trailing", "][1", ',{"userid":"1"}],[')]  # as where an array was cut into lines
    texts += [GOOD.replace('"1"', value) for value in ("NaN", "-Infinity")] + [None]
    rows = spark.createDataFrame(list(enumerate(texts)), "msg_offset long, report string")
    reasons = [r.reason for r in decode.decode_crash_reports(rows).orderBy("msg_offset").collect()]
    assert reasons == [None, *["bad_json"] * 13, "null"]


def test_times_beyond_a_timestamp_are_rejected(spark):
    times = [0, -1, 9223372036854774, 9223372036854775807, -9223372036854775808, 186000000000000000]
    rows = spark.createDataFrame([(i, f"1::true::0::{t}") for i, t in enumerate(times)], "msg_offset long, msg_value string")
    got = decode.decode_logins(rows.withColumns({"topic": F.lit("login_msgs"), "part_no": F.lit(0)})).orderBy("msg_offset").collect()
    assert [(r.reason, r.day_offset) for r in got] == [(None, 0), (None, -1), (None, 106751991), *[("bad_time", None)] * 3]


def test_a_recount_drops_buckets_without_a_crash_left(spark, tmp_path):
    schema = "write_seq long, userid string, createdtime timestamp, doctype string, errorcode string, errorstring string, useragent string"
    at = datetime(2026, 2, 3)
    rows = [(1, "a", at, "d", "Crash", "", "u"), (2, "a", at, "d", "Hang", "", "u")]
    for n, expected in ((1, 1), (2, 0)):
        spark.createDataFrame(rows[:n], schema).write.parquet(f"{tmp_path}/{n}/error_log.parquet")
        assert crashlog.crash_counts_into(spark, f"{tmp_path}/{n}", f"{tmp_path}/counts").count() == expected
