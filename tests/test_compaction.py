"""Compacted streamed tables read the same as uncompacted ones, whatever arrives afterwards."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.sqlcheck import rows_of
from vigil.operators import decode
from vigil.sinks import snapshots
from vigil.sources.messages import stream_crash_reports, stream_messages
from vigil.sources.schemas import BROKER_MESSAGES, CRASH_REPORTS
from vigil.streaming import compaction, ingest

START = datetime(2026, 2, 3)


def arrive(spark, folder: str, rows: list[tuple[int, int, str]]) -> None:
    """Messages made up for the test: (minute of arrival, offset, value)."""
    made = [("error_msgs", 0, offset, None, value, START + timedelta(minutes=minute)) for minute, offset, value in rows]
    spark.createDataFrame(made, BROKER_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder: str, out: str) -> None:
    source = stream_messages(spark, folder)
    ingest._await(spark, [ingest.start_topic_ingest(spark, folder, "error_msgs", out, subscribed=source)])


def test_later_arrivals_replace_compacted_rows_and_older_ones_do_not(spark, tmp_path):
    out, arrived = f"{tmp_path}/out", f"{tmp_path}/in"
    arrive(spark, arrived, [(5, 1, "1::five::86400000"), (1, 2, "1::one::0"), (2, 3, "2::two::0"), (2, 4, "broken")])
    stream(spark, arrived, out)
    assert compaction.compact_tables(spark, out)["error_msgs"]
    arrive(spark, arrived, [(3, 5, "1::older::0"), (9, 6, "2::newer::-1"), (9, 7, "3::new::5")])
    stream(spark, arrived, out)

    def table() -> list[tuple]:
        return sorted(tuple(r) for r in ingest.current_table(spark, out, "error_msgs", decode.ERROR_COLUMNS, ingest.ARRIVAL).collect())

    expected = [(1, "five", 86400000), (2, "newer", -1), (3, "new", 5)]
    assert table() == expected
    assert compaction.compact_tables(spark, out)["error_msgs"]
    assert table() == expected
    assert sorted(compaction.stored_days(spark, out).collect()) == [("error_msgs", -1, 1), ("error_msgs", 0, 1), ("error_msgs", 1, 1)]
    before = snapshots.newest_snapshot(spark, f"{out}/error_msgs")
    assert not compaction.compact_tables(spark, out)["error_msgs"]
    assert snapshots.newest_snapshot(spark, f"{out}/error_msgs") == before
    assert len(snapshots.superseded(spark, f"{out}/error_msgs")) == 3
    assert ingest.quarantine(spark, out, "error_msgs").count() == 1


def test_unfinished_batches_and_snapshots_are_not_read(spark, tmp_path):
    log = f"{tmp_path}/log"
    frame = spark.createDataFrame([(1, "a")], "key int, value string")
    ingest.write_batch_once(frame, log, 0)
    assert snapshots.compact(spark, log, lambda rows: rows, ["key"])
    for path in (f"{log}/batch=1", f"{log}_snapshots/through-1/v00001"):
        frame.write.parquet(path)
        (tmp_path / path / "_SUCCESS").unlink()
    assert rows_of(snapshots.read_compacted(spark, log)) == rows_of(frame.selectExpr("key", "value", "0 AS batch"))


def test_crash_counts_go_on_from_compacted_first_crashes(spark, tmp_path):
    out, arrived = f"{tmp_path}/out", f"{tmp_path}/in"

    def count(first: int, users: list[str]) -> list[tuple]:
        """Counts after more reports, made up for the test, of crashes in one 10 second bucket."""
        text = '{"userid":"%s","createdtime":"2026-02-03 00:00:01+0000","doctype":"word"}'
        rows = [(first + i, 0, None, text % user, START) for i, user in enumerate(users)]
        spark.createDataFrame(rows, CRASH_REPORTS).coalesce(1).write.mode("append").parquet(arrived)
        ingest._await(spark, [ingest.start_crash_count(stream_crash_reports(spark, arrived), out)])
        return [(r.doctype, r.crashcount) for r in ingest.streamed_crash_counts(spark, out).collect()]

    assert count(0, ["a", "b", "a"]) == [("word", 2)]
    assert compaction.compact_tables(spark, out)["first_crashes"]
    assert count(3, ["c", "b"]) == [("word", 3)]
    assert len(snapshots.superseded(spark, f"{out}/first_crashes")) >= 1
