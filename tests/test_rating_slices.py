"""Moving averages from slices of time equal those over sliding windows, with one stored group per event."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.sqlcheck import rows_of
from vigil.operators.ratings import moving_average, moving_average_of_slices, slice_sums


def test_slices_hold_each_event_once_and_give_the_windows(spark):
    times = [0, 9_999, 10_000, 59_999, 60_000, 1_000_000, -1]  # made up, at the edges of slices and windows
    events = spark.createDataFrame([(m, 0.5 * i, t) for m in (1, 2) for i, t in enumerate(times)], "movie_id int, rating float, ms long")
    events = events.select("movie_id", "rating", F.timestamp_millis("ms").alias("event_time"))
    slices = slice_sums(events)
    assert slices.count() == 2 * 6
    expected = moving_average(events)
    assert rows_of(moving_average_of_slices(slices)) == rows_of(expected)


def test_stream_keeps_ratings_until_their_last_window_has_passed(spark, tmp_path):
    from vigil.streaming import ingest as streaming

    schema = "topic string, part_no int, msg_offset long, msg_key string, msg_value string, broker_time timestamp"
    # Made-up messages: the second batch moves the watermark, the third brings ratings 10:30 and 12:00 late.
    for at, ms in enumerate([(2_000_000,), (2_000_500,), (1_370_000, 1_280_000)]):
        rows = [("ratings", 0, 10 * at + i, None, f"1::7::4.0::{t}", None) for i, t in enumerate(ms)]
        spark.createDataFrame(rows, schema).withColumn("broker_time", F.timestamp_millis(F.lit(0))).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        streaming._await(spark, [streaming.start_update_log(streaming.rating_slice_stream(stream), str(tmp_path / "out"), "rating_slices")])
    kept = streaming.latest_updates(spark, str(tmp_path / "out"), "rating_slices", ["movie_id", "slice_start"], ["slice_start"])
    assert sorted(r[0] for r in kept.collect()) == [1_370_000, 2_000_000]
