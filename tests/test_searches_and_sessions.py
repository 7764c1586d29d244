"""Crash counts, sessions and searches on a few rows with results worked out by hand.

All reports, users and error texts below are made up for these tests.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from vigil.operators.ratings import top_by_category
from vigil.operators.sessions import with_login
from vigil.plans import crashlog, search
from vigil.sinks.store import new_run_dir
from vigil.sources.messages import stream_crash_reports
from vigil.streaming import ingest as streaming

T0 = datetime(2026, 2, 3, 10, 0, 0, tzinfo=timezone.utc)
B0 = int(T0.timestamp() * 1000)


def write_reports(path, reports):
    """Write (msg_offset, second, agent, errorcode) as raw reports of one user."""
    raw = [
        json.dumps({"userid": "u", "createdtime": f"2026-02-03 10:00:{s:02d}+0000", "doctype": "sheet", "useragent": agent, "errorstring": "x", "errorcode": code})
        for _, s, agent, code in reports
    ]
    pq.write_table(
        pa.table({
            "msg_offset": pa.array([r[0] for r in reports], pa.int64()),
            "part_no": pa.array([0] * len(reports), pa.int32()),
            "msg_key": pa.array(["u"] * len(reports), pa.string()),
            "report": pa.array(raw, pa.string()),
            "broker_time": pa.array([T0] * len(reports), pa.timestamp("us", tz="UTC")),
        }),
        path,
    )


def counted(df):
    return sorted((r.useragent, r.bucket, r.crashcount) for r in df.collect())


def test_stream_counts_the_first_arrival_whatever_file_holds_it(spark, tmp_path):
    folder = tmp_path / "reports"
    folder.mkdir()
    for i in range(8):  # the same 20 crashes in each file, the first arrivals in the last one read
        write_reports(folder / f"part-{i}.parquet", [(100 * (8 - i) + s, s, f"Agent/{8 - i}", "Crash") for s in range(20)])
    for files in (None, 1):
        out = new_run_dir(spark, "first_arrival_test")
        streaming.start_crash_count(stream_crash_reports(spark, str(folder), files), out).awaitTermination()
        assert counted(streaming.streamed_crash_counts(spark, out)) == [("Agent/1", B0, 10), ("Agent/1", B0 + 10_000, 10)]


def test_recount_clears_a_bucket_whose_only_crash_became_another_error(spark, tmp_path):
    table = new_run_dir(spark, "recount_test")
    path = os.path.join(tmp_path, "crash_reports.parquet")
    write_reports(path, [(1, 0, "A", "Crash"), (2, 15, "A", "Crash")])
    assert counted(crashlog.repair_crash_counts(spark, str(tmp_path), table)) == [("A", B0, 1), ("A", B0 + 10_000, 1)]
    later = tmp_path / "later"
    later.mkdir()
    write_reports(later / "crash_reports.parquet", [(1, 0, "A", "Crash"), (2, 15, "A", "Crash"), (3, 15, "A", "Hang")])
    assert counted(crashlog.repair_crash_counts(spark, str(later), table)) == [("A", B0, 1)]
    assert counted(crashlog.read_versioned(spark, table)) == [("A", B0, 1)]


def test_crashes_join_the_latest_login_before_them(spark):
    crashes = spark.sql("SELECT u AS userid, timestamp_millis(ms) AS createdtime, ms FROM VALUES ('a', 50), ('a', 100), ('a', 3450), ('a', -5), ('b', 70) AS t(u, ms)")
    logins = spark.createDataFrame([("a", 100), ("a", 60), ("a", 200), ("a", 3500), ("c", 1)], "userid string, login_time long")
    for block in (10, 1000, 10**9):
        got = {(r.userid, r.ms): (r.login_time, r.session_ms) for r in with_login(crashes, logins, block).collect()}
        assert got == {("a", 50): (None, None), ("a", 100): (100, 0), ("a", 3450): (200, 3250), ("a", -5): (None, None), ("b", 70): (None, None)}


def test_searches_take_any_value_and_hide_overwritten_matches(spark, tmp_path):
    rows = [
        (1, "u1", T0, "Sheet", "Crash", "Permission denied", "Agent 100%_x"),
        (2, "u2", T0, "Sheet", "Crash", "permisison lost", "Agent 100__x"),
        (3, "u3", T0, "Doc", "Crash", "permission denied", "agent 100%_x"),
        (4, "u3", T0, "Doc", "Hang", None, None),  # overwrites the write before
    ]
    log = spark.createDataFrame(rows, "write_seq long, userid string, createdtime timestamp, doctype string, errorcode string, errorstring string, useragent string")
    log.write.parquet(str(tmp_path / "error_log.parquet"))
    root = str(tmp_path)

    def users(df):
        return sorted(r.userid for r in df.collect())

    assert users(search.wildcard_agents(spark, root, "Agent 1?0%_*")) == ["u1"]
    assert users(search.wildcard_agents(spark, root, "?gent*")) == ["u1", "u2"]
    assert users(search.fuzzy_errors(spark, root, "PERMISSION")) == ["u1", "u2"]  # swapped letters are two edits
    assert users(search.fuzzy_errors(spark, root, "permission", 1)) == ["u1"]
    wanted = [search.Search("w", "errorstring", "term", "DENIED"), search.Search("h", "errorcode", "wildcard", "H*"), search.Search("none", "userid", "term", "u")]
    assert sorted((r.search, r.userid) for r in search.saved_searches(spark, root, wanted).collect()) == [("h", "u3"), ("w", "u1")]
    assert search.saved_searches(spark, root, []).count() == 0


def test_top_movies_break_ties_and_skip_rarely_rated_ones(spark):
    movies = spark.createDataFrame([(1, "a", "X|Y|X"), (2, "b", "X|"), (3, "c", None), (4, "d", "X"), (5, "e", "Y")], "movie_id long, title string, categories string")
    rated = [(1, 4.0)] * 2 + [(2, 4.0)] * 3 + [(3, 5.0)] * 3 + [(4, 5.0), (4, None)] + [(5, 4.0)] * 2
    ratings = spark.createDataFrame(rated, "movie_id long, rating float")
    got = sorted((r.category, r.position, r.movie_id) for r in top_by_category(movies, ratings, 2, 2).collect())
    assert got == [("X", 1, 2), ("X", 2, 1), ("Y", 1, 1), ("Y", 2, 5)]
