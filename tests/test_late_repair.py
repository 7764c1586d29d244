"""Late crash reports: find them exactly, and repair the buckets a watermarked stream cut short."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tests.sqlcheck import rows_of
from vigil.operators.lateness import possibly_late, prior_max
from vigil.sinks.store import new_run_dir, read_versioned
from vigil.streaming import ingest as streaming

T0 = datetime(2026, 2, 3, 10, 0, 0, tzinfo=timezone.utc)


def _report(user, created, agent="Agent/1", doctype="sheet", code=None):
    body = {"userid": user, "createdtime": created, "doctype": doctype, "useragent": agent,
            "errorstring": "at calc()\nat main()"}
    if code is not None:
        body["errorcode"] = code
    return json.dumps(body)


# Made-up crash reports for the test, in arrival order: (msg_offset, report).
FIRST_FILE = [
    (1, _report("u1", "2026-02-03 10:00:00+0000")),
    (2, _report("u2", "2026-02-03 11:00:05+0100")),  # 10:00:05 UTC, same bucket as u1
    (3, _report("u3", "2026-02-03 11:00:00+0000")),
    (3, _report("u3", "2026-02-03 11:00:00+0000")),  # redelivered exactly
]
SECOND_FILE = [
    (4, _report("u6", "2026-02-03 10:59:55+0000")),  # in time
]
# With two stateful operators Spark drops late rows by the watermark of the batch
# before, so rows late since the first file are dropped from the third on.
THIRD_FILE = [
    (5, _report("u4", "2026-02-03 10:00:03+0000")),  # late: the watermark is at 10:50 by now
    (6, _report("u1", "2026-02-03 10:00:00+0000", agent="Agent/2")),  # late correction, not the first arrival
    (7, _report("u5", "2026-02-03 10:00:07+0000", code="Hang")),  # late, but not a crash
    (8, '{"userid": "u7", "createdtime": "2026-02-03 1'),  # truncated JSON
]


def _write(path, rows, mtime):
    table = pa.table({
        "msg_offset": pa.array([r[0] for r in rows], pa.int64()),
        "part_no": pa.array([0] * len(rows), pa.int32()),
        "msg_key": pa.array([None] * len(rows), pa.string()),
        "report": pa.array([r[1] for r in rows], pa.string()),
        "broker_time": pa.array([T0] * len(rows), pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def _brute_force_counts(rows):
    """Exact crash counts in plain Python: first arrival per (userid, createdtime) of the crashes."""
    first = {}
    for offset, raw in sorted(rows):
        try:
            r = json.loads(raw)
        except ValueError:
            continue
        if r.get("errorcode", "Crash") != "Crash":
            continue
        ms = int(datetime.strptime(r["createdtime"], "%Y-%m-%d %H:%M:%S%z").timestamp() * 1000)
        first.setdefault((r["userid"], ms), (r["useragent"], r["doctype"], ms - ms % 10_000))
    counts = {}
    for group in first.values():
        counts[group] = counts.get(group, 0) + 1
    return sorted((a, d, b, n) for (a, d, b), n in counts.items())


def test_prior_max_matches_a_running_maximum(spark):
    # Blocks of 3 offsets, so the maximum carries across several blocks.
    values = [(1, 5), (2, 3), (3, 9), (5, 1), (6, 4), (7, 2), (8, 12), (11, 7), (12, None), (13, 6)]
    df = spark.createDataFrame(values, "o long, v long")
    got = sorted((r["o"], r["prior_max"]) for r in prior_max(df, "v", "o", block=3).collect())
    best, want = None, []
    for o, v in values:
        want.append((o, best))
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


def test_prior_max_keeps_large_offsets_apart(spark):
    # Offsets near the top of the bigint range keep their order and their blocks.
    base = 2**62
    values = [(base + 1, 10), (base + 2, 30), (base + 3, 20), (base + 2**20 + 1, 5)]
    df = spark.createDataFrame(values, "o long, v long")
    got = sorted((r["o"], r["prior_max"]) for r in prior_max(df, "v", "o").collect())
    assert got == [(base + 1, None), (base + 2, 10), (base + 3, 30), (base + 2**20 + 1, 30)]


def test_possibly_late_flags_rows_behind_an_earlier_maximum(spark):
    df = spark.createDataFrame([(1, 100), (2, 50), (3, 95), (4, 200), (5, 101), (6, 150)], "o long, t long")
    late = sorted(r["o"] for r in possibly_late(df, "t", "o", delay_ms=10).collect())
    assert late == [2, 5, 6]


def test_repair_restores_exact_counts_after_late_drops(spark):
    folder = tempfile.mkdtemp(prefix="reports-")
    _write(os.path.join(folder, "part-1.parquet"), FIRST_FILE, 1_700_000_000)
    _write(os.path.join(folder, "part-2.parquet"), SECOND_FILE, 1_700_000_100)
    _write(os.path.join(folder, "part-3.parquet"), THIRD_FILE, 1_700_000_200)
    out_dir = new_run_dir(spark, "late_repair_test")
    changed = streaming.crash_count_late_repair_into(spark, folder, out_dir, max_files_per_trigger=1)

    b10 = int(T0.timestamp() * 1000)
    assert sorted(tuple(r) for r in changed.collect()) == [("Agent/1", "sheet", b10, 2, 3)]

    repaired = read_versioned(spark, f"{out_dir}/crash_count_table")
    want = _brute_force_counts(FIRST_FILE + SECOND_FILE + THIRD_FILE)
    got = repaired.select("useragent", "doctype", "bucket", "crashcount").collect()
    assert sorted(tuple(r) for r in got) == want


def test_repair_over_stored_reports_equals_a_full_recount(spark, data_dir):
    from tests.conftest import table_dirs
    from vigil.sources.messages import read_crash_reports
    from vigil.sources.tables import table_path

    for root in table_dirs(data_dir):
        out_dir = new_run_dir(spark, "late_repair_stored")
        path = table_path(root, "crash_reports")
        streaming.crash_count_late_repair_into(spark, path, out_dir)
        repaired = read_versioned(spark, f"{out_dir}/crash_count_table")
        exact = streaming.exact_crash_counts(streaming.crash_rows(read_crash_reports(spark, path)))
        assert rows_of(repaired.select(*exact.columns)) == rows_of(exact)
