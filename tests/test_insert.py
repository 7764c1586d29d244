"""Inserting crash reports into the stored crash log by column name."""

from __future__ import annotations

import os

import pytest

from vigil.operators import decode
from vigil.operators.keyed import insert_by_name
from vigil.plans import crashlog
from vigil.plans import current as cur
from vigil.sinks.store import new_run_dir


def test_insert_by_name_orders_and_fills_columns(spark):
    table = spark.createDataFrame([], "write_seq bigint, userid string, doctype string")
    rows = spark.createDataFrame([("word", "7")], "doctype string, userid string")
    out = insert_by_name(rows, table)
    assert out.columns == ["write_seq", "userid", "doctype"]
    assert [tuple(r) for r in out.collect()] == [(None, "7", "word")]
    with pytest.raises(ValueError):
        insert_by_name(spark.createDataFrame([("x",)], "docktype string"), table)


def test_inserted_reports_win_over_stored_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {(r.userid, r.createdtime): r for r in crashlog.insert_reports_into(spark, root, new_run_dir(spark, "t")).collect()}
    stored = {}
    for r in cur.error_log_current(spark, root).collect():
        stored[(r.userid, r.createdtime)] = r
    last_report = {}
    for r in decode.accepted(cur.decoded_reports(spark, root)).collect():
        k = (r.userid, r.createdtime)
        if k not in last_report or r.msg_offset > last_report[k].msg_offset:
            last_report[k] = r
    assert set(got) == set(stored) | set(last_report)
    cols = ["doctype", "errorcode", "errorstring", "useragent"]
    for k, r in got.items():
        want = last_report.get(k, stored.get(k))
        assert [r[c] for c in cols] == [want[c] for c in cols]
    seqs = [r.write_seq for r in got.values()]
    assert len(seqs) == len(set(seqs))
