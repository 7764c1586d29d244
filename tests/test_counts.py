"""Counts without reference SQL, checked against a plain-Python recount."""

from __future__ import annotations

import collections
import os

from vigil.operators import decode
from vigil.plans import crashlog
from vigil.plans import current as cur


def _ms(ts) -> int:
    """Epoch milliseconds of a timestamp, by integer arithmetic."""
    import datetime as dt

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)


def test_report_counts_equal_a_python_recount(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = decode.accepted(cur.decoded_reports(spark, root)).select(
        "msg_offset", "userid", "createdtime", "errorcode", "useragent", "doctype"
    ).collect()
    last = {}
    for r in rows:
        key = (r.userid, r.createdtime)
        if key not in last or r.msg_offset > last[key].msg_offset:
            last[key] = r
    expected = collections.Counter()
    for r in last.values():
        if r.errorcode == "Crash":
            ms = _ms(r.createdtime)
            expected[(r.useragent, r.doctype, ms - ms % 10_000)] += 1
    got = {(r.useragent, r.doctype, r.bucket): r.crashcount for r in crashlog.crash_counts_from_reports(spark, root).collect()}
    assert got == dict(expected)
    assert sum(got.values()) > 0
