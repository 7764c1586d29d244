"""Decoder rules on small hand-made messages, odd ones included."""

from __future__ import annotations

import datetime as dt

from vigil.operators import decode
from vigil.sources.schemas import BROKER_MESSAGES, CRASH_REPORTS

T0 = dt.datetime(2026, 2, 4, 9, 0, 0)


def _msgs(spark, topic, values):
    rows = [(topic, 0, i, None, v, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, BROKER_MESSAGES)


def _by_offset(df, cols):
    return {r.msg_offset: tuple(r[c] for c in cols) for r in df.collect()}


def test_login_fields_trimmed_typed_and_rejected(spark):
    values = [
        " 42 ::\tTRUE::0::1770195600000",  # padded, upper-case bool
        "7::False::12::1770195600000::extra",  # extra field ignored
        "7::yes::0::1",  # 'yes' is not a bool
        "7::true::0",  # short
        None,
        "   ",
        "2147483648::true::0::1",  # user id beyond 32 bits
        "1.5::true::0::1",  # fractional id
        "+8::true::-1::-1",  # signs allowed; a negative time floors to day -1
    ]
    d = decode.decode_logins(_msgs(spark, "login_msgs", values))
    got = _by_offset(d, ["user_id", "login_success", "error_id", "timestamp", "day_offset", "reason"])
    assert got[0] == (42, True, 0, 1770195600000, 20488, None)
    assert got[1] == (7, False, 12, 1770195600000, 20488, None)
    assert got[2][-1] == "bad_bool"
    assert got[3][-1] == "missing_field"
    assert got[4][-1] == "null"
    assert got[5][-1] == "null"
    assert got[6][-1] == "bad_int"
    assert got[7][-1] == "bad_int"
    assert got[8] == (8, True, -1, -1, -1, None)


def test_error_text_kept_and_separator_in_text_rejected(spark):
    values = [
        "5:: Disk  full: Ünïcode ::1770195600000",
        "6::::1770195600000",  # empty text is allowed
        "7::a::b::1770195600000",  # '::' in text shifts a word into the time field
        "8::line one\nline two::1770195600000",
    ]
    d = decode.decode_errors(_msgs(spark, "error_msgs", values))
    got = _by_offset(d, ["error_id", "error_msg", "error_time", "reason"])
    assert got[0] == (5, "Disk  full: Ünïcode", 1770195600000, None)
    assert got[1] == (6, "", 1770195600000, None)
    assert got[2][-1] == "bad_int"
    assert got[3] == (8, "line one\nline two", 1770195600000, None)


def test_rating_numbers(spark):
    values = ["1::2::4::10", "1::2::3.5::10", "1::2::4.0::10", "1::2::n/a::10", "1::2::.5::10", "1::2::1e3::10"]
    d = decode.decode_ratings(_msgs(spark, "ratings", values))
    got = _by_offset(d, ["rating", "reason"])
    assert got[0] == (4.0, None) and got[1] == (3.5, None) and got[2] == (4.0, None)
    assert got[3][-1] == "bad_number"
    assert got[4] == (0.5, None)
    assert got[5][-1] == "bad_number"


def test_crash_reports(spark):
    # Made-up crash reports for the test, not real user data.
    reports = [
        '{"userid":"u1","createdtime":"2026-02-04 10:00:00.250+0100","doctype":"Word","useragent":"UA","errorstring":"a\\nb"}',
        '{"userid":123,"createdtime":"2026-02-04 10:00:00-0030","errorcode":"Hang","extra":1}',
        '{"userid":"u3","createdtime":"2026-02-04T10:00:00Z"}',
        '{"createdtime":"2026-02-04 10:00:00+0000"}',
        '{"userid":"u5","createdtime":"2026-02-04 10:',
        None,
        '{"userid":"u7","createdtime":"2026-02-04 10:00:00+0000","doctype":null,"useragent":"caf\\u00e9"}',
    ]
    rows = [(i, 0, None, r, T0) for i, r in enumerate(reports)]
    d = decode.decode_crash_reports(spark.createDataFrame(rows, CRASH_REPORTS))
    got = {r.msg_offset: r for r in d.collect()}
    utc = dt.timezone.utc
    assert got[0].reason is None and got[0].errorcode == "Crash" and got[0].errorstring == "a\nb"
    assert got[0].raw == reports[0]
    assert got[1].reason is None and got[1].userid == "123" and got[1].errorcode == "Hang"
    assert got[2].reason == "bad_time"
    assert got[3].reason == "missing_key"
    assert got[4].reason == "bad_json"
    assert got[5].reason == "null"
    assert got[6].reason is None and got[6].doctype is None and got[6].useragent == "café"
    assert d.count() == len(reports)
    first = d.filter("msg_offset = 0").selectExpr("unix_millis(createdtime) AS ms").first().ms
    assert first == int(dt.datetime(2026, 2, 4, 9, 0, 0, 250000, tzinfo=utc).timestamp() * 1000)
    second = d.filter("msg_offset = 1").selectExpr("unix_millis(createdtime) AS ms").first().ms
    assert second == int(dt.datetime(2026, 2, 4, 10, 30, tzinfo=utc).timestamp() * 1000)


def test_fail_mode_stops_at_a_bad_message(spark):
    import pytest

    good = decode.decode_logins(_msgs(spark, "login_msgs", ["1::true::0::5", " 2 ::FALSE::3::6"]), on_error="fail")
    assert sorted(r.user_id for r in decode.accepted(good).collect()) == [1, 2]
    bad = decode.decode_logins(_msgs(spark, "login_msgs", ["1::true::0::5", "7::yes::0::1"]), on_error="fail")
    with pytest.raises(Exception, match="offset 1: bad_bool"):
        decode.accepted(bad).collect()
    reports = spark.createDataFrame([(9, 0, None, "{not json", T0)], CRASH_REPORTS)
    with pytest.raises(Exception, match="report at offset 9: bad_json"):
        decode.accepted(decode.decode_crash_reports(reports, on_error="fail")).count()
    with pytest.raises(ValueError):
        decode.decode_errors(_msgs(spark, "error_msgs", []), on_error="skip")
