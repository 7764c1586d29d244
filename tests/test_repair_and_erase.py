"""Certain rejects are repaired and take their place among the other messages; erased users leave no row."""

from __future__ import annotations

import json
from datetime import datetime

from tests.conftest import table_dirs
from vigil.operators import decode
from vigil.plans import current as cur
from vigil.plans import erase, repair, textindex
from vigil.sinks.store import read_versioned
from vigil.sources.schemas import BROKER_MESSAGES
from vigil.sources.tables import read_table

WHEN = datetime(2026, 2, 3)


def test_repaired_rows_equal_a_plain_recount(spark, data_dir):
    for root in table_dirs(data_dir):
        current = {}
        accepted = decode.accepted(decode.decode_errors(read_table(spark, root, "broker_messages").where("topic = 'error_msgs'"))).collect()
        usual = {(r.part_no, r.msg_offset) for r in accepted}
        arrivals = [((r.broker_time, r.part_no, r.msg_offset), str(r.error_id), r.error_time, r.error_msg, False) for r in accepted]
        for r in read_table(spark, root, "broker_messages").where("topic = 'error_msgs' AND msg_value IS NOT NULL").collect():
            first, *middle = r.msg_value.split("::")
            blanks = "".join(map(chr, range(33)))
            if len(middle) > 2 and (r.part_no, r.msg_offset) not in usual:
                ends = [first.strip(blanks), middle.pop().strip(blanks)]
                if all(e.lstrip("+-").isdecimal() and e.isascii() for e in ends) and abs(int(ends[0])) < 2**31:
                    arrivals.append(((r.broker_time, r.part_no, r.msg_offset), str(int(ends[0])), int(ends[1]), "::".join(middle).strip(blanks), True))
        for _, key, time, text, repaired in sorted(arrivals, key=lambda a: a[0]):
            current["error_msgs", key] = (time, text, repaired)
        reports = [(r.msg_offset, r.userid, r.createdtime, r.errorstring, False) for r in decode.accepted(cur.decoded_reports(spark, root)).collect()]
        for r in cur.decoded_reports(spark, root).where("reason = 'missing_key' AND msg_key IS NOT NULL AND createdtime IS NOT NULL").collect():
            assert json.loads(r.report).get("userid") is None
            reports.append((r.msg_offset, r.msg_key, r.createdtime, json.loads(r.report).get("errorstring"), True))
        for _, user, time, text, repaired in sorted(reports, key=lambda a: a[0]):
            current["error_log", user, time] = (text, repaired)
        expected = sorted((k[0], k[1], str(v[-2])) for k, v in current.items() if v[-1])
        assert expected and sorted((r.table_name, r.id, str(r.text)) for r in repair.repair_rejected_messages(spark, root).collect()) == expected


def test_erased_users_leave_neither_rows_nor_words_and_others_stay(spark, data_dir, tmp_path):
    root = table_dirs(data_dir)[0]
    users = read_table(spark, root, "error_log").select("userid").distinct().limit(3)
    gone = {r.userid for r in users.collect()}
    users = spark.createDataFrame([(u,) for u in gone], "userid string")
    tables = {t: read_table(spark, root, t) for t in erase.TABLES}
    erase.erase(tables, users, str(tmp_path))
    kept = sorted(map(str, (r for r in tables["error_log"].collect() if r.userid not in gone)))
    assert sorted(map(str, read_versioned(spark, f"{tmp_path}/error_log").collect())) == kept
    found = textindex.Index(spark, f"{tmp_path}/search_index").part("postings").select("userid").distinct().collect()
    assert found and not gone & {r.userid for r in found}


def test_messages_are_matched_by_text_or_number(spark):
    # Messages made up for the test.
    texts = ["7::true::0::1", " 007 ::x", "+7", "77::true::0::1", "seven::1", "", None]
    rows = spark.createDataFrame([(t, 0, i, None, v, WHEN) for t in ("login_msgs", "error_msgs") for i, v in enumerate(texts)], BROKER_MESSAGES)
    users = spark.createDataFrame([("7",), ("seven",), ("7",), (None,)], "userid string")
    left = erase.without_users(rows, "broker_messages", users)
    assert sorted((r.topic, r.msg_offset) for r in left.collect()) == [("error_msgs", i) for i in range(7)] + [("login_msgs", i) for i in (3, 5, 6)]
