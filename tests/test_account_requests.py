"""Streamed account requests end as if they had been served one by one, wherever batches begin."""

from __future__ import annotations


from tests.conftest import table_dirs
from vigil.sources.messages import stream_account_requests
from vigil.sources.schemas import ACCOUNT_REQUESTS
from vigil.sources.tables import read_table
from vigil.streaming import account_requests, compaction, ingest

ACCOUNTS = "userid string, email string, status string, plan string, created_ms bigint"


def one_by_one(accounts: list, requests: list) -> tuple[set[tuple], set[tuple]]:
    """(outcomes, accounts) of serving requests in a plain loop."""
    table, outcomes = {a.userid: list(a) for a in accounts}, set()
    for r in sorted(requests, key=lambda r: r.req_seq):
        held = table.get(r.userid)
        if r.action == "create" and (applied := held is None):
            held = table[r.userid] = [r.userid, r.email, "active", None, r.requested_ms]
        elif r.action == "update" and (applied := held is not None and held[2] == r.expect_status):
            held[2] = r.new_status
        elif r.action not in ("create", "update"):
            applied = False
        outcomes.add((r.req_seq, r.userid, applied, held[2] if held else None))
    return outcomes, {tuple(a) for a in table.values()}


def test_stored_requests_equal_a_plain_loop(spark, data_dir):
    columns = ["userid", "email", "status", "plan", "created_ms"]
    for root in table_dirs(data_dir):
        expected, _ = one_by_one(read_table(spark, root, "accounts").select(*columns).collect(), read_table(spark, root, "account_requests").collect())
        assert {tuple(r) for r in account_requests.stream_account_requests(spark, root).collect()} == expected


def test_batches_restarts_compaction_and_repeats_change_nothing(spark, tmp_path):
    # Accounts and requests made up for the test.
    accounts = spark.createDataFrame([("old", "o@x", "active", "pro", 1), ("bare", None, None, None, 2)], ACCOUNTS)
    asked = [
        ("create", "new", "n@x", None, "active"), ("update", "new", None, "active", "suspended"), ("create", "new", "late@x", None, "active"),
        ("update", "old", None, "suspended", "closed"), ("update", "old", None, "active", "closed"), ("update", "bare", None, None, "active"),
        ("update", "ghost", None, None, "active"), ("update", "new", None, "suspended", "closed"), ("create", "ghost", "g@x", None, "active"),
        ("delete", "old", None, "closed", "active"), ("update", "ghost", None, "active", "suspended"), ("update", "old", None, "closed", "active"),
    ]
    requests = [(i, action, user, email, expect, new, 100 + i) for i, (action, user, email, expect, new) in enumerate(asked)]
    expected = one_by_one(accounts.collect(), spark.createDataFrame(requests, ACCOUNT_REQUESTS).collect())
    for size in (1000, 5):
        arrived, out = f"{tmp_path}/in-{size}", f"{tmp_path}/out-{size}"
        for start in range(0, len(requests), size):
            again = requests[max(0, start - 2) : start]  # delivered twice
            spark.createDataFrame(again + requests[start : start + size], ACCOUNT_REQUESTS).coalesce(1).write.mode("append").parquet(arrived)
            ingest._await(spark, [account_requests.start_account_requests(stream_account_requests(spark, arrived), accounts, out)])
            if start == size:
                compaction.compact_tables(spark, out)
        assert {tuple(r) for r in account_requests.outcomes_of(spark, out).collect()} == expected[0]
        assert account_requests.outcomes_of(spark, out).count() == len(requests)
        assert {tuple(r) for r in account_requests.accounts_after(spark, accounts, out).collect()} == expected[1]
