"""Account jobs: conditional creates and status updates applied one batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import accounts as A
from vigil.sinks.store import new_run_dir, write_version
from vigil.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "accounts"), read_table(spark, root, "account_requests")


def create(spark: SparkSession, root: str) -> DataFrame:
    """Decide every create request and write the accounts table with the new accounts."""
    accounts, requests = _inputs(spark, root)
    decisions = A.create_decisions(accounts, requests)
    write_version(accounts.select(*A.ACCOUNT_COLUMNS).unionByName(A.created_accounts(decisions)),
                  new_run_dir(spark, "accounts"))
    return decisions.select("req_seq", "userid", "applied")


def update_status(spark: SparkSession, root: str) -> DataFrame:
    """Decide every status update and write the updated accounts table."""
    accounts, requests = _inputs(spark, root)
    decisions = A.update_decisions(accounts, requests)
    write_version(A.updated_accounts(accounts, decisions), new_run_dir(spark, "accounts"))
    return decisions


def apply_all(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Apply all requests as one batch; write the new table and the decisions under `out_dir`."""
    accounts, requests = _inputs(spark, root)
    table, creates, updates = A.apply_batch(accounts, requests)
    creates.select("req_seq", "userid", "applied").unionByName(
        updates.select("req_seq", "userid", "applied")
    ).write.mode("errorifexists").parquet(f"{out_dir}/decisions")
    path = write_version(table, f"{out_dir}/accounts")
    return spark.read.parquet(path)


def changes(spark: SparkSession, root: str) -> DataFrame:
    """The accounts table after one batch of creates and updates."""
    return apply_all(spark, root, new_run_dir(spark, "account_changes"))


# Reference SQL (DuckDB, tables as views).
CREATE_ACCOUNTS_SQL = """
WITH c AS (SELECT * FROM account_requests WHERE action = 'create')
SELECT c.req_seq, c.userid,
       c.req_seq = min(c.req_seq) OVER (PARTITION BY c.userid) AND a.userid IS NULL AS applied
FROM c LEFT JOIN accounts a ON a.userid = c.userid
"""

UPDATE_ACCOUNT_STATUS_SQL = """
WITH u AS (
  SELECT r.*, a.status AS old_status, a.userid IS NOT NULL AS known,
         coalesce(a.userid IS NOT NULL AND a.status IS NOT DISTINCT FROM r.expect_status, false) AS qual
  FROM account_requests r LEFT JOIN accounts a ON a.userid = r.userid
  WHERE r.action = 'update'
), w AS (SELECT userid, min(req_seq) AS win, arg_min(new_status, req_seq) AS new FROM u WHERE qual GROUP BY userid)
SELECT u.req_seq, u.userid, u.qual AND u.req_seq = w.win AS applied,
       CASE WHEN NOT u.known THEN NULL WHEN w.win IS NOT NULL THEN w.new ELSE u.old_status END AS status_after
FROM u LEFT JOIN w ON u.userid = w.userid
"""

ACCOUNT_CHANGES_SQL = f"""
WITH upd AS ({UPDATE_ACCOUNT_STATUS_SQL}), cr AS ({CREATE_ACCOUNTS_SQL})
SELECT a.userid, a.email, coalesce(x.status_after, a.status) AS status, a.plan, a.created_ms
FROM accounts a LEFT JOIN (SELECT userid, status_after FROM upd WHERE applied) x ON a.userid = x.userid
UNION ALL
SELECT r.userid, r.email, 'active', NULL, r.requested_ms
FROM account_requests r JOIN cr ON cr.req_seq = r.req_seq WHERE cr.applied
"""
