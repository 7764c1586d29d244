"""Conditional writes to the accounts table, one batch of requests at a time.

Both operations are decided against the table as it stood before the batch, so a
batch is a pure function of (accounts, requests) and can be retried safely.
Competing requests for one user id are resolved by the lowest req_seq.  Per-user
decisions are small aggregates joined back to the requests; a hot user id with
many requests is split by adaptive skew-join handling rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCOUNT_COLUMNS = ["userid", "email", "status", "plan", "created_ms"]


def create_decisions(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """(req_seq, userid, applied, email, requested_ms) per create request.

    A create applies when its userid has no account and it is the lowest req_seq
    among the creates for that userid.
    """
    creates = requests.filter(F.col("action") == "create")
    first = creates.groupBy("userid").agg(F.min("req_seq").alias("_first"))
    known = accounts.select("userid", F.lit(True).alias("_known"))
    per_user = first.join(known, "userid", "left")
    return creates.join(per_user, "userid", "left").select(
        "req_seq",
        "userid",
        ((F.col("req_seq") == F.col("_first")) & F.col("_known").isNull()).alias("applied"),
        "email",
        "requested_ms",
    )


def created_accounts(decisions: DataFrame) -> DataFrame:
    """New account rows for the applied creates."""
    return decisions.filter("applied").select(
        "userid",
        "email",
        F.lit("active").alias("status"),
        F.lit(None).cast("string").alias("plan"),
        F.col("requested_ms").alias("created_ms"),
    )


def update_decisions(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """(req_seq, userid, applied, status_after) per status-update request.

    A request qualifies when the account exists and its status equals
    expect_status null-safely; per userid the lowest qualifying req_seq applies.
    """
    updates = requests.filter(F.col("action") == "update")
    acct = accounts.select("userid", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    tested = updates.join(acct, "userid", "left").withColumn(
        "_qual", F.coalesce(F.col("_known") & F.col("_status").eqNullSafe(F.col("expect_status")), F.lit(False))
    )
    winners = (
        tested.filter("_qual")
        .groupBy("userid")
        .agg(F.min("req_seq").alias("_win"), F.min_by("new_status", "req_seq").alias("_new"))
    )
    return tested.join(winners, "userid", "left").select(
        "req_seq",
        "userid",
        (F.col("_qual") & (F.col("req_seq") == F.col("_win"))).alias("applied"),
        F.when(F.col("_known").isNull(), F.lit(None).cast("string"))
        .when(F.col("_win").isNotNull(), F.col("_new"))
        .otherwise(F.col("_status"))
        .alias("status_after"),
    )


def updated_accounts(accounts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accounts with the status of every applied update changed."""
    changes = decisions.filter("applied").select("userid", F.col("status_after").alias("_new"))
    return accounts.join(changes, "userid", "left").select(
        "userid",
        "email",
        F.coalesce(F.col("_new"), F.col("status")).alias("status"),
        "plan",
        "created_ms",
    )


def apply_batch(accounts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new accounts, create decisions, update decisions) for one batch of requests."""
    creates = create_decisions(accounts, requests)
    updates = update_decisions(accounts, requests)
    table = updated_accounts(accounts, updates).unionByName(created_accounts(creates))
    return table.select(*ACCOUNT_COLUMNS), creates, updates
