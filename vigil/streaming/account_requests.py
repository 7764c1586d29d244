"""Account requests served as they arrive, each tested against what the earlier ones left.

Every micro-batch logs two things below the output folder: the outcome of each request, and the
accounts it touched as its last request left them.  The next batch starts from the latest logged
state of its users, or from the accounts table as it was before the stream.  An account remembers the
last request that it was tested for, so a request delivered again is not applied again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.operators.accounts import ACCOUNT_COLUMNS
from vigil.operators.keyed import latest
from vigil.sinks.snapshots import read_compacted
from vigil.sinks.store import new_run_dir, write_version
from vigil.sources.messages import stream_account_requests as request_stream
from vigil.sources.tables import read_table, table_path
from vigil.streaming import ingest

OUTCOMES, STATE = "account_outcomes", "account_state"
DECIDED = "userid string, req_seq bigint, action string, email string, requested_ms bigint, applied boolean, status_after string"


def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Test requests one at a time; they come by user, then in request order, with the user's state before the batch.

    Only the current user's status is held, so a user may have any number of requests.
    """
    user, exists, status, last = None, False, None, None
    for rows in batches:
        decided = []
        for r in rows.astype(object).where(rows.notna(), None).itertuples(index=False):
            if r.userid != user:
                user, exists, status, last = r.userid, bool(r.known), r.status, None
            if r.req_seq == last:
                continue
            last = r.req_seq
            if r.action == "create":
                applied = not exists
                new = "active"
            else:
                applied = r.action == "update" and exists and status == r.expect_status
                new = r.new_status
            if applied:
                exists, status = True, new
            decided.append((user, last, r.action, r.email, r.requested_ms, applied, status))
        yield pd.DataFrame(decided, columns=["userid", "req_seq", "action", "email", "requested_ms", "applied", "status_after"])


def _state_before(spark: SparkSession, accounts: DataFrame, out_dir: str, batch_id: int, users: DataFrame | None = None) -> DataFrame:
    """Every account, and every user tested without one, as the batches before `batch_id` left them; only `users`, if given."""
    first = accounts.select(*ACCOUNT_COLUMNS, F.lit(True).alias("known"), F.lit(None).cast("bigint").alias("last_seq"), F.lit(-1).alias("batch"))
    logged = read_compacted(spark, f"{out_dir}/{STATE}")
    states = first if logged is None else first.unionByName(logged.where(F.col("batch") < batch_id))
    return latest(states if users is None else states.join(users, "userid", "left_semi"), ["userid"], ["batch"])


def _state_after(before: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The state of the users that a batch's outcomes touched."""
    created = F.when(F.col("applied") & (F.col("action") == "create"), F.struct("email", "requested_ms"))
    changes = outcomes.groupBy("userid").agg(
        F.max("req_seq").alias("seq"), F.max_by("status_after", "req_seq").alias("new_status"), F.max(created).alias("created")
    )
    made = F.col("created").isNotNull()
    return changes.join(before, "userid", "left").select(
        "userid",
        F.when(made, F.col("created.email")).otherwise(F.col("email")).alias("email"),
        F.col("new_status").alias("status"),
        "plan",
        F.when(made, F.col("created.requested_ms")).otherwise(F.col("created_ms")).alias("created_ms"),
        (made | F.coalesce("known", F.lit(False))).alias("known"),
        F.col("seq").alias("last_seq"),
    )


def start_account_requests(requests: DataFrame, accounts: DataFrame, out_dir: str, cadence: str | None = None) -> StreamingQuery:
    """Serve a stream of requests that arrives in req_seq order; `accounts` is the table before its first request."""

    def serve(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _state_before(spark, accounts, out_dir, batch_id, batch.select("userid").distinct())
        tested = (
            batch.join(before.select("userid", "status", "known", "last_seq"), "userid", "left")
            .where("last_seq IS NULL OR req_seq > last_seq")
            .select("userid", "req_seq", "action", "email", "expect_status", "new_status", "requested_ms", "status", F.coalesce("known", F.lit(False)).alias("known"))
        )
        in_order = tested.repartition("userid").sortWithinPartitions("userid", "req_seq")
        ingest.write_batch_once(in_order.mapInPandas(decide, DECIDED), f"{out_dir}/{OUTCOMES}", batch_id)
        outcomes = spark.read.schema(DECIDED).parquet(f"{out_dir}/{OUTCOMES}/batch={batch_id}")
        ingest.write_batch_once(_state_after(before, outcomes), f"{out_dir}/{STATE}", batch_id)

    writer = requests.writeStream.foreachBatch(serve)
    return ingest._start(writer, f"account_requests_{abs(hash(out_dir)) % 10**8}", f"{out_dir}/_checkpoints/account_requests", cadence)


def outcomes_of(spark: SparkSession, out_dir: str) -> DataFrame:
    """What became of every request so far."""
    return read_compacted(spark, f"{out_dir}/{OUTCOMES}").select("req_seq", "userid", "applied", "status_after")


def accounts_after(spark: SparkSession, accounts: DataFrame, out_dir: str) -> DataFrame:
    """The accounts table as the last request so far left it."""
    return _state_before(spark, accounts, out_dir, 1 << 62).where("known").select(*ACCOUNT_COLUMNS)


def stream_account_requests(spark: SparkSession, root: str) -> DataFrame:
    """Serve all stored requests as a stream, write the accounts they leave, and return every outcome."""
    out_dir = new_run_dir(spark, "account_requests")
    accounts = read_table(spark, root, "accounts")
    ingest._await(spark, [start_account_requests(request_stream(spark, table_path(root, "account_requests")), accounts, out_dir)])
    write_version(accounts_after(spark, accounts, out_dir), f"{out_dir}/accounts")
    return outcomes_of(spark, out_dir)
