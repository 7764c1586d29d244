"""Erasing every stored trace of users: tables, raw messages and the search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.parse import field, parse_int, split_fields
from vigil.operators import decode
from vigil.plans import current as cur
from vigil.plans import textindex
from vigil.sinks.store import new_run_dir, read_versioned, write_version
from vigil.sources.tables import read_table

TABLES = ("accounts", "account_requests", "error_log", "user_logins", "movie_ratings", "crash_reports", "broker_messages")


def _named_by(table: str) -> list[Column]:
    """What names a row's user: text is compared with the userid, an integer with the userid's number."""
    if table in ("user_logins", "movie_ratings"):
        return [F.col("user_id").cast("string")]
    if table == "crash_reports":
        return [F.col("msg_key"), F.when(F.col("reason").isNull() | (F.col("reason") != "bad_json"), F.col("userid"))]
    if table == "broker_messages":
        sender = F.when(F.col("topic").isin("login_msgs", "ratings"), field(split_fields(F.col("msg_value")), 0))
        return [sender, parse_int(sender)]
    return [F.col("userid")]


def without_users(rows: DataFrame, table: str, users: DataFrame) -> DataFrame:
    """The rows of a stored table that belong to none of `users` (userid); rows that name nobody stay."""
    columns = rows.columns
    if table == "crash_reports":
        rows = decode.decode_crash_reports(rows)
    names = users.select(F.col("userid").alias("_erased")).distinct()
    numbers = users.select(parse_int(F.col("userid")).alias("_erased")).distinct()
    for named in _named_by(table):
        rows = rows.withColumn("_user", named)
        erased = numbers if dict(rows.dtypes)["_user"] == "int" else names
        rows = rows.join(erased, F.col("_user") == F.col("_erased"), "left_anti")
    return rows.select(*columns)


def erase(tables: dict[str, DataFrame], users: DataFrame, out_dir: str) -> DataFrame:
    """Write each table anew below `out_dir` without the rows of `users`; counts rows before and erased.

    Then the search index is built anew from what is left.  Nothing is changed in place, so a stop midway
    loses no rows; the earlier tables and index are the caller's to remove once this returns.
    """
    spark, counts = users.sparkSession, []
    for table, rows in tables.items():
        stored, left = rows.count(), spark.read.parquet(write_version(without_users(rows, table, users), f"{out_dir}/{table}")).count()
        counts.append((table, stored, stored - left))
    log = cur.current(read_versioned(spark, f"{out_dir}/error_log"), "error_log", cur.ERROR_LOG)
    messages = read_versioned(spark, f"{out_dir}/broker_messages").where("topic = 'error_msgs'")
    errors = cur.error_msgs_table(decode.accepted(decode.decode_errors(messages)))
    textindex.build({"error_log": log, "error_msgs": errors}, f"{out_dir}/search_index")
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint")


def erase_users(spark: SparkSession, root: str, users: DataFrame | None = None) -> DataFrame:
    """Erase `users` (userid), by default those whose account is closed, from all seven stored tables."""
    if users is None:
        users = read_table(spark, root, "accounts").where("status = 'closed'").select("userid")
    return erase({t: read_table(spark, root, t) for t in TABLES}, users, new_run_dir(spark, "erase_users"))


# Reference SQL (DuckDB, tables as views).
_GONE = "IN (SELECT userid FROM accounts WHERE status = 'closed')"
_NUMBER_GONE = "IN (SELECT TRY_CAST(userid AS INTEGER) FROM accounts WHERE status = 'closed')"
_ERASED_WHERE = {
    "accounts": f"userid {_GONE}",
    "account_requests": f"userid {_GONE}",
    "error_log": f"userid {_GONE}",
    "user_logins": f"CAST(user_id AS VARCHAR) {_GONE}",
    "movie_ratings": f"CAST(user_id AS VARCHAR) {_GONE}",
    "crash_reports": f"msg_key {_GONE} OR CASE WHEN json_valid(report) THEN json_extract_string(report, '$.userid') END {_GONE}",
    "broker_messages": f"topic IN ('login_msgs', 'ratings') AND ({cur._FIELD.format(i=1)} {_GONE} OR {cur._int_field(1)} {_NUMBER_GONE})",
}
ERASE_USERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER ({where}) AS rows_erased FROM {table}"
    for table, where in _ERASED_WHERE.items()
)
