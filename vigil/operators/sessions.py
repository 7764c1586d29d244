"""Attach events to the session they fall in: the latest login of the same user before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.timebucket import bucket_start, epoch_ms

BLOCK_MS = 600_000


def with_login(crashes: DataFrame, logins: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Add `login_time` and `session_ms` to every row of `crashes` (userid, createdtime, ...).

    login_time is the user's largest `login_time` in `logins` (userid, login_time in epoch
    milliseconds) at or before createdtime; both columns are NULL if there is none.  Time is
    cut into blocks: rows are compared within a user's block only, and each block inherits
    the last login of the blocks before it, so a user with very many rows spreads over tasks.
    """
    columns = crashes.columns
    at = crashes.withColumns({"_ms": epoch_ms(F.col("createdtime")), "_login": F.lit(None).cast("bigint"), "_crash": F.lit(True)})
    opened = logins.select("userid", F.col("login_time").alias("_ms"), F.col("login_time").alias("_login"), F.lit(False).alias("_crash"))
    events = at.unionByName(opened, allowMissingColumns=True).withColumn("_block", bucket_start(F.col("_ms"), block_ms))

    earlier = Window.partitionBy("userid").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy("userid", "_block").agg(F.max("_login").alias("_last"), F.max("_crash").alias("_wanted"))
    inherited = blocks.withColumn("_before", F.max("_last").over(earlier)).filter("_wanted").select("userid", "_block", "_before")

    so_far = Window.partitionBy("userid", "_block").orderBy("_ms").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn("_own", F.max("_login").over(so_far)).filter("_crash")
    login_time = F.coalesce("_own", "_before")
    return within.join(inherited, ["userid", "_block"]).select(
        *columns, login_time.alias("login_time"), (F.col("_ms") - login_time).alias("session_ms")
    )
