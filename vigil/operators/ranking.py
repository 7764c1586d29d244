"""Exact positions within groups without gathering a group into one task.

`row_number()` over `partitionBy(group)` sends each group to a single task, which a
hot key (one user holding a large share of the rows) turns into a straggler.  Here
the rows are range-partitioned on (group, order), so a hot group spreads over many
tasks; each task numbers its rows locally, and a small table of per-task counts per
group supplies the offset of each task's run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.sinks.store import new_run_dir


def positions(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add `name`, 1 for the first row of each group by `order`, 2 for the next, ...

    `group` + `order` must be unique per row (a total order), as for keyed tables.
    With an empty `group` the whole DataFrame is numbered.
    """
    sort_exprs = [F.col(g).asc_nulls_first() for g in group] + list(order)
    tagged = (
        df.orderBy(*sort_exprs)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
        .drop("_mid")
    )
    # Written once: a second sort for the counts could cut the ranges elsewhere.
    path = new_run_dir(df.sparkSession, "positions")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    runs = tagged.groupBy("_pid", *group).agg(F.min("_local").alias("_first"), F.count("*").alias("_n"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).select(
        F.col("_pid").alias("_rpid"),
        *[F.col(g).alias(f"_rg{i}") for i, g in enumerate(group)],
        "_first",
        "_before",
    )
    on = [F.col("_pid") == F.col("_rpid")] + [F.col(g).eqNullSafe(F.col(f"_rg{i}")) for i, g in enumerate(group)]
    return tagged.join(runs, on, "inner").select(
        *df.columns,
        (F.col("_local") - F.col("_first") + F.col("_before") + 1).cast("int").alias(name),
    )
