"""Rows that may have arrived after an event-time watermark had passed them.

A streaming query with watermark delay `d` drops only rows whose event time is at
or before its watermark, and the watermark is never past (the largest event time
seen in earlier micro-batches) - d; with several stateful operators Spark filters
late rows by an even older watermark.  When the stream reads rows in arrival
order, every earlier micro-batch holds only earlier arrivals, so each dropped row
has an event time at or before (the largest event time of all earlier arrivals) - d.
Flagging those rows therefore finds every row such a stream can have dropped,
whatever its micro-batch boundaries were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Consecutive arrival-order values per block of the running maximum.
ARRIVAL_BLOCK = 1 << 20


def prior_max(df: DataFrame, value_col: str, order_col: str, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Add `prior_max`: the largest `value_col` over all rows strictly earlier in `order_col`.

    No window spans all rows.  Arrivals are cut into blocks of `block` consecutive
    order values: the running maximum inside a block is a window over that block
    alone, and the maximum over earlier blocks is a running maximum over the
    per-block maxima, one row per block (one row per million arrivals by default,
    so that single-task window stays small at any scale).  Rows with equal order
    values are assumed to be identical repeats.  `prior_max` is NULL for the first
    arrival.
    """
    # The block is named by its first order value, exact for any bigint.
    keyed = df.withColumn("_blk", F.col(order_col) - F.pmod(F.col(order_col), F.lit(block).cast("bigint")))
    per_block = keyed.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = per_block.select(
        "_blk",
        F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    within = F.max(value_col).over(
        Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.withColumn("_within", within)
        .join(earlier, "_blk", "left")
        .withColumn("prior_max", F.greatest("_within", "_before"))
        .drop("_blk", "_within", "_before")
    )


def possibly_late(df: DataFrame, event_ms_col: str, order_col: str, delay_ms: int) -> DataFrame:
    """Rows a watermark of `delay_ms` behind the largest earlier event time can have dropped."""
    flagged = prior_max(df, event_ms_col, order_col)
    return flagged.filter(F.col(event_ms_col) <= F.col("prior_max") - F.lit(delay_ms)).drop("prior_max")
