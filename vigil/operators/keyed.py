"""Keyed-table semantics on append-only storage.

A keyed table is a log of writes; for each primary key the write with the highest
order value is current (the last write wins).  Filters on non-key columns must be
applied after `latest`, or overwritten rows come back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_desc(order: Sequence[str | Column]) -> list[Column]:
    return [(F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order]


def latest(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The current row per key: the highest `order` (descending, NULLs last).

    `row_number() == 1` is planned as a group limit, so each task keeps only its best
    row per key before the shuffle.  NULL key values form their own key.
    """
    w = Window.partitionBy(*key).orderBy(*_order_desc(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_arrival(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The earliest row per key by `order` (ascending)."""
    w = Window.partitionBy(*key).orderBy(*[(F.col(o) if isinstance(o, str) else o).asc_nulls_last() for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert(existing: DataFrame | None, changes: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Table after writing `changes` over `existing`: union by name, then latest per key."""
    both = changes if existing is None else existing.unionByName(changes, allowMissingColumns=True)
    return latest(both, key, order)


def upsert_partial(existing: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Write some columns of a table by name, leaving the others as they were.

    A supplied column takes the written value, NULL included; a column the updates
    do not supply keeps its old value, NULL for new keys.  Keys are matched with
    null-safe equality in a full outer join.
    """
    supplied = [c for c in updates.columns if c not in key]
    old = existing.select(*[F.col(c).alias(f"_old_{c}") for c in existing.columns])
    new = updates.select(*[F.col(c).alias(f"_new_{c}") for c in updates.columns]).withColumn("_hit", F.lit(True))
    cond = [F.col(f"_old_{k}").eqNullSafe(F.col(f"_new_{k}")) for k in key]
    joined = old.join(new, cond, "full_outer")
    hit = F.col("_hit").isNotNull()
    cols = []
    for c in existing.columns:
        if c in key:
            cols.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
        elif c in supplied:
            cols.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
        else:
            cols.append(F.col(f"_old_{c}").alias(c))
    extra = [F.col(f"_new_{c}").alias(c) for c in supplied if c not in existing.columns]
    return joined.select(*cols, *extra)


def insert_by_name(rows: DataFrame, table: DataFrame) -> DataFrame:
    """`rows` in the column order and types of `table`, matched by name.

    Columns the rows lack become NULL; a column the table does not have is an error,
    so a misspelt name cannot be dropped silently.
    """
    extra = [c for c in rows.columns if c not in table.columns]
    if extra:
        raise ValueError(f"columns not in the table: {extra}")
    types = dict(table.dtypes)
    return rows.select(
        *[(F.col(c) if c in rows.columns else F.lit(None)).cast(types[c]).alias(c) for c in table.columns]
    )
