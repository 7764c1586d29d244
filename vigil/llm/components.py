"""Connected components of a graph of links, by alternating star contractions.

Every step is a grouped minimum and a join, so a node with very many links never gathers in
one task: minima combine before the shuffle and Spark splits skewed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil.llm.staging import staged


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """One contraction: tie neighbours to the smallest node around them.

    `larger` ties each node's larger neighbours to its minimum, else its smaller ones and itself.
    """
    if larger:
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        around = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    tied = around.join(least, "u")
    if larger:
        return tied.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    return tied.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): root is the component's smallest node.

    Self-links and repeated links change nothing; no links give no rows.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = staged(links.select("a", "b").where("a <> b"), "links")
    before = None
    while (now := state(current)) != before:
        before = now
        current = staged(_stars(_stars(current, larger=True), larger=False), "links")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
