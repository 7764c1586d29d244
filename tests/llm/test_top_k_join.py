"""Copies of the query blocks reach their shards by a shuffle, whatever the size of the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigil.llm import topk


def test_query_blocks_are_not_broadcast(spark):
    vectors = spark.range(300).select(F.col("id").alias("vec_id"), F.lit(2).alias("dims"), F.array(F.col("id"), F.col("id") % 7).alias("v"))
    found = topk.nearest(vectors, vectors.where("vec_id % 100 = 0"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r["vec_id"] for r in found.where("query_id = 100").orderBy("rank").collect()] == list(range(299, 289, -1))
