"""Indexes are written in parts of even size by word, from one pass over the rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from vigil.plans import search, textindex


def _log(spark):
    """A made-up log in four partitions, every row with the same words."""
    values = {"doctype": "word", "errorcode": "Hang", "errorstring": "timed out", "useragent": "Agent/1"}
    rows = spark.range(0, 40, 1, 4).select(F.col("id").cast("string").alias("userid"), F.timestamp_seconds("id").alias("createdtime"))
    return rows.withColumns({c: F.lit(v) for c, v in values.items()})


def test_index_parts_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def term(i: int) -> str:
        computed.add(1)
        return f"w{i}"

    rows = spark.range(0, 40, 1, 4).select(F.lit("t").alias("table_name"), F.lit("f").alias("field"), F.udf(term, "string").asNondeterministic()("id").alias("term"))
    assert textindex._write(rows, str(tmp_path / "part"), ["term"]).count() == 40
    assert computed.value == 40


def test_search_through_postings_sorts_only_the_rows_it_finds(spark, tmp_path):
    # Made-up rows: u2's match was overwritten, u3's came with the later write.
    writes = [("u1", "timed out", 1), ("u2", "timed out", 2), ("u2", "lost", 3), ("u3", "lost", 4), ("u3", "Timed out", 5), ("u4", None, 6)]
    rows = spark.createDataFrame(writes, "userid string, errorstring string, write_seq long")
    rows = rows.withColumns({"createdtime": F.timestamp_seconds(F.lit(0)), "doctype": F.lit("Word"), "errorcode": F.lit("Hang"), "useragent": F.lit("Agent/1")})
    rows.write.parquet(str(tmp_path / "error_log.parquet"))
    found = search.search_postings(spark, str(tmp_path))
    assert {(r["userid"], r["errorstring"]) for r in found.collect()} == {("u1", "timed out"), ("u3", "Timed out")}

    def plan(df) -> str:  # parents stand above the steps they read from
        return df._jdf.queryExecution().sparkPlan().toString()

    assert plan(found).index("Window [") < plan(found).index("LeftSemi")
    to_index = plan(search.rows_to_index(spark, str(tmp_path)))
    assert to_index.rindex("WindowGroupLimit") < to_index.index("Exchange")
