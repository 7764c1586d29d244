"""Table writes: bucket replacement in count tables, partial upserts and upsert reruns."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigil.plans import crashlog, ratings
from vigil.sinks.store import new_run_dir, read_versioned, write_version

COUNT_SCHEMA = "useragent string, doctype string, bucket bigint, crashcount int"


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_recount_replaces_whole_buckets(spark):
    table_dir = new_run_dir(spark, "test_crash_count")
    old = spark.createDataFrame(
        [("A", "word", 0, 3), ("B", None, 0, 1), ("A", "word", 10_000, 2)], COUNT_SCHEMA
    )
    write_version(old, table_dir)
    # Bucket 0 is recounted and no longer holds group B; bucket 10000 is not covered.
    recount = spark.createDataFrame([("A", "word", 0, 5), (None, "sheet", 0, 1)], COUNT_SCHEMA)
    path = crashlog.write_counts(recount, table_dir, crashlog.CRASH_COUNT_KEY)
    got = _rows(spark.read.parquet(path), "useragent", "doctype", "bucket", "crashcount")
    assert got == sorted([("A", "word", 0, 5), (None, "sheet", 0, 1), ("A", "word", 10_000, 2)], key=repr)
    assert read_versioned(spark, table_dir).count() == 3


def test_partial_upsert_keeps_unsupplied_column(spark):
    table_dir = new_run_dir(spark, "test_averages")
    existing = spark.createDataFrame(
        [(2, 4.5, 5.0, "Drama", "Old title", "Drama"), (4, None, None, "Comedy", None, None)],
        "movie_id bigint, avg_rating float, max_rating float, genres string, title string, categories string",
    )
    write_version(existing, table_dir)
    # Movie 2 is written with a NULL average, movie 3 is new, movie 4 is not written.
    written = spark.createDataFrame(
        [(None, 3.0, 2, "Drama|War", "New title"), (2.5, 2.5, 3, None, " Padded ")],
        "avg_rating float, max_rating float, movie_id bigint, categories string, title string",
    )
    path = ratings.write_averages(written, table_dir)
    got = {r.movie_id: r for r in spark.read.parquet(path).collect()}
    assert set(got) == {2, 3, 4}
    assert got[2].avg_rating is None and got[2].max_rating == 3.0 and got[2].genres == "Drama"
    assert got[2].title == "New title" and got[2].categories == "Drama|War"
    assert got[3].genres is None and got[3].title == " Padded " and got[3].categories is None
    assert got[4].genres == "Comedy" and got[4].avg_rating is None


def test_partial_upsert_creates_absent_table(spark):
    table_dir = new_run_dir(spark, "test_averages_new")
    written = spark.createDataFrame(
        [(4.0, 4.0, 7, "Crime", "Heat (1995)")],
        "avg_rating float, max_rating float, movie_id bigint, categories string, title string",
    )
    rows = spark.read.parquet(ratings.write_averages(written, table_dir)).collect()
    assert [(r.movie_id, r.genres, r.title) for r in rows] == [(7, None, "Heat (1995)")]


def test_upserting_the_same_rows_twice_changes_nothing(spark):
    table_dir = new_run_dir(spark, "test_movies_with_ratings")
    df = spark.createDataFrame(
        [(1, None, "A (2001)", 10, 4.5, 1000), (1, "Drama", "A (2001)", 11, None, 1001), (2, "", "B", 10, 0.5, 5)],
        "movie_id bigint, categories string, title string, user_id bigint, rating float, timestamp bigint",
    )
    cols = df.columns
    first = _rows(ratings.save_table(df, "movies_with_ratings", table_dir), *cols)
    second = _rows(ratings.save_table(df, "movies_with_ratings", table_dir), *cols)
    assert first == second and len(first) == 3
    # A later write of one key replaces only that key.
    change = spark.createDataFrame([(1, None, "A (2001)", 10, 1.0, 2000)], df.schema)
    third = {(r.movie_id, r.user_id): r.rating for r in ratings.save_table(change, "movies_with_ratings", table_dir).collect()}
    assert third == {(1, 10): 1.0, (1, 11): None, (2, 10): 0.5}


def test_positions_have_no_gaps_over_many_ranges(spark):
    from vigil.operators.ranking import positions

    rows = spark.range(1_500_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), F.repeat(F.lit("x"), 20).alias("extra"))
    got = positions(rows, ["g"], [F.col("o").asc()]).groupBy("g").agg(F.countDistinct("position").alias("n"), F.max("position").alias("most")).collect()
    assert sorted((r.g, r.n, r.most) for r in got) == [(g, 500_000, 500_000) for g in range(3)]
