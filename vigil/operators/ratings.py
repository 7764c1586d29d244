"""Ratings analytics: joins to the catalogue, per-movie statistics, lists, moving averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join of current ratings to their movie's categories and title."""
    return movies.select("movie_id", "categories", "title").join(
        ratings.select("movie_id", "user_id", "rating", "timestamp"), "movie_id", "inner"
    )


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Mean (double) and highest (float) non-NULL rating per rated movie."""
    return ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.max("rating").cast("float").alias("max_rating")
    )


def average_ratings(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Statistics joined to the catalogue, the mean narrowed to float as stored.

    The statistics are aggregated before the join, so only one row per movie meets
    the catalogue.
    """
    return stats.join(movies.select("movie_id", "categories", "title"), "movie_id", "inner").select(
        F.col("avg_rating").cast("float").alias("avg_rating"),
        "max_rating",
        "movie_id",
        "categories",
        "title",
    )


def top_by_category(movies: DataFrame, ratings: DataFrame, least_ratings: int, top: int) -> DataFrame:
    """(category, position, movie_id, title, avg_rating, ratings) of the best-rated movies per category.

    Only non-NULL ratings count.  Equal means go by more ratings, then by smaller movie_id.  A
    movie belongs to each distinct non-empty name in its '|'-joined categories.  Ratings are
    reduced to one row per movie before anything is ranked.
    """
    rated = ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("ratings"))
    names = F.array_distinct(F.split("categories", r"\|"))
    placed = (
        movies.join(rated.filter(F.col("ratings") >= least_ratings), "movie_id")
        .select(F.explode(names).alias("category"), "movie_id", "title", "avg_rating", "ratings")
        .filter("category <> ''")
    )
    best_first = Window.partitionBy("category").orderBy(F.desc("avg_rating"), F.desc("ratings"), "movie_id")
    ranked = placed.withColumn("position", F.row_number().over(best_first)).filter(F.col("position") <= top)
    return ranked.select("category", "position", "movie_id", "title", "avg_rating", "ratings")


def rating_lists(rated: DataFrame) -> DataFrame:
    """Every non-NULL rating of each movie as an ascending list of doubles.

    Ratings take few distinct values, so (movie, rating) counts are combined before the
    shuffle and each list is rebuilt from its counts: a movie with millions of ratings
    moves a handful of rows, and no list is cut.
    """
    counts = (
        rated.filter(F.col("rating").isNotNull())
        .groupBy("movie_id", F.col("rating").cast("double").alias("r"))
        .agg(F.count("*").cast("int").alias("n"))
    )
    return counts.groupBy("movie_id").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("r", "n"))),
                lambda x: F.array_repeat(x["r"], x["n"]),
            )
        ).alias("ratings")
    )


def moving_average(
    events: DataFrame, length: str = "60 seconds", slide: str = "10 seconds", time_col: str = "event_time"
) -> DataFrame:
    """Mean rating per movie over sliding event-time windows aligned to the epoch.

    Works on batch and streaming input; a streaming caller sets the watermark on
    `time_col` first.  window_start is the window's start in epoch milliseconds.
    """
    return (
        events.groupBy("movie_id", F.window(F.col(time_col), length, slide).alias("w"))
        .agg(F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"))
        .select("movie_id", F.unix_millis(F.col("w.start")).alias("window_start"), "ratings", "avg_rating")
    )


def slice_sums(events: DataFrame, length: str = "10 seconds", time_col: str = "event_time") -> DataFrame:
    """Number and sum of the ratings per movie in each slice of time, (movie_id, slice_start, ratings, total).

    Slices don't overlap, so a stream keeps one group per event at most, where sliding windows keep
    one per window that holds it.  A streaming caller sets the watermark on `time_col` first.
    """
    return (
        events.groupBy("movie_id", F.window(F.col(time_col), length).alias("w"))
        .agg(F.count("rating").alias("ratings"), F.sum(F.col("rating").cast("double")).alias("total"))
        .select("movie_id", F.unix_millis(F.col("w.start")).alias("slice_start"), "ratings", "total")
    )


def moving_average_of_slices(slices: DataFrame, length_ms: int = 60_000, slide_ms: int = 10_000) -> DataFrame:
    """What `moving_average` gives, from `slice_sums` whose slices are as long as the windows' slide."""
    starts = F.sequence(F.col("slice_start") - (length_ms - slide_ms), F.col("slice_start"), F.lit(slide_ms).cast("long"))
    return (
        slices.select("movie_id", F.explode(starts).alias("window_start"), "ratings", "total")
        .groupBy("movie_id", "window_start")
        .agg(F.sum("ratings").alias("ratings"), F.sum("total").alias("total"))
        .select("movie_id", "window_start", "ratings", (F.col("total") / F.nullif(F.col("ratings"), F.lit(0))).alias("avg_rating"))
    )
