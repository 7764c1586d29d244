"""Movies that the same users rate alike, by the cosine of their ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.plans import current as cur
from vigil.sinks.store import new_run_dir, write_version

TOP = 10
MIN_COMMON_USERS = 5
PARTNERS = 500
PAIRS = 5_000_000


def _rated_together(ratings: DataFrame, min_common_users: int) -> DataFrame:
    """(low, high, dot, common_users, squares) for every two movies that `min_common_users` users rated both, low < high.

    `squares` is the product of the two movies' sums of squared ratings.  Movies are dealt into parts of
    about `PAIRS` pairs.  A part gets its movies' ratings by user, each with the user's other ratings, so
    lists of ratings are shuffled and a pair is made, summed and judged in one task.  A user's other
    ratings come in slices of about `PARTNERS`, so a user who rated the whole catalogue is spread over tasks.
    """
    movies = ratings.groupBy("movie_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("squares"), F.count("*").alias("users"))
    rated = ratings.join(movies.where(F.col("users") >= min_common_users), "movie_id").select("user_id", F.struct("movie_id", "rating", "squares").alias("rated"))
    users = rated.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count("*").alias("n"))
    pairs = users.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    parts = 1 + int(pairs // PAIRS)

    movie = F.xxhash64("rated.movie_id")
    sliced = rated.join(users.select("user_id", F.ceil(F.col("n") / PARTNERS).cast("int").alias("slices")), "user_id")
    firsts = (
        sliced.groupBy("user_id", "slices", F.pmod(movie, F.lit(parts)).cast("int").alias("part")).agg(F.collect_list("rated").alias("firsts"))
        .select("user_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "part", "firsts", F.array_min("firsts.movie_id").alias("least"))
    )
    others = sliced.groupBy("user_id", F.pmod(movie, F.col("slices")).cast("int").alias("slice")).agg(F.collect_list("rated").alias("others"))
    lists = firsts.join(others, ["user_id", "slice"]).select("part", "firsts", F.filter("others", lambda other: other["movie_id"] > F.col("least")).alias("others"))
    return (
        lists.where(F.size("others") > 0).repartitionById(parts, F.col("part"))
        .select("part", F.explode("firsts").alias("a"), "others").select("part", "a", F.explode("others").alias("b"))
        .where("a.movie_id < b.movie_id")
        .groupBy("part", F.col("a.movie_id").alias("low"), F.col("b.movie_id").alias("high"))
        .agg(F.sum(F.col("a.rating") * F.col("b.rating")).alias("dot"), F.count("*").alias("common_users"), F.max(F.col("a.squares") * F.col("b.squares")).alias("squares"))
        .where(F.col("common_users") >= min_common_users)
    )


def most_similar(ratings: DataFrame, top: int = TOP, min_common_users: int = MIN_COMMON_USERS) -> DataFrame:
    """The `top` movies most similar to each movie of `ratings` (user_id, movie_id, rating), one rating per user and movie.

    Similarity is the dot product of two movies' ratings over their common users, divided by the lengths
    of both rating vectors.  Movies with fewer than `min_common_users` common users are not compared.
    """
    pairs = (
        _rated_together(ratings, min_common_users)
        .withColumn("divisor", F.sqrt("squares"))
        .where("divisor > 0")
        .withColumn("similarity", F.col("dot") / F.col("divisor"))
    )
    # Each pair is computed once and listed from both sides.
    sides = F.explode(F.array(F.struct(F.col("low").alias("movie_id"), F.col("high").alias("similar_id")), F.struct(F.col("high").alias("movie_id"), F.col("low").alias("similar_id"))))
    best = Window.partitionBy("movie_id").orderBy(F.round("similarity", 9).desc(), "similar_id")
    return (
        pairs.select(sides.alias("side"), "similarity", "common_users")
        .select("side.movie_id", "side.similar_id", "similarity", "common_users")
        .withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
        .select("movie_id", "position", "similar_id", "similarity", "common_users")
    )


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """Ten similar movies for each movie of the catalogue, from the current ratings that are finite numbers."""
    rating = F.col("rating").cast("double")
    known = cur.ratings_current(spark, root).where(F.abs(rating) < float("inf")).select("user_id", "movie_id", rating.alias("rating"))
    listed = known.join(cur.movies(spark, root).select("movie_id"), "movie_id", "left_semi")
    # Written once: the pairs read the ratings several times.
    return most_similar(spark.read.parquet(write_version(listed, new_run_dir(spark, "similar_movies"))))


# Reference SQL (DuckDB, tables as views).
SIMILAR_MOVIES_SQL = f"""
WITH r AS (
  SELECT movie_id, user_id, rating::DOUBLE AS rating FROM ({cur.RATINGS_CURRENT_SQL})
  WHERE isfinite(rating) AND movie_id IN (SELECT movie_id FROM movies)
), squares AS (SELECT movie_id, sum(rating * rating) AS s FROM r GROUP BY movie_id
), pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, sum(a.rating * b.rating) AS dot, count(*) AS common_users
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY ALL HAVING count(*) >= {MIN_COMMON_USERS}
), scored AS (
  SELECT p.movie_id, similar_id, dot / sqrt(x.s * y.s) AS similarity, common_users
  FROM pairs p JOIN squares x ON x.movie_id = p.movie_id JOIN squares y ON y.movie_id = similar_id WHERE x.s * y.s > 0
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS position,
       similar_id, similarity, common_users
FROM scored QUALIFY position <= {TOP}
"""
