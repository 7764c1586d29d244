"""The batch ratings job and its lookups over the current ratings and the catalogue.

The catalogue is capped in size (tens of thousands of movies) while ratings grow
with the data, so joins to it are left to Spark's size-checked broadcast; the
per-movie statistics are aggregated before they meet the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import ratings as R
from vigil.operators.keyed import upsert_partial
from vigil.plans import current as cur
from vigil.sinks.store import new_run_dir, read_versioned, write_version
from vigil.sources.tables import read_table

# Parameters of the lookups.
LOOKUP_MOVIE = 102
LOOKUP_USER = 424242
ID_THRESHOLD = 9000
FIRST_N = 20

CSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("movie_id", T.LongType()),
    ]
)


def current_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Current ratings without the write order."""
    return cur.ratings_current(spark, root).drop("write_seq")


def joined_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Current ratings of known movies with the movie's categories and title."""
    return R.with_movies(movies, ratings).select("movie_id", "categories", "title", "user_id", "rating", "timestamp")


def with_movies(spark: SparkSession, root: str) -> DataFrame:
    """Join the current ratings to the catalogue and upsert them into movies_with_ratings."""
    df = joined_ratings(cur.movies(spark, root), current_ratings(spark, root))
    return save_table(df, "movies_with_ratings", new_run_dir(spark, "movies_with_ratings"))


def stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and highest rating of every rated movie, known to the catalogue or not."""
    return R.rating_stats(current_ratings(spark, root))


def average_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie statistics joined to the catalogue, written into movies_average_ratings."""
    df = average_ratings_of(spark, root)
    return save_table(df, "movies_average_ratings", new_run_dir(spark, "movies_average_ratings"))


def lists(spark: SparkSession, root: str) -> DataFrame:
    """Every non-NULL current rating of each known movie as one ascending list, written."""
    df = R.rating_lists(joined_ratings(cur.movies(spark, root), current_ratings(spark, root)))
    return save_table(df, "movies_list_ratings", new_run_dir(spark, "movies_list_ratings"))


def by_user(ratings: DataFrame) -> DataFrame:
    """Ratings in the columns of the table keyed by user."""
    return ratings.select("rating", "user_id", "movie_id", "timestamp")


def write_by_user(ratings: DataFrame, table_dir: str) -> str:
    """Write ratings keyed by user, range-partitioned and sorted by (user_id, movie_id).

    Each file then covers a narrow user range, so Parquet statistics let a single
    user's lookup skip the other files and row groups.
    """
    laid_out = by_user(ratings).repartitionByRange("user_id", "movie_id")
    return write_version(laid_out, table_dir, sort_within=["user_id", "movie_id"])


def rekey_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Copy the current ratings into a table keyed by user, then movie, and read it."""
    path = write_by_user(current_ratings(spark, root), new_run_dir(spark, "ratings_by_user"))
    return spark.read.parquet(path)


def user_lookup(spark: SparkSession, root: str, user_id: int = LOOKUP_USER) -> DataFrame:
    """Every current rating of one user, by movie_id; the user filter reaches the scan."""
    rows = cur.ratings_current(spark, root, F.col("user_id") == user_id)
    return rows.select("movie_id", "rating", "timestamp").orderBy("movie_id")


def movie_lookup(spark: SparkSession, root: str, movie_id: int = LOOKUP_MOVIE) -> DataFrame:
    """Every current rating of one movie; the movie filter reaches the scan."""
    rows = cur.ratings_current(spark, root, F.col("movie_id") == movie_id)
    return rows.select("movie_id", "user_id", "rating", "timestamp")


def catalogue_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue size and the number of movies with an id above 9000, in one pass."""
    return cur.movies(spark, root).agg(
        F.count("*").alias("total_movies"),
        F.count_if(F.col("movie_id") > ID_THRESHOLD).alias("above_9000"),
    )


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current ratings per rating value, NULL as a value of its own."""
    return current_ratings(spark, root).groupBy("rating").agg(F.count("*").alias("ratings"))


def top_by_category(spark: SparkSession, root: str, least_ratings: int = 20, top: int = 10) -> DataFrame:
    """The `top` best-rated movies of each category, of those with `least_ratings` or more ratings."""
    return R.top_by_category(cur.movies(spark, root), current_ratings(spark, root), least_ratings, top)


def first_movies(spark: SparkSession, root: str) -> DataFrame:
    """The 20 movies with the smallest ids, in id order (a top-k, not a full sort)."""
    return cur.movies(spark, root).select("movie_id", "title", "categories").orderBy("movie_id").limit(FIRST_N)


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie mean over 60 s windows sliding by 10 s, over every non-NULL rating write.

    Re-ratings and repeated writes all count, as the rating stream saw them.
    """
    events = (
        read_table(spark, root, "movie_ratings")
        .filter(F.col("rating").isNotNull())
        .select("movie_id", "rating", F.timestamp_millis("timestamp").alias("event_time"))
    )
    return R.moving_average(events)


def export_csv(ratings: DataFrame, path: str) -> None:
    """Write ratings as header-less CSV lines of user_id, rating, movie_id."""
    ratings.select("user_id", "rating", "movie_id").write.mode("errorifexists").csv(path, header=False)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings CSV export back with its fixed schema."""
    return spark.read.schema(CSV_SCHEMA).csv(path, header=False)


def exported_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Export the current ratings as CSV and read the export back."""
    path = new_run_dir(spark, "ratings_csv")
    export_csv(current_ratings(spark, root), path)
    return read_csv_export(spark, path)


AVERAGES_COLUMNS = ["movie_id", "avg_rating", "max_rating", "genres", "title", "categories"]


def empty_averages(spark: SparkSession) -> DataFrame:
    """An empty movies_average_ratings table, with the `genres` column the job never writes."""
    schema = "movie_id bigint, avg_rating float, max_rating float, genres string, title string, categories string"
    return spark.createDataFrame([], schema)


def write_averages(averages: DataFrame, table_dir: str) -> str:
    """Write five averages columns by name into the table at `table_dir`, creating it if absent.

    Columns the rows do not supply (`genres`) keep their stored values, NULL for new
    movies; supplied columns take the written values, NULLs included.
    """
    spark = averages.sparkSession
    existing = read_versioned(spark, table_dir)
    if existing is None:
        existing = empty_averages(spark)
    merged = upsert_partial(existing.select(*AVERAGES_COLUMNS), averages, ["movie_id"])
    return write_version(merged.select(*AVERAGES_COLUMNS), table_dir, sort_within=["movie_id"])


def partial_averages_into(spark: SparkSession, root: str, table_dir: str) -> DataFrame:
    """Write the current movie averages into the averages table at `table_dir`; the table after."""
    path = write_averages(average_ratings_of(spark, root), table_dir)
    return spark.read.parquet(path).select(*AVERAGES_COLUMNS)


def average_ratings_of(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie statistics joined to the catalogue, not written."""
    return R.average_ratings(R.rating_stats(current_ratings(spark, root)), cur.movies(spark, root))


TABLE_KEYS = {
    "movies_with_ratings": ["movie_id", "user_id"],
    "ratings_by_user": ["user_id", "movie_id"],
    "movies_average_ratings": ["movie_id"],
    "movies_list_ratings": ["movie_id"],
}

_REFRESH = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def save_table(df: DataFrame, name: str, table_dir: str) -> DataFrame:
    """Upsert `df` into the derived ratings table `name` at `table_dir` and read it back.

    The table is created when absent.  Rows replace stored rows of the same key and
    other stored rows stay; the averages table is written by column name, so its
    `genres` column is left as it was.  ratings_by_user is range-partitioned by
    (user_id, movie_id), so one user's rows sit in few files.
    """
    spark = df.sparkSession
    if name == "movies_average_ratings":
        path = write_averages(df, table_dir)
        return spark.read.parquet(path).select(*df.columns)
    keys = TABLE_KEYS[name]
    old = read_versioned(spark, table_dir)
    merged = df if old is None else _replace_keys(old.select(*df.columns), df, keys)
    if name == "ratings_by_user":
        merged = merged.repartitionByRange(*keys)
    path = write_version(merged, table_dir, sort_within=keys)
    return spark.read.parquet(path)


def refresh_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the four derived ratings tables under `out_dir` and count their rows.

    The current ratings are computed once and written as a staged table under
    `out_dir/current_ratings`, which all four tables read; the staged copy is on
    shared storage, so losing an executor does not send the job back to the
    ratings log.  Each table is upserted by its key into its previous version, so
    a rerun changes nothing.
    """
    ratings = spark.read.parquet(write_version(current_ratings(spark, root), f"{out_dir}/current_ratings"))
    movies = cur.movies(spark, root)
    joined = joined_ratings(movies, ratings)
    tables = {
        "movies_with_ratings": joined,
        "ratings_by_user": by_user(ratings),
        "movies_average_ratings": R.average_ratings(R.rating_stats(ratings), movies),
        "movies_list_ratings": R.rating_lists(joined),
    }
    out = []
    for name, df in tables.items():
        out.append((name, save_table(df, name, f"{out_dir}/{name}").count()))
    return spark.createDataFrame(out, _REFRESH)


def _replace_keys(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: rows of `new` replace rows of `old` with the same key, others are kept."""
    return old.join(new.select(*keys), keys, "left_anti").unionByName(new)


def refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch ratings job into a fresh folder and report table sizes."""
    return refresh_tables(spark, root, new_run_dir(spark, "ratings_tables"))


# Reference SQL (DuckDB, tables as views).
_RATINGS = cur.RATINGS_CURRENT_SQL

RATINGS_BY_MOVIE_SQL = f"""
SELECT m.movie_id, m.categories, m.title, r.user_id, r.rating, r."timestamp"
FROM movies m JOIN ({_RATINGS}) r ON m.movie_id = r.movie_id
"""

RATING_STATS_SQL = f"""
SELECT movie_id, avg(rating) AS avg_rating, max(rating) AS max_rating FROM ({_RATINGS}) GROUP BY movie_id
"""

MOVIES_AVERAGE_RATINGS_SQL = f"""
SELECT CAST(s.avg_rating AS FLOAT) AS avg_rating, s.max_rating, s.movie_id, m.categories, m.title
FROM ({RATING_STATS_SQL}) s JOIN movies m ON s.movie_id = m.movie_id
"""

RATING_LISTS_SQL = f"""
SELECT movie_id, list(CAST(rating AS DOUBLE) ORDER BY rating) AS ratings
FROM ({RATINGS_BY_MOVIE_SQL}) WHERE rating IS NOT NULL GROUP BY movie_id
"""

RATINGS_BY_USER_SQL = f'SELECT rating, user_id, movie_id, "timestamp" FROM ({_RATINGS})'

FILTER_COUNTS_SQL = "SELECT count(*) AS total_movies, count(*) FILTER (WHERE movie_id > 9000) AS above_9000 FROM movies"

RATING_VALUE_COUNTS_SQL = f"SELECT rating, count(*) AS ratings FROM ({_RATINGS}) GROUP BY rating"

MOVIE_RATING_LOOKUP_SQL = f'SELECT movie_id, user_id, rating, "timestamp" FROM ({_RATINGS}) WHERE movie_id = 102'

USER_RATINGS_LOOKUP_SQL = f'SELECT movie_id, rating, "timestamp" FROM ({_RATINGS}) WHERE user_id = 424242 ORDER BY movie_id'

FIRST_MOVIES_SQL = "SELECT movie_id, title, categories FROM movies ORDER BY movie_id LIMIT 20"

EXPORT_RATINGS_SQL = f"SELECT user_id, rating, movie_id FROM ({_RATINGS})"

# Each write lies in the six 60 s windows starting at its 10 s bucket and the five before.
MOVING_AVERAGE_BATCH_SQL = """
SELECT movie_id, ("timestamp" // 10000) * 10000 - k * 10000 AS window_start, count(*) AS ratings, avg(rating) AS avg_rating
FROM movie_ratings, range(0, 6) t(k) WHERE rating IS NOT NULL GROUP BY ALL
"""

TOP_MOVIES_BY_CATEGORY_SQL = f"""
WITH rated AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS ratings
               FROM ({cur.RATINGS_CURRENT_SQL}) WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 20),
     placed AS (SELECT unnest(list_distinct(string_split(categories, '|'))) AS category, movie_id, title, avg_rating, ratings
                FROM movies JOIN rated USING (movie_id))
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY avg_rating DESC, ratings DESC, movie_id) AS INTEGER) AS position,
       movie_id, title, avg_rating, ratings
FROM placed WHERE category <> '' QUALIFY position <= 10
"""
