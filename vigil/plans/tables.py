"""Maintenance of the stored keyed tables: sizes and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.plans import current as cur
from vigil.sinks.store import new_run_dir, write_version
from vigil.sources.schemas import KEYS
from vigil.sources.tables import read_table

COUNTED = ("error_log", "user_logins", "movie_ratings", "movies", "accounts")
COMPACTED = {
    "error_log": cur.ERROR_LOG,
    "user_logins": cur.USER_LOGINS,
    "movie_ratings": cur.MOVIE_RATINGS,
}

_SIZES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_after", T.LongType()),
    ]
)


def size_row(df: DataFrame, name: str, key: list[str]) -> DataFrame:
    """(table_name, stored_rows, current_rows) of one table in one aggregation.

    Keys are counted by a two-level aggregation (distinct keys, then count), which
    combines partially before each shuffle; a NULL in a key still counts.
    """
    per_key = df.groupBy(*key).agg(F.count("*").alias("_n"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.sum("_n").cast("bigint").alias("stored_rows"),
        F.count("*").alias("current_rows"),
    )


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored and current row counts of the keyed tables."""
    out = None
    for name in COUNTED:
        row = size_row(read_table(spark, root, name), name, KEYS[name])
        out = row if out is None else out.unionByName(row)
    return out


def compact(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write each keyed log table's current rows as a new table under `out_dir`.

    write_seq is kept, so later writes still order after the compacted rows, and
    compacting a compacted table changes nothing.  The source folders are only read.
    """
    rows = []
    for name, columns in COMPACTED.items():
        stored = read_table(spark, root, name)
        # Sorted by key within each file, so Parquet statistics let key lookups skip row groups;
        # the choice of the current row already sorts by key, so this adds no sort.
        path = write_version(cur.current(stored, name, columns), f"{out_dir}/{name}", sort_within=KEYS[name])
        rows.append((name, stored.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, _SIZES)


def compact_all(spark: SparkSession, root: str) -> DataFrame:
    """Compact the keyed tables into a fresh folder and report their sizes."""
    return compact(spark, root, new_run_dir(spark, "compacted"))


# Reference SQL (DuckDB, tables as views).
TABLE_ROW_COUNTS_SQL = """
SELECT 'error_log' AS table_name, count(*) AS stored_rows,
       (SELECT count(*) FROM (SELECT DISTINCT userid, createdtime FROM error_log)) AS current_rows FROM error_log
UNION ALL SELECT 'user_logins', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT user_id, day_offset, "timestamp" FROM user_logins)) FROM user_logins
UNION ALL SELECT 'movie_ratings', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT movie_id, user_id FROM movie_ratings)) FROM movie_ratings
UNION ALL SELECT 'movies', count(*), (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM movies)) FROM movies
UNION ALL SELECT 'accounts', count(*), (SELECT count(*) FROM (SELECT DISTINCT userid FROM accounts)) FROM accounts
"""

COMPACT_KEYED_TABLES_SQL = f"""
SELECT 'error_log' AS table_name, (SELECT count(*) FROM error_log) AS rows_before,
       (SELECT count(*) FROM ({cur.ERROR_LOG_CURRENT_SQL})) AS rows_after
UNION ALL SELECT 'user_logins', (SELECT count(*) FROM user_logins), (SELECT count(*) FROM ({cur.USER_LOGINS_CURRENT_SQL}))
UNION ALL SELECT 'movie_ratings', (SELECT count(*) FROM movie_ratings), (SELECT count(*) FROM ({cur.RATINGS_CURRENT_SQL}))
"""
