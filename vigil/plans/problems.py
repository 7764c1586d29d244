"""What goes wrong in the crash log: recurring problems, and incidents in which crashes pile up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.parse import jvm_trim
from vigil.functions.timebucket import epoch_ms
from vigil.operators.keyed import latest
from vigil.operators.logs import is_crash
from vigil.plans.current import ERROR_LOG_CURRENT_SQL
from vigil.sources.schemas import KEYS
from vigil.sources.tables import read_table

MINUTE_MS = 60_000


def _without_numbers(line: Column) -> Column:
    """A line with each run of digits as one '#', so that ids and line numbers don't tell problems apart."""
    return F.regexp_replace(jvm_trim(line), "[0-9]+", "#")


def problem_of(errorstring: Column) -> tuple[Column, Column]:
    """(message, place) of an error text: its first line, and its first later line that starts with 'at '."""
    lines = F.split(errorstring, "\r\n|\r|\n", -1)
    frames = F.filter(F.slice(lines, F.lit(2), F.greatest(F.size(lines), F.lit(1))), lambda line: jvm_trim(line).startswith("at "))
    return _without_numbers(F.get(lines, 0)), _without_numbers(F.get(frames, 0))


def grouped_problems(rows: DataFrame) -> DataFrame:
    """How often, when and for whom each (message, place) of `rows` occurred, and its most frequent user agent.

    Rows are first counted per problem and user and per problem and user agent, in one shuffle, so a
    problem that holds most of the log reaches its last task as one row per user and user agent.
    """
    problem = ["message", "place"]
    counted = rows.groupingSets([[*problem, "userid"], [*problem, "useragent"]], *problem, "userid", "useragent").agg(
        F.grouping("useragent").alias("by_user"),
        F.count("*").alias("n"),
        F.min("createdtime").alias("first_seen"),
        F.max("createdtime").alias("last_seen"),
    )
    by_user = F.col("by_user") == 1
    agent = F.when(~by_user & F.col("useragent").isNotNull(), F.struct((-F.col("n")).alias("most_first"), "useragent"))
    return counted.groupBy(*problem).agg(
        F.sum(F.when(by_user, F.col("n"))).alias("errors"),
        F.count(F.when(by_user, F.col("userid"))).alias("users"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min(agent)["useragent"].alias("useragent"),
    )


def log_problems(spark: SparkSession, root: str) -> DataFrame:
    """The distinct problems in the current crash log.

    Messages and places are cut out before the current rows are chosen, so no stack trace is shuffled.
    """
    message, place = problem_of(F.col("errorstring"))
    short = read_table(spark, root, "error_log").select(
        *KEYS["error_log"], "write_seq", "useragent", message.alias("message"), place.alias("place")
    )
    return grouped_problems(latest(short, KEYS["error_log"], ["write_seq"]))


def incident_minutes(counts: DataFrame, at_least: int, times_usual: int, usual_minutes: int, gap_minutes: int) -> DataFrame:
    """The rows of `counts` (doctype, minute, crashes) that lie in an incident, with its `first` and `last` minute.

    A minute is unusual if it has `at_least` crashes and more than `times_usual` times the mean of the
    `usual_minutes` before it.  Unusual minutes at most `gap_minutes` apart form one incident.  The
    windows see one row per document type and minute, however many crashes these had.
    """
    onward = Window.partitionBy("doctype").orderBy("minute")
    back = Window.partitionBy("doctype").orderBy(F.desc("minute"))
    before = F.coalesce(F.sum("crashes").over(onward.rangeBetween(-usual_minutes, -1)), F.lit(0))
    unusual = (F.col("crashes") >= at_least) & (F.col("crashes") * usual_minutes > before * times_usual)
    hits = counts.withColumn("hit", F.when(unusual, F.col("minute")))

    def nearest(hit: Column | str, window, until: int = Window.currentRow) -> Column:
        return F.last(hit, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, until))

    apart = F.col("hit") - F.col("hit_before")
    starts = F.when(F.col("hit").isNotNull() & (apart.isNull() | (apart > gap_minutes)), F.col("minute"))
    ends = F.when(F.col("hit").isNotNull() & (F.col("hit_after").isNull() | (F.col("hit_after") - F.col("hit") > gap_minutes)), F.col("minute"))
    marked = (
        hits.withColumn("hit_before", nearest("hit", onward, -1))
        .withColumn("hit_after", nearest("hit", back, -1))
        .withColumn("start", starts)
        .withColumn("end", ends)
    )
    spans = marked.withColumn("first", nearest("start", onward)).withColumn("last", nearest("end", back))
    # A quiet minute belongs to an incident if the unusual minutes around it are near enough to form one.
    inside = F.col("hit").isNotNull() | (F.col("hit_after") - F.col("hit_before") <= gap_minutes)
    return spans.where(inside).select("doctype", "minute", "crashes", "first", "last")


def incidents(log: DataFrame, at_least: int = 10, times_usual: int = 5, usual_minutes: int = 1440, gap_minutes: int = 5) -> DataFrame:
    """Stretches of time in which a document type crashes far more often than usual, NULL being a type too."""
    per_user = (
        log.where(is_crash(F.col("errorcode")))
        .groupBy("doctype", F.floor(epoch_ms(F.col("createdtime")) / MINUTE_MS).alias("minute"), "userid")
        .agg(F.count("*").alias("n"))
    )
    counts = per_user.groupBy("doctype", "minute").agg(F.sum("n").alias("crashes"))
    within = incident_minutes(counts, at_least, times_usual, usual_minutes, gap_minutes)
    span = ["doctype", "first", "last"]
    totals = within.groupBy(*span).agg(F.sum("crashes").alias("crashes"), F.max("crashes").alias("peak"))
    same = within.select(F.col("doctype").alias("type"), F.col("minute").alias("at"), "first", "last")
    users = (
        per_user.join(same, F.col("doctype").eqNullSafe(F.col("type")) & (F.col("minute") == F.col("at")))
        .select(*span, "userid").distinct()
        .groupBy(*span).agg(F.count("*").alias("users"))
    ).select(F.col("doctype").alias("type"), F.col("first").alias("at"), "users")
    return totals.join(users, F.col("doctype").eqNullSafe(F.col("type")) & (F.col("first") == F.col("at"))).select(
        "doctype",
        (F.col("first") * MINUTE_MS).alias("start_ms"),
        ((F.col("last") + 1) * MINUTE_MS).alias("end_ms"),
        "crashes", "users", "peak",
    )


def crash_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The incidents in the current crash log."""
    columns = [*KEYS["error_log"], "write_seq", "doctype", "errorcode"]
    return incidents(latest(read_table(spark, root, "error_log").select(*columns), KEYS["error_log"], ["write_seq"]))


# Reference SQL (DuckDB, tables as views).
LOG_PROBLEMS_SQL = rf"""
WITH lines AS (
  SELECT userid, createdtime, useragent,
         list_transform(regexp_split_to_array(errorstring, '\r\n|\r|\n'),
                        lambda x: regexp_replace(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]+', '#', 'g')) AS l
  FROM ({ERROR_LOG_CURRENT_SQL})
), problems AS (
  SELECT l[1] AS message, list_filter(l[2:], lambda x: starts_with(x, 'at '))[1] AS place, userid, createdtime, useragent FROM lines
), agents AS (
  SELECT message, place, useragent FROM problems WHERE useragent IS NOT NULL GROUP BY message, place, useragent
  QUALIFY row_number() OVER (PARTITION BY message, place ORDER BY count(*) DESC, useragent) = 1
)
SELECT p.message, p.place, count(*) AS errors, count(DISTINCT userid) AS users, min(createdtime) AS first_seen,
       max(createdtime) AS last_seen, any_value(a.useragent) AS useragent
FROM problems p LEFT JOIN agents a ON a.message IS NOT DISTINCT FROM p.message AND a.place IS NOT DISTINCT FROM p.place
GROUP BY p.message, p.place
"""

CRASH_INCIDENTS_SQL = f"""
WITH crashes AS (
  SELECT doctype, userid, epoch_ms(createdtime) // 60000 AS minute FROM ({ERROR_LOG_CURRENT_SQL}) WHERE errorcode = 'Crash'
), minutes AS (SELECT doctype, minute, count(*) AS n FROM crashes GROUP BY ALL
), unusual AS (
  SELECT a.doctype, a.minute
  FROM minutes a LEFT JOIN minutes b ON a.doctype IS NOT DISTINCT FROM b.doctype AND b.minute BETWEEN a.minute - 1440 AND a.minute - 1
  GROUP BY a.doctype, a.minute, a.n HAVING a.n >= 10 AND a.n > 5 * coalesce(sum(b.n), 0) / 1440.0
), chained AS (
  SELECT *, coalesce(minute - lag(minute) OVER (PARTITION BY doctype ORDER BY minute) > 5, true) AS opens FROM unusual
), numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY doctype ORDER BY minute) AS no FROM chained
), spans AS (SELECT doctype, min(minute) AS first, max(minute) AS last FROM numbered GROUP BY doctype, no)
SELECT s.doctype, first * 60000 AS start_ms, (last + 1) * 60000 AS end_ms, count(*) AS crashes, count(DISTINCT userid) AS users,
       (SELECT max(n) FROM minutes m WHERE m.doctype IS NOT DISTINCT FROM s.doctype AND m.minute BETWEEN s.first AND s.last) AS peak
FROM spans s JOIN crashes c ON c.doctype IS NOT DISTINCT FROM s.doctype AND c.minute BETWEEN s.first AND s.last
GROUP BY s.doctype, first, last
"""
