"""Search jobs over the current crash log and the decoded error messages."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import has_fuzzy_word, has_word, matches_wildcard
from vigil.operators import search as S
from vigil.operators.keyed import latest
from vigil.plans import current as cur
from vigil.sinks.store import new_run_dir, write_version
from vigil.sources.schemas import KEYS
from vigil.sources.tables import read_table

LOG_COLUMNS = cur.ERROR_LOG[:-1]

# Parameters of the saved searches behind the dashboard.
AGENT_PATTERN = "*Mozilla*"
FACET_AGENT_PATTERN = "*Chrome*"
USER_TERM = "424242"
FUZZY_TERM = "permision"
MESSAGE_TERM = "permission"
POSTINGS_QUERY = (("errorstring", "timed"), ("doctype", "word"))


def wildcard_agents(spark: SparkSession, root: str, pattern: str = AGENT_PATTERN) -> DataFrame:
    """Current rows whose whole useragent matches a wildcard pattern (case-sensitive)."""
    return cur.error_log_matches(spark, root, matches_wildcard(F.col("useragent"), pattern), LOG_COLUMNS)


def _user_term_rows(spark: SparkSession, root: str, term: str) -> DataFrame:
    """Current rows whose userid holds the word `term`.

    userid is a key column, so a necessary substring test on it runs before the
    current row is chosen and prunes most keys; the exact word test follows.
    """
    pre = F.lower(F.col("userid")).contains(term.lower())
    log = cur.error_log_current(spark, root, pre)
    return log.filter(has_word(F.col("userid"), term))


def term_userid(spark: SparkSession, root: str, term: str = USER_TERM) -> DataFrame:
    """Current rows whose userid holds a word."""
    return _user_term_rows(spark, root, term).select(*LOG_COLUMNS)


def facet_errorcode(spark: SparkSession, root: str, term: str = USER_TERM) -> DataFrame:
    """Hits per errorcode among rows whose userid holds a word, most hits first."""
    hits = S.facet_counts(_user_term_rows(spark, root, term), ["errorcode"])
    return hits.select("value", "hits").orderBy(F.col("hits").desc(), F.col("value").asc())


def facets_chrome(spark: SparkSession, root: str, pattern: str = FACET_AGENT_PATTERN) -> DataFrame:
    """Hits per doctype and per errorcode among rows whose useragent matches a wildcard pattern."""
    fields = ["doctype", "errorcode"]
    return S.facet_counts(cur.error_log_matches(spark, root, matches_wildcard(F.col("useragent"), pattern), fields), fields)


def fuzzy_errors(spark: SparkSession, root: str, term: str = FUZZY_TERM, max_edits: int = 2) -> DataFrame:
    """Current rows with an error-text word within `max_edits` edits of a possibly misspelt term."""
    test = has_fuzzy_word(F.col("errorstring"), term, max_edits)
    return cur.error_log_matches(spark, root, test, ["userid", "createdtime", "errorstring"])


class Search(NamedTuple):
    """A named search of one crash-log field: a 'wildcard', 'term' or 'fuzzy' value."""

    name: str
    field: str
    kind: str
    value: str

    def test(self) -> Column:
        match = {"wildcard": matches_wildcard, "term": has_word, "fuzzy": has_fuzzy_word}[self.kind]
        return match(F.col(self.field), self.value)


SAVED_SEARCHES = (
    Search("firefox", "useragent", "wildcard", "*Firefox/1??.0"),
    Search("user", "userid", "term", "11"),
    Search("memory", "errorstring", "fuzzy", "Memmory"),
    Search("sheets", "doctype", "wildcard", "Spread*"),
    Search("hangs", "errorcode", "term", "HANG"),
)


def saved_searches(spark: SparkSession, root: str, searches: Sequence[Search] = SAVED_SEARCHES) -> DataFrame:
    """(search, userid, createdtime) of every current row that each search finds.

    The log is read once for all searches, and only keys and the names of matching searches
    are shuffled to choose the current rows.
    """
    names = F.array_compact(F.array(*[F.when(s.test(), F.lit(s.name)) for s in searches]).cast("array<string>"))
    tested = read_table(spark, root, "error_log").select("userid", "createdtime", "write_seq", names.alias("found"))
    return latest(tested, KEYS["error_log"], ["write_seq"]).select(F.explode("found").alias("search"), "userid", "createdtime")


def letter_terms(spark: SparkSession, root: str) -> DataFrame:
    """Single-letter term tallies per field, as the schema's n-gram analyzer indexes them."""
    return S.letter_term_tallies(cur.error_log_current(spark, root))


def write_postings(post: DataFrame, index_dir: str) -> str:
    """Write postings as a new index version partitioned by field.

    A reindex writes the next version; readers switch to it only once it is
    committed, so the old index is replaced as a whole.  A row has many words, so the
    postings are dealt out anew by word, in parts of even size, before they are sorted.
    """
    post = post.hint("rebalance", F.col("field"), F.col("term"))
    return write_version(post, index_dir, partition_by=["field"], sort_within=["field", "term"])


def rows_to_index(spark: SparkSession, root: str) -> DataFrame:
    """The whole current crash log, for an index of all its texts.

    Its rows are dealt out by key before the current ones are chosen, so no task sorts all the
    texts of the file part it reads.
    """
    return cur.current(read_table(spark, root, "error_log").repartition(*KEYS["error_log"]), "error_log", cur.ERROR_LOG)


def postings_of_log(spark: SparkSession, root: str) -> DataFrame:
    """Index the whole current crash log and read the new index back."""
    path = write_postings(S.postings(rows_to_index(spark, root)), new_run_dir(spark, "postings"))
    return spark.read.parquet(path).select("field", "term", "userid", "createdtime")


def search_postings(spark: SparkSession, root: str) -> DataFrame:
    """Rows holding 'timed' in errorstring and 'word' in doctype, found through the index.

    The index is built and written first; each condition then reads one field's
    partition, and current rows are chosen among the writes of the matching keys only.
    """
    path = write_postings(S.postings(rows_to_index(spark, root)), new_run_dir(spark, "postings"))
    keys = S.rows_with_terms(spark.read.parquet(path), POSTINGS_QUERY)
    found = read_table(spark, root, "error_log").join(keys, KEYS["error_log"], "left_semi")
    return cur.current(found, "error_log", LOG_COLUMNS)


def error_message_search(spark: SparkSession, root: str, term: str = MESSAGE_TERM) -> DataFrame:
    """error_msgs rows whose text holds a word."""
    return cur.error_msgs(spark, root).filter(has_word(F.col("error_msg"), term))


# Reference SQL (DuckDB, tables as views).
_LOG = cur.ERROR_LOG_CURRENT_SQL
_COLS = "userid, createdtime, doctype, errorcode, errorstring, useragent"
_WORDS = "regexp_extract_all(lower({c}), '[a-z0-9]+')"

SEARCH_WILDCARD_SQL = f"SELECT {_COLS} FROM ({_LOG}) WHERE useragent LIKE '%Mozilla%'"

SEARCH_TERM_SQL = f"SELECT {_COLS} FROM ({_LOG}) WHERE list_contains({_WORDS.format(c='userid')}, '424242')"

SEARCH_FACET_SQL = f"""
SELECT errorcode AS value, count(*) AS hits FROM ({SEARCH_TERM_SQL})
WHERE errorcode IS NOT NULL GROUP BY ALL ORDER BY hits DESC, value
"""

SEARCH_FACETS_MULTI_SQL = f"""
WITH m AS (SELECT * FROM ({_LOG}) WHERE useragent LIKE '%Chrome%')
SELECT 'doctype' AS field, doctype AS value, count(*) AS hits FROM m WHERE doctype IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'errorcode' AS field, errorcode AS value, count(*) AS hits FROM m WHERE errorcode IS NOT NULL GROUP BY ALL
"""

SEARCH_FUZZY_SQL = f"""
SELECT userid, createdtime, errorstring FROM ({_LOG})
WHERE len(list_filter({_WORDS.format(c='errorstring')}, lambda w: levenshtein(w, 'permision') <= 2)) > 0
"""

_FIELDS = ("userid", "doctype", "errorcode", "errorstring", "useragent")

NGRAM_TERMS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, t AS term, count(*) AS occurrences, count(DISTINCT (userid, createdtime)) AS rows
FROM (SELECT userid, createdtime, unnest(string_split({f}, '')) AS t FROM ({_LOG}) WHERE {f} IS NOT NULL)
WHERE regexp_full_match(t, '[a-z]') GROUP BY ALL"""
    for f in _FIELDS
)

BUILD_POSTINGS_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{f}' AS field, unnest({_WORDS.format(c=f)}) AS term, userid, createdtime
FROM ({_LOG}) WHERE {f} IS NOT NULL"""
    for f in _FIELDS
)

SEARCH_VIA_POSTINGS_SQL = f"""
SELECT {_COLS} FROM ({_LOG})
WHERE list_contains({_WORDS.format(c='errorstring')}, 'timed') AND list_contains({_WORDS.format(c='doctype')}, 'word')
"""

SEARCH_ERROR_MESSAGES_SQL = f"""
SELECT error_id, error_msg, error_time FROM ({cur.ERROR_MSGS_TABLE_SQL})
WHERE list_contains({_WORDS.format(c='error_msg')}, 'permission')
"""

SAVED_SEARCHES_SQL = f"""
WITH log AS (SELECT *, regexp_extract_all(lower(errorstring), '[a-z0-9]+') AS error_words FROM ({cur.ERROR_LOG_CURRENT_SQL}))
SELECT 'firefox' AS search, userid, createdtime FROM log WHERE useragent LIKE '%Firefox/1__.0'
UNION ALL SELECT 'user', userid, createdtime FROM log WHERE list_contains(regexp_extract_all(lower(userid), '[a-z0-9]+'), '11')
UNION ALL SELECT 'memory', userid, createdtime FROM log
          WHERE len(list_filter(error_words, lambda w: levenshtein(w, 'memmory') <= 2)) > 0
UNION ALL SELECT 'sheets', userid, createdtime FROM log WHERE doctype LIKE 'Spread%'
UNION ALL SELECT 'hangs', userid, createdtime FROM log WHERE list_contains(regexp_extract_all(lower(errorcode), '[a-z0-9]+'), 'hang')
"""
