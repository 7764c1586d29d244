"""A stored search index of the crash log and the error messages.

An index is built as a whole and read by any number of searches.  It holds

- `postings`: the rows that hold each word of each field, in order of words, so that a search reads
  the few row groups with its words;
- `terms`: the vocabulary with the number of rows per word;
- `near`: each word under every form that lacks one or two characters, for misspelt words;
- `values` and `grams`: the rows that hold each value of short fields, and the trigrams of each
  distinct value, which they name by its hash, for wildcards.

Its folder is named in a versioned one-row table, so a reindex replaces all parts at once.  Keys of
both tables stand in the same columns; those of the other table are NULL.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import deletions, matches_wildcard, ngrams
from vigil.operators.keyed import latest
from vigil.operators.search import SEARCH_FIELDS, field_values, postings
from vigil.plans import current as cur
from vigil.plans import search
from vigil.sinks.store import new_run_dir, read_versioned, write_version
from vigil.sources.schemas import KEYS
from vigil.sources.tables import read_table

FIELDS = {"error_log": SEARCH_FIELDS, "error_msgs": ("error_id", "error_msg")}
WILDCARD_FIELDS = {"error_log": ("userid", "doctype", "errorcode", "useragent"), "error_msgs": ()}
ROW = ["userid", "createdtime", "error_id"]
GRAM = 3
# Longer words are compared one by one: their forms grow with the square of their length.
LONGEST_WITH_FORMS = 24


def _row_keys(df: DataFrame, table: str) -> DataFrame:
    """`df` with the key columns of every table, NULL for those that `table` lacks."""
    types = {"userid": "string", "createdtime": "timestamp", "error_id": "int"}
    return df.withColumns({c: F.lit(None).cast(types[c]) for c in ROW if c not in KEYS[table]})


def _write(df: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Write rows by table and field, each file in `order`; a value with very many rows spans several files.

    Rows are dealt out by the first column of `order` in parts of even size, which, unlike cutting
    ranges, needs no earlier pass over the rows.
    """
    dealt = df.hint("rebalance", *[F.col(c) for c in ("table_name", "field", order[0])])
    dealt.sortWithinPartitions("table_name", "field", *order).write.partitionBy("table_name", "field").parquet(path)
    return df.sparkSession.read.parquet(path)


def build(tables: dict[str, DataFrame], index_dir: str, wildcards: bool = True) -> None:
    """Index the current rows of `tables` by name as the next version of the index at `index_dir`."""
    folder = f"{index_dir}/built-{uuid.uuid4().hex[:12]}"
    spark = next(iter(tables.values())).sparkSession
    words = [_row_keys(postings(rows, FIELDS[t], KEYS[t]), t).select(F.lit(t).alias("table_name"), "field", "term", *ROW) for t, rows in tables.items()]
    stored = _write(reduce(DataFrame.unionByName, words), f"{folder}/postings", ["term", *ROW])
    terms = _write(stored.groupBy("table_name", "field", "term").agg(F.count("*").alias("rows")), f"{folder}/terms", ["term"])
    short = terms.where(F.length("term") <= LONGEST_WITH_FORMS)
    _write(short.select("table_name", "field", "term", F.explode(deletions(F.col("term"))).alias("form")), f"{folder}/near", ["form", "term"])
    if wildcards:
        held = [
            _row_keys(field_values(rows, WILDCARD_FIELDS[t], KEYS[t]), t).select(F.lit(t).alias("table_name"), "field", "value", *ROW)
            for t, rows in tables.items()
            if WILDCARD_FIELDS[t]
        ]
        values = _write(reduce(DataFrame.unionByName, held), f"{folder}/values", ["value", *ROW])
        distinct = values.select("table_name", "field", "value").distinct()
        # A value has about as many trigrams as characters, so its text isn't repeated with each of them.
        grams = distinct.withColumn("value_hash", F.hash("value")).withColumn("gram", F.explode(ngrams(F.col("value"), GRAM))).drop("value")
        _write(grams, f"{folder}/grams", ["gram", "value_hash"])
    write_version(spark.range(1).select(F.lit(folder).alias("folder")), f"{index_dir}/current")


class Index:
    """The newest committed index at `index_dir`; every search gives the keys of matching rows."""

    def __init__(self, spark: SparkSession, index_dir: str):
        self.spark = spark
        self.folder = read_versioned(spark, f"{index_dir}/current").first()["folder"]

    def part(self, name: str, table: str | None = None, field: str | None = None) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.folder}/{name}")
        return rows if table is None else rows.where((F.col("table_name") == table) & (F.col("field") == field))

    def vocabulary(self) -> DataFrame:
        """(table_name, field, term, rows): every word and the number of rows that hold it."""
        return self.part("terms").select("table_name", "field", "term", "rows")

    def with_words(self, table: str, conditions: Sequence[tuple[str, str]]) -> DataFrame:
        """Rows that hold every (field, word) of `conditions`; case doesn't matter."""
        hits = [self.part("postings", table, field).where(F.col("term") == term.lower()).select(*KEYS[table]) for field, term in conditions]
        return reduce(lambda keys, hit: keys.join(hit, KEYS[table], "left_semi"), hits)

    def near_terms(self, table: str, field: str, term: str, max_edits: int = 2) -> DataFrame:
        """Words of the field within `max_edits` (at most 2) edits of `term`."""
        if not 0 <= max_edits <= 2:
            raise ValueError("the index finds words within two edits")
        word = term.lower()
        found = self.part("terms", table, field).where(F.length("term") > LONGEST_WITH_FORMS).select("term")
        if len(word) <= LONGEST_WITH_FORMS + max_edits:
            kept = range(max(0, len(word) - max_edits), len(word) + 1)
            forms = {"".join(letters) for n in kept for letters in combinations(word, n)}
            found = found.unionByName(self.part("near", table, field).where(F.col("form").isin(list(forms))).select("term"))
        return found.where(F.levenshtein("term", F.lit(word), max_edits) >= 0).distinct()

    def with_near_word(self, table: str, field: str, term: str, max_edits: int = 2) -> DataFrame:
        """Rows with a word of the field within `max_edits` edits of `term`."""
        hits = self.part("postings", table, field).join(self.near_terms(table, field, term, max_edits), "term", "left_semi")
        return hits.select(*KEYS[table]).distinct()

    def with_pattern(self, table: str, field: str, pattern: str) -> DataFrame:
        """Rows whose whole value of a short field matches a wildcard pattern ('*' any run, '?' one character).

        A value that matches holds every trigram between the pattern's wildcards, so only rows whose
        value has the hash of such a value can match.  Values may share a hash; the pattern decides.
        """
        runs = pattern.replace("?", "*").split("*")
        grams = {run[i : i + GRAM] for run in runs for i in range(len(run) - GRAM + 1)}
        rows = self.part("values", table, field)
        if grams:
            held = self.part("grams", table, field).where(F.col("gram").isin(list(grams)))
            likely = held.groupBy("value_hash").agg(F.count("*").alias("held")).where(F.col("held") >= len(grams))
            rows = rows.withColumn("value_hash", F.hash("value")).join(likely, "value_hash", "left_semi")
        return rows.where(matches_wildcard(F.col("value"), pattern)).select(*KEYS[table])


def indexed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current rows of both searchable tables."""
    return {"error_log": cur.error_log_current(spark, root), "error_msgs": cur.error_msgs(spark, root)}


def log_rows(spark: SparkSession, root: str, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current crash-log rows of `keys`; only writes to these keys are compared for the newest."""
    writes = read_table(spark, root, "error_log").join(keys, KEYS["error_log"], "left_semi")
    return latest(writes, KEYS["error_log"], ["write_seq"]).select(*columns)


def reindex(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the index of both tables and return its vocabulary."""
    index_dir = new_run_dir(spark, "search_index")
    build(indexed_tables(spark, root), index_dir, wildcards=False)
    return Index(spark, index_dir).vocabulary()


def fuzzy_errors(spark: SparkSession, root: str, term: str = search.FUZZY_TERM, max_edits: int = 2) -> DataFrame:
    """Current rows with an error-text word near `term`, found through the vocabulary of a new index."""
    index_dir = new_run_dir(spark, "search_index")
    build({"error_log": cur.error_log_current(spark, root)}, index_dir, wildcards=False)
    keys = Index(spark, index_dir).with_near_word("error_log", "errorstring", term, max_edits)
    return log_rows(spark, root, keys, ["userid", "createdtime", "errorstring"])


def wildcard_agents(spark: SparkSession, root: str, pattern: str = search.AGENT_PATTERN) -> DataFrame:
    """Current rows whose whole user agent matches `pattern`, found through the trigrams of a new index."""
    index_dir = new_run_dir(spark, "search_index")
    build({"error_log": cur.error_log_current(spark, root)}, index_dir)
    return log_rows(spark, root, Index(spark, index_dir).with_pattern("error_log", "useragent", pattern), search.LOG_COLUMNS)


# Reference SQL (DuckDB, tables as views).
_WORDS = "regexp_extract_all(lower(CAST({f} AS VARCHAR)), '[a-z0-9]+')"
VOCABULARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{f}' AS field, term, count(*) AS rows
FROM (SELECT unnest(list_distinct({_WORDS.format(f=f)})) AS term FROM ({sql}) WHERE {f} IS NOT NULL) GROUP BY ALL"""
    for t, sql in (("error_log", cur.ERROR_LOG_CURRENT_SQL), ("error_msgs", cur.ERROR_MSGS_TABLE_SQL))
    for f in FIELDS[t]
)
