"""Searches through the stored index find what a scan of all rows finds, and write nothing."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dirs
from tests.sqlcheck import assert_same, duck, rows_of
from vigil.functions.text import has_fuzzy_word, has_word, matches_wildcard
from vigil.plans import textindex
from vigil.sources.schemas import KEYS

KEY = KEYS["error_log"]


@pytest.fixture(scope="module")
def indexed(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    tables = textindex.indexed_tables(spark, table_dirs(data_dir)[1])
    textindex.build(tables, folder)
    return tables, folder


def test_vocabulary_equals_sql_on_both_tables(spark, data_dir):
    for root in table_dirs(data_dir):
        assert_same(textindex.reindex(spark, root), duck(root), textindex.VOCABULARY_SQL)


def test_searches_equal_full_scans_and_write_nothing(spark, indexed):
    tables, folder = indexed
    log, messages = tables["error_log"], tables["error_msgs"]
    before = sorted(Path(folder).rglob("*"))
    index = textindex.Index(spark, folder)
    both = has_word(F.col("errorstring"), "timed") & has_word(F.col("doctype"), "word")
    assert rows_of(index.with_words("error_log", [("errorstring", "TIMED"), ("doctype", "word")])) == rows_of(log.where(both).select(*KEY))
    assert rows_of(index.with_words("error_msgs", [("error_msg", "permission")])) == rows_of(messages.where(has_word(F.col("error_msg"), "permission")).select("error_id"))
    assert sorted(Path(folder).rglob("*")) == before


@pytest.mark.parametrize("term", ["permision", "tme", "a", "memory", "stack", "x" * 40])
def test_fuzzy_search_equals_a_full_scan(spark, indexed, term):
    tables, folder = indexed
    for edits in (0, 1, 2):
        expected = tables["error_log"].where(has_fuzzy_word(F.col("errorstring"), term, edits)).select(*KEY)
        assert rows_of(textindex.Index(spark, folder).with_near_word("error_log", "errorstring", term, edits)) == rows_of(expected)


@pytest.mark.parametrize("pattern", ["*Mozilla*", "*Chrome/1??.*Safari*", "*", "*%*", "M_zilla*", "?o*", "", "*Mozilla*Mozilla*"])
def test_wildcard_search_equals_a_full_scan(spark, indexed, pattern):
    tables, folder = indexed
    expected = tables["error_log"].where(matches_wildcard(F.col("useragent"), pattern)).select(*KEY)
    assert rows_of(textindex.Index(spark, folder).with_pattern("error_log", "useragent", pattern)) == rows_of(expected)


def test_words_near_long_and_short_ones(spark, tmp_path):
    words = ["ab", "b", "abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwx", "zz"]  # made up, around the longest with stored forms
    rows = spark.createDataFrame([(i, w, 0) for i, w in enumerate(words)], "error_id int, error_msg string, error_time long")
    textindex.build({"error_msgs": rows}, str(tmp_path), wildcards=False)
    index = textindex.Index(spark, str(tmp_path))
    for term in [*words, "a", "abcdefghijklmnopqrstuvwxy"]:
        expected = rows.where(has_fuzzy_word(F.col("error_msg"), term, 2)).select("error_id")
        assert rows_of(index.with_near_word("error_msgs", "error_msg", term)) == rows_of(expected)


def test_trigrams_name_values_by_hash_and_patterns_tell_equal_hashes_apart(spark, tmp_path):
    # Made-up agents: the first two have the same hash, others are repeated, empty, short or missing.
    agents = ["Agent/189744", "Agent/248125", "Agent/248125", "Agent/1", "", "Ag", None]
    rows = spark.createDataFrame([(str(i), a) for i, a in enumerate(agents)], "userid string, useragent string")
    rows = rows.withColumns({"createdtime": F.timestamp_seconds(F.lit(0)), **{c: F.lit(None).cast("string") for c in ("doctype", "errorcode", "errorstring")}})
    assert rows.where("useragent LIKE 'Agent/%'").select(F.hash("useragent")).distinct().count() == 2
    textindex.build({"error_log": rows}, str(tmp_path))
    index = textindex.Index(spark, str(tmp_path))
    assert dict(index.part("grams").dtypes) == {"table_name": "string", "field": "string", "gram": "string", "value_hash": "int"}
    for pattern in ("Agent/189744", "*248*", "Agent*", "*Agent*Agent*", "A?", "*", ""):
        expected = rows.where(matches_wildcard(F.col("useragent"), pattern)).select(*KEY)
        assert rows_of(index.with_pattern("error_log", "useragent", pattern)) == rows_of(expected)
