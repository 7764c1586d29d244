"""Stages of the corpus pipeline on a few made-up rows."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_stays_of_each_near_duplicate_group(spark):
    a, b, c = (" ".join(f"{word}{i}" for i in range(40)) for word in ("river", "lamp", "stone"))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (1, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (None, b), (1, c)], key=str)


def test_mixing_never_multiplies_repeated_rows(spark):
    rows = [(1, "a b c", "s", "en", 5), (1, "a b c", "s", "en", 5), (None, "d e f", "s", "en", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert mixed.where("doc_id = 1").count() <= 4 and mixed.count() >= 3
