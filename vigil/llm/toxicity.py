"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal gives each feature its own learning rate and sets the weights of
uninformative features to exactly zero; the few that stay are small enough to ship to
every task.  A feature counts once per text, so the score of a long text doesn't depend on
how often its ordinary words return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from vigil.llm import ftrl, grams
from vigil.llm.staging import bounded_sample

BITS = 20
SAMPLE_ROWS = 24_000
SHARD_ROWS = 12_000
PENALTIES = ftrl.Penalties(alpha=4.0, l1=3.0, l2=0.01, epochs=5)


def train(texts: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn weights from `texts` (doc_id, text) and `labels` (doc_id, label 0 or 1).

    At most `sample_rows` labelled rows are used, chosen by the hash of doc_id.  Labels that
    are null take no part; a null text is an empty one.  Without labels all weights are zero.
    """
    chosen = bounded_sample(labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", "label"), "doc_id", sample_rows)
    rows = chosen.count()

    @F.pandas_udf("array<int>")
    def features(text: pd.Series) -> pd.Series:
        return text.fillna("").map(lambda t: np.unique(grams.word_grams(t, BITS)).astype(np.int32))

    examples = (
        texts.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most sample_rows narrow rows
        .select(F.xxhash64("doc_id").alias("example_id"), features("text").alias("features"), F.col("label").cast("int").alias("label"))
        .withColumn("amounts", F.transform("features", lambda _: F.lit(1.0).cast("float")))
    )
    return ftrl.train(examples, rows, 1 << BITS, 1, PENALTIES, SHARD_ROWS)


def scorer(weights: np.ndarray):
    """A column function giving each text's probability of being toxic; null texts count as empty."""
    at = np.flatnonzero(weights[:-1, 0])
    kept, bias = weights[at, 0], float(weights[-1, 0])

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(1 << BITS, np.float32)
        dense[at] = kept

        def one(text: str) -> float:
            found = grams.word_grams(text, BITS)
            found = np.unique(found[dense[found] != 0])
            return bias + float(dense[found].sum())

        for part in parts:
            total = np.array([one(t) for t in part.fillna("")], float).reshape(-1, 1)
            yield pd.Series(ftrl.probabilities(total)[:, 0])

    return score


def toxicity(docs: DataFrame, weights: np.ndarray, text: str | Column = "text") -> DataFrame:
    """Add `score`, from 0 to 1, to every row of `docs`; an existing `score` column is replaced."""
    return docs.withColumn("score", scorer(weights)(F.col(text) if isinstance(text, str) else text))
