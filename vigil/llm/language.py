"""Language identification by sparse multinomial logistic regression on character n-grams.

A text becomes the TF-IDF vector of its hashed runs of one to three characters, scaled to
unit length.  Document frequencies are counted over every text that may be learned from.
The regression is trained by FTRL with elastic-net penalties on a bounded sample, in which
every language has its share, and a temperature fitted on rows kept out of the training turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from vigil.llm import ftrl, grams

BITS = 15
SAMPLE_ROWS = 10_000
LEAST_ROWS = 20
UNKNOWN = "und"
PENALTIES = ftrl.Penalties(alpha=1.0, l1=0.02, l2=0.001, epochs=4)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, inverse document frequencies, weights and the calibration temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def scores(self, text: str) -> np.ndarray:
        vector = tfidf(text, self.idf)
        return vector @ self.weights[:-1] + self.weights[-1]


def tfidf(text: str, idf: np.ndarray) -> np.ndarray:
    """The unit-length TF-IDF vector of a text; all zeros for an empty one."""
    vector = grams.char_gram_counts(text.lower(), BITS).astype(np.float32) * idf
    return vector / max(float(np.sqrt(vector @ vector)), 1e-9)


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """log((1 + texts) / (1 + texts holding the feature)) + 1 over all rows of `texts`."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((1 << BITS) + 1, np.int64)
        for part in parts:
            for text in part["text"].fillna(""):
                held[:-1] += grams.char_gram_counts(text.lower(), BITS) > 0
            held[-1] += len(part)
        yield pd.DataFrame({"feature": np.arange(len(held), dtype=np.int32), "held": held})

    counted = texts.select("text").mapInPandas(count, "feature int, held long").groupBy("feature").agg(F.sum("held").alias("held")).toPandas()
    held = np.zeros((1 << BITS) + 1)
    held[counted["feature"]] = counted["held"]
    return (np.log((1 + held[-1]) / (1 + held[:-1])) + 1).astype(np.float32)


def sample_shares(counts: np.ndarray, sample_rows: int) -> np.ndarray:
    """The part of each language's rows to learn from, for about `sample_rows` rows in all.

    Half of the sample is shared out evenly, LEAST_ROWS a language at least, as far as languages
    have so many rows; what is left follows the numbers of rows.
    """
    even = np.minimum(counts, max(LEAST_ROWS, sample_rows // (2 * len(counts))))
    more = counts - even
    return (even + more * min(1.0, max(0.0, sample_rows - even.sum()) / max(more.sum(), 1))) / counts


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from `docs` (doc_id, text, lang); rows with a null lang or text take no part.

    The regression sees about `sample_rows` rows of all languages, chosen by the hash of doc_id.
    A tenth of them only calibrates the temperature, but none of languages with few rows.
    Without usable rows the model knows no language.
    """
    usable = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text", "lang")
    idf = inverse_document_frequencies(usable)
    counts = usable.groupBy("lang").count().toPandas().sort_values("lang")  # one row per language
    languages = tuple(counts["lang"])
    if not languages:
        return LanguageModel((), idf, np.zeros(((1 << BITS) + 1, 1), np.float32), 1.0)

    @F.pandas_udf("features array<int>, amounts array<float>")
    def features(text: pd.Series) -> pd.DataFrame:
        vectors = [tfidf(t, idf) for t in text]
        at = [np.flatnonzero(v).astype(np.int32) for v in vectors]
        return pd.DataFrame({"features": at, "amounts": [v[i] for v, i in zip(vectors, at, strict=True)]})

    rows = counts["count"].to_numpy()
    shares = sample_shares(rows, sample_rows)
    label = F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
    of_language = lambda values: F.get(F.lit(values.tolist()), F.col("label"))
    sample = (
        usable.withColumn("label", label)
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < of_language(shares) * (1 << 32))
        .withColumn("kept_out", (F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(10)) == 0) & (of_language(rows) >= LEAST_ROWS))
    )
    examples = (
        sample.where("NOT kept_out")
        .withColumn("x", features("text"))
        .select(F.xxhash64("doc_id").alias("example_id"), "x.features", "x.amounts", "label")
    )
    weights = ftrl.train(examples, round(float(rows @ shares)), 1 << BITS, len(languages), PENALTIES)
    model = LanguageModel(languages, idf, weights, 1.0)

    @F.pandas_udf("array<double>")
    def scores(text: pd.Series) -> pd.Series:
        return text.map(lambda t: model.scores(t).astype(float))

    kept_out = sample.where("kept_out").select("label", scores("text").alias("scores")).toPandas()  # a tenth of the sample
    fitted = ftrl.temperature(np.array(kept_out["scores"].tolist()), kept_out["label"].to_numpy()) if len(kept_out) else 1.0
    return LanguageModel(languages, idf, weights, fitted)


def predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (its probability) to every row, from the whole text alone.

    A text that is null or holds no letter gets 'und' with score 0, as does every text when the
    model knows no language.  Existing columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        found = []
        for t in text:
            if t is None or not model.languages or not any(map(str.isalpha, t)):
                found.append((UNKNOWN, 0.0))
                continue
            p = ftrl.probabilities(model.scores(t) / model.temperature) if len(model.languages) > 1 else np.ones(1)
            found.append((model.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return (
        docs.drop("lang_pred", "score", "_language")
        .withColumn("_language", predict("text"))
        .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
        .drop("_language")
    )
