"""Document quality by co-training two classifiers on separate views of a document.

One classifier reads the text's content as character n-grams, the other the page's
metadata: source, language and figures of its layout.  In each round both classifiers score
every unlabelled document, and either labels those it is most certain of for the other to learn
from.  Both are calibrated on labelled rows kept out of training, and their scores are combined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from vigil.llm import ftrl, grams
from vigil.llm.staging import bounded_sample, staged

BITS = 14
SAMPLE_ROWS = 6_000
ROUNDS = 2
CONFIDENT, CERTAIN = 0.97, 0.999
TAUGHT_ROWS = 1_500
REJECT_BELOW = 0.5
PENALTIES = ftrl.Penalties(alpha=1.0, l1=0.05, l2=0.001, epochs=4)
VIEWS = ("content", "metadata")


def content_vector(text: str) -> np.ndarray:
    """Square roots of the shares of each hashed character n-gram: a vector of unit length."""
    counts = grams.char_gram_counts(text, BITS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def metadata_vector(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Source and language as hashed indicators, and layout figures of the page in steps.

    The figures are its length, words per line, letters per word, the shares of capitals and
    of characters that are neither letters, digits nor white space, and distinct words per word.
    """
    words = text.split()
    n, letters = max(1, len(words)), max(1, len(text))
    plain = sum(map(len, words))
    shares = {
        "chars": np.log2(letters),
        "line": np.log2(n / (1 + text.count("\n"))),
        "word": plain / n / 2,
        "capitals": 10 * sum(map(str.isupper, words)) / n,
        "marks": 40 * (1 - sum(map(len, grams.words(text))) / max(1, plain)),
        "distinct": 10 * len(set(words)) / n / min(1.0, 6 / np.log2(n + 2)),
    }
    vector = np.zeros(1 << BITS, np.float32)
    for name in (f"source={source}", f"lang={lang}", *(f"{k}={min(20, int(v))}" for k, v in shares.items())):
        vector[xxhash.xxh32_intdigest(name) >> (32 - BITS)] = 1.0
    return vector


@dataclass(frozen=True)
class QualityModel:
    """Weights and calibration temperature of each view."""

    weights: tuple[np.ndarray, np.ndarray]
    temperatures: tuple[float, float] = (1.0, 1.0)

    def logits(self, text: str | None, source: str | None, lang: str | None) -> tuple[float, float]:
        text = text or ""
        vectors = (content_vector(text), metadata_vector(text, source, lang))
        return tuple(float(v @ w[:-1, 0] + w[-1, 0]) / t for v, w, t in zip(vectors, self.weights, self.temperatures, strict=True))


def logits_of(model: QualityModel):
    """A column function of (text, source, lang) giving both views' calibrated log-odds of good quality."""

    @F.arrow_udf("content double, metadata double")
    def score(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        scores = np.array([model.logits(*(x.as_py() for x in row)) for row in zip(text, source, lang, strict=True)], float).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(column) for column in scores.T], VIEWS)

    return score("text", "source", "lang")


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> QualityModel:
    """Learn from `docs` (doc_id, text, source, lang) and `labels` (doc_id, label; 1 is good).

    At most `sample_rows` labelled documents take part, chosen by the hash of doc_id; a tenth of
    them only calibrates.  In each round a classifier passes on the TAUGHT_ROWS documents of each
    class that it is most certain of, out of all unlabelled ones.  Null texts are empty ones.
    Without labels the weights are zero, and every document scores one half.
    """
    labelled = bounded_sample(labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")), "doc_id", sample_rows)
    pool = staged(_vectors(docs, labelled), "quality-sample")
    known = pool.where("NOT kept_out")
    rows = pool.count()

    def fit(view: str, extra: DataFrame | None) -> np.ndarray:
        examples = known.select("example_id", f"{view}.features", f"{view}.amounts", "label")
        examples = examples if extra is None else examples.unionByName(extra)
        return ftrl.train(examples, rows + (extra is not None) * 2 * TAUGHT_ROWS, 1 << BITS, 1, PENALTIES)

    weights = tuple(fit(view, None) for view in VIEWS)
    for _ in range(rounds if rows else 0):
        scores = staged(docs.select("doc_id", logits_of(QualityModel(weights)).alias("logits")).where("doc_id IS NOT NULL"), "quality-scores")
        unlabelled = scores.join(labels.select("doc_id"), "doc_id", "left_anti").select("doc_id", "logits.*")
        chosen = [_most_certain(unlabelled, teacher).withColumn("pupil", F.lit(pupil)) for teacher, pupil in (VIEWS, VIEWS[::-1])]
        taught = staged(_vectors(docs, chosen[0].unionByName(chosen[1])), "taught-documents")
        weights = tuple(fit(view, taught.where(F.col("pupil") == view).select("example_id", f"{view}.features", f"{view}.amounts", "label")) for view in VIEWS)
    kept_out = pool.where("kept_out").toPandas()  # a tenth of the sample

    def logits(view: int) -> np.ndarray:
        w = weights[view][:, 0]
        return np.array([[x["amounts"] @ w[x["features"]] + w[-1]] for x in kept_out[VIEWS[view]].map(lambda x: {k: np.asarray(v) for k, v in x.asDict().items()})], float).reshape(-1, 1)

    return QualityModel(weights, tuple(ftrl.temperature(logits(view), kept_out["label"].to_numpy()) for view in range(2)))


def _most_certain(scores: DataFrame, view: str) -> DataFrame:
    """(doc_id, label): the TAUGHT_ROWS rows of each class that a view is most certain of, if it is sure of them.

    Beyond CERTAIN all rows are alike, and the hash of doc_id decides.
    """
    least, most = (float(np.log(p / (1 - p))) for p in (CONFIDENT, CERTAIN))
    certainty = F.least(F.abs(view), F.lit(most))
    sure = scores.where(F.abs(view) >= least).select("doc_id", (F.col(view) > 0).cast("int").alias("label"), certainty.alias("certainty"))
    best = [sure.where(F.col("label") == label).orderBy(F.desc("certainty"), F.xxhash64("doc_id"), "doc_id").limit(TAUGHT_ROWS) for label in (0, 1)]
    return best[0].unionByName(best[1]).drop("certainty")


def _vectors(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(example_id, content, metadata, kept_out) of the documents named in `chosen`, as sparse vectors beside its columns.

    `chosen` holds a bounded number of narrow rows.
    """

    @F.pandas_udf("content struct<features: array<int>, amounts: array<float>>, metadata struct<features: array<int>, amounts: array<float>>")
    def vectors(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        def sparse(v: np.ndarray) -> dict:
            at = np.flatnonzero(v).astype(np.int32)
            return {"features": at, "amounts": v[at]}

        rows = list(zip(text.fillna(""), source, lang, strict=True))
        return pd.DataFrame({"content": [sparse(content_vector(t)) for t, _, _ in rows], "metadata": [sparse(metadata_vector(*r)) for r in rows]})

    return (
        docs.select("doc_id", "text", "source", "lang")
        .join(F.broadcast(chosen), "doc_id")
        .withColumn("x", vectors("text", "source", "lang"))
        .select(F.xxhash64("doc_id").alias("example_id"), *[c for c in chosen.columns if c != "doc_id"], "x.content", "x.metadata", (F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(10)) == 0).alias("kept_out"))
    )


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `quality`, the combined probability of good quality, and `kept` to every row.

    The views' calibrated log-odds are averaged.  Columns of these names are replaced.
    """
    return (
        docs.withColumn("_logits", logits_of(model))
        .withColumn("quality", 1 / (1 + F.exp(-(F.col("_logits.content") + F.col("_logits.metadata")) / 2)))
        .withColumn("kept", F.col("quality") >= REJECT_BELOW)
        .drop("_logits")
    )
