"""Sparse linear classifiers trained by follow-the-regularised-leader (FTRL-proximal).

Training rows are spread over shards of bounded size.  Each shard fits a model in one
task, and the model returned is the mean of the shards' weights, so neither the driver
nor any task holds all training rows.  L1 keeps most weights at exactly zero, which
bounds what the driver gathers: at most one row per feature of the fixed hash space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

EXAMPLE_SCHEMA = "example_id long, features array<int>, amounts array<float>, label int"


@dataclass(frozen=True)
class Penalties:
    """Learning rate (`alpha`, `beta`) and elastic-net strength (`l1`, `l2`) of FTRL-proximal."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 4


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Class probabilities of score rows: a sigmoid for one column, else a softmax."""
    if scores.shape[-1] == 1:
        return 1.0 / (1.0 + np.exp(-np.clip(scores, -35, 35)))
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], dims: int, outputs: int, how: Penalties) -> np.ndarray:
    """Weights (dims + 1, outputs) learned from (features, amounts, label); the last row is the bias."""
    z = np.zeros((dims + 1, outputs))
    n = np.zeros((dims + 1, outputs))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        lead, seen = z[at], n[at]
        w = -(lead - np.sign(lead) * how.l1) / ((how.beta + np.sqrt(seen)) / how.alpha + how.l2)
        return np.where(np.abs(lead) > how.l1, w, 0.0)

    order = np.random.default_rng(7)
    for _ in range(how.epochs):
        for i in order.permutation(len(rows)):
            features, amounts, label = rows[i]
            at = np.append(features, dims)
            x = np.append(amounts, 1.0)[:, None]
            w = weights(at)
            target = np.array([label], float) if outputs == 1 else np.eye(outputs)[label]
            g = x * (probabilities((x * w).sum(axis=0)) - target)
            seen = n[at]
            n[at] = seen + g * g
            z[at] += g - (np.sqrt(n[at]) - np.sqrt(seen)) / how.alpha * w
    return weights(slice(None)).astype(np.float32)


def train(examples: DataFrame, rows: int, dims: int, outputs: int, how: Penalties, per_shard: int = 4000) -> np.ndarray:
    """Fit on `examples` (EXAMPLE_SCHEMA, about `rows` of them) in shards and average the weights.

    No examples give all-zero weights.
    """
    shards = max(1, round(rows / per_shard))

    def fit_shard(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("example_id", kind="stable")
        w = fit(list(zip(part["features"], part["amounts"], part["label"], strict=True)), dims, outputs, how)
        at = np.flatnonzero(w.any(axis=1))
        return pd.DataFrame({"feature": at.astype(np.int32), "weight": list(w[at])})

    fitted = (
        examples.withColumn("shard", F.pmod(F.xxhash64("example_id", F.lit(1)), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(fit_shard, "feature int, weight array<float>")
        .groupBy("feature")
        .agg(*[F.sum(F.col("weight")[k]).alias(f"w{k}") for k in range(outputs)])
        .toPandas()
    )
    w = np.zeros((dims + 1, outputs), np.float32)
    w[fitted["feature"]] = fitted[[f"w{k}" for k in range(outputs)]].to_numpy(np.float32) / shards
    return w


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes held-out labels likeliest; 1 without rows."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)

    def loss(t: float) -> float:
        p = probabilities(scores / t)
        p = np.where(labels == 1, p[:, 0], 1 - p[:, 0]) if p.shape[1] == 1 else p[np.arange(len(labels)), labels]
        return -np.log(np.maximum(p, 1e-9)).mean() + 1e-4 * np.log(t) ** 2

    return float(min(grid, key=loss))


def batches(parts: Iterator[pd.DataFrame], rows: int = 512) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches into smaller frames, to bound the dense vectors made at once."""
    for part in parts:
        for at in range(0, len(part), rows):
            yield part.iloc[at : at + rows]
