"""Clusters, SentencePiece ids and phrases against plain recounts, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vigil.llm import centroids, phrases, piece_codec, queries, topk

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCUMENT = "doc_id long, text string, lang string, source string, ids string, n string, phrase string"


def plain_clusters(vectors: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    now = start.copy()
    for _ in range(rounds):
        own = ((vectors[:, None] - now) ** 2).sum(axis=2).argmin(axis=1)
        now = np.array([vectors[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else now[c] for c in range(len(now))])
    return ((vectors[:, None] - now) ** 2).sum(axis=2).argmin(axis=1), now


@pytest.mark.parametrize("spread", [3, 40, 1 << 25])
def test_clusters_equal_a_full_comparison_in_every_round(spark, monkeypatch, spread):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(spread)
    vectors = np.concatenate([rng.integers(-spread, spread, (300, 4)), np.tile([[1, 2, 3, 4]], (60, 1))])  # with ties and repeated rows
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<long>").repartition(3)
    found, final = centroids.clustered(rows, vectors[:9], rounds=6)
    expected, means = plain_clusters(vectors, vectors[:9], 6)
    assert final.tolist() == means.tolist()
    got = sorted(found.collect())
    assert [r.cluster for r in got] == expected.tolist()
    assert [r.distance for r in got] == ((vectors - means[expected]) ** 2).sum(axis=1).tolist()


def test_later_rounds_look_again_at_few_vectors():
    rng = np.random.default_rng(1)
    vectors = (rng.integers(0, 4, (500, 1)) * 1000 + rng.integers(0, 50, (500, 3))).astype(np.int64)
    block = {"vec_ids": np.arange(500), "vectors": vectors.astype(np.int32).tobytes(), "cluster": np.full(500, -1), "heap_sizes": [500, 0, 0, 0], "heap_rows": np.arange(500), "heap_gaps": np.full(500, -np.inf)}
    looked = []

    class Counting(centroids.Round):
        def distances(self, vectors):
            looked.append(len(vectors))
            return super().distances(vectors)

    start = np.array([[0] * 3, [1000] * 3, [2000] * 3, [3000] * 3])
    block = centroids._reassigned(block, Counting(start, np.zeros(4)))
    moved = centroids.Round(start, np.zeros(4)).moved_to(start + 20)
    block = centroids._reassigned(block, Counting(moved.centroids, moved.drift))
    assert looked == [500, 0]


def test_tables_without_whole_vectors_have_no_clusters(spark, tmp_path):
    rows = [(1, None), (2, [float("nan")] * 64), (3, [1.0] * 3)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.vector_clusters(spark, str(tmp_path))
    assert got.collect() == [] and got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def odd_texts() -> list[str]:
    rng = random.Random(3)
    signs = [" ", "  ", "\n", "\t", "▁", "the", "THE", "tion", "é", "é", "日本", "ß", "\x00", "🙂", ".", ",", "12", "क़", " ", "　", "a"]
    made = ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(400)]
    return ["", " ", "▁", "  a  ", "word " * 30_000, "x" * 200_000, *made]


def test_piece_ids_equal_the_library_and_decode(spark, monkeypatch):
    monkeypatch.setattr(piece_codec, "_SPAN_CHARS", 40)
    model, texts = SentencePieceProcessor(model_file=MODEL), odd_texts()
    words = piece_codec.MarkedWords(MODEL, most=50)  # a table that starts anew often
    assert words.apart
    for part in ([text] for text in texts), [texts]:
        for some in part:
            assert [ids.tolist() for ids in words.ids(some)] == model.encode(some)
    docs = spark.createDataFrame([(i, t, None, None, "own", None, None) for i, t in enumerate([*texts, None])], DOCUMENT)
    got = piece_codec.decoded(piece_codec.encoded(docs, MODEL), MODEL).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == [model.decode(model.encode(t)) for t in [*texts, ""]]
    assert piece_codec.encoded(docs.limit(0), MODEL).collect() == []


def plain_phrases(docs: list[tuple[str | None, str | None]], least: int, share: int = 50) -> list[tuple]:
    n, f = Counter(), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    out = []
    for (lang, words), a in candidates.items():
        cuts = [(1_000_000 * a * a // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        longer = [b for (other, ws), b in candidates.items() if other == lang and len(ws) > len(words) and words in (ws[:2], ws[1:])]
        if not any(100 * b >= share * a for b in longer):
            out.append((lang, " ".join(words), a, f[lang, words[:k]], f[lang, words[k:]], n[lang], score))
    return sorted(out)


@pytest.mark.parametrize("block_words", [7, 1 << 20])
def test_phrases_equal_a_plain_recount(spark, monkeypatch, block_words):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(phrases, "GROUP_CHARS", 2000)
    monkeypatch.setattr(phrases, "_MERGE_ROWS", 20)
    rng = random.Random(5)
    words = ["New", "york", "city", "a", "b", "É", "é", "of", "the", "x y", "-", "''", "日本"]
    docs = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", " \x0b"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None, "und"])) for _ in range(150)]
    docs += [("new york city " * 300, "en"), (None, "en"), ("", None), ("...", "en"), ("one", "de")]
    frame = spark.createDataFrame([(i, t, lang, None, None, "own", "own") for i, (t, lang) in enumerate(docs)], DOCUMENT).repartition(4)
    got = sorted(tuple(r) for r in phrases.collocations(frame, least=4).collect())
    assert got == plain_phrases(docs, 4)
    assert len(got) > 50 and phrases.collocations(frame.limit(0)).collect() == []


def test_phrases_rank_by_score_count_and_bytes(spark):
    rows = [("en", "b", 9, 5), ("en", "a", 9, 5), ("en", "é", 9, 7), ("en", "z", 8, 9), ("fr", "q", 1, 1)]
    found = spark.createDataFrame(rows, "lang string, phrase string, score long, a long")
    assert [(r.lang, r["rank"], r.phrase) for r in phrases.highest(found, 3).orderBy("lang", "rank").collect()] == [("en", 1, "é"), ("en", 2, "a"), ("en", 3, "b"), ("fr", 1, "q")]
