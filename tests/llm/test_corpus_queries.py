"""The corpus queries on a small folder of tables, against plain recounts written here.

All texts, labels and credentials are made up.  The rows hold null, empty, repeated and very long
texts, and columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from vigil.llm import queries

WORDS = "river stone lamp Winter paper garden music signal é## *copper* bridge".split()
TABLE = "doc_id long, text string, lang string, source string, n_chars long, copies int, score double, size string, secrets string, logits string"


def made_rows() -> list[tuple]:
    rng = random.Random(11)
    texts = ["\n".join(" ".join(rng.choices(WORDS, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    texts += [texts[0], texts[0] + " river", None, "", " \t\n", "word " * 30_000, "same line\n" * 40]
    texts += ['password = "abcdef/123" and AKIA' + "Q" * 20, "token: short, Secret=abcdefgh " + "0a" * 14, "é" * 50_000]
    return [(i, t, ("en", "fr", None)[i % 3], ("s1", "s2", None)[i % 3], len(t or ""), 7, 0.5, "own", "own", "own") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = made_rows()
    spark.createDataFrame(rows, TABLE).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int("#" not in (r[1] or "")), int("lamp" in (r[1] or ""))) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {r[0]: r[1] or "" for r in made_rows()}


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_fingerprints_and_groups(spark, root, texts):
    prints = {}
    for i, text in texts.items():
        words = plain_words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = dict(zip(prints, prints, strict=True))
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, root).collect()}
    assert got == {i: (f"{f:016x}", group[i]) for i, f in prints.items()}


def test_packed_pieces_hold_the_tokenizers_ids(spark, root, texts):
    tokenizer = Tokenizer.from_file(queries.word_pieces_path())
    places: dict[int, list] = {}
    got: dict[int, list] = {}
    for r in queries.packed_sequences(spark, root).collect():
        got.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        cut = [ids[at : at + 2048] for at in range(0, len(ids), 2048)]
        assert sorted(got[i]) == [(n, 2048 * n, len(p), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in p))) for n, p in enumerate(cut)]
    for held in places.values():
        ends = [0]
        for offset, length in sorted(held):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_base_secrets(spark, root, texts):
    kinds = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    for r in queries.secrets_found(spark, root).collect():
        spans = [(m.start(), n, k, m.end()) for n, (k, (p, g, least)) in enumerate(kinds.items()) for m in re.finditer(p, texts[r.doc_id]) if len(m[g]) >= least]
        joined = ",".join(f"{k}:{start}:{end}" for start, _, k, end in sorted(spans))
        found = Counter(k for _, _, k, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (found["assign"], found["access"], found["hex"])
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()


def test_rule_measures(spark, root, texts):
    for r in queries.rule_checked_documents(spark, root).collect():
        text = texts[r.doc_id]
        words, lines = plain_words(text), [line for line in text.split("\n") if plain_words(line)]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_mix_reaches_its_targets(spark, root, texts):
    rows = queries.source_mix(spark, root).collect()
    sources = {r[0]: r[3] for r in made_rows()}
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r["size"] == len(plain_words(texts[r.doc_id])) and 0 <= r.taken <= 2 * r["size"]
        sizes[sources[r.doc_id]] += r["size"]
        taken[sources[r.doc_id]] += r.taken
    assert all(r.source_size == sizes[sources[r.doc_id]] and abs(taken[sources[r.doc_id]] - r.target) <= 1 for r in rows)
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) <= 3


def test_classifiers_judge_every_row(spark, root, texts):
    for query in (queries.document_languages, queries.toxic_documents, queries.document_quality):
        rows = query(spark, root).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
        assert all(0 <= (r.quality if "quality" in r else r.score) <= 1 for r in rows)


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and kept.count() > 0
    pieces = corpus_pipeline.run(spark, root)
    assert pieces.count() > 0 and pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_repeated_vectors_are_found_once(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, [rng.random() for _ in range(4)]) for i in range(120)]
    spark.createDataFrame(rows + rows, "vec_id long, embedding array<float>").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.nearest_vectors(spark, str(tmp_path)).collect()
    assert len(got) == 20 and len({(r.query_id, r.vec_id) for r in got}) == 20
    assert {(r.query_id, r["rank"]) for r in got} == {(q, n) for q in (0, 100) for n in range(1, 11)}
