"""Phrases whose words occur together far more often than apart.

Every word leads one window: itself and the two words after it, padded where its piece of text
ends.  Only these longest windows are counted.  Each shorter phrase is a prefix of the windows
that it leads, so ROLLUP over the window's columns sums the counts of all shorter phrases, and no
other n-grams are taken from the texts.

Windows are counted per block of texts and then per group of equal leading words.  Before the
rollup, a word that only ends rare windows becomes padding: prefixes keep their sums, and what
is left grows with the frequent phrases and the vocabulary, not with the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from vigil.llm.staging import staged

LEAST = 10
SHARE = 50
BLOCK_WORDS = 1 << 18
GROUP_CHARS = 1 << 23
_MERGE_ROWS = 1 << 19
_END = b"."
_FORM = bytes(_END[0] if i in b".,;:!?\n\x0b\x0c\r" else i + 32 if 65 <= i <= 90 else i for i in range(256))
_WINDOWS = "part int, lang string, windows string, counts array<long>"


class _Numbers(dict):
    """Numbers of words in the order in which they are first asked for; the end of a piece is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _words(text: str | None) -> list[bytes]:
    """The words of a text in order, with A-Z lower-cased and _END where a piece of text ends."""
    return (text or "").encode().translate(_FORM).replace(_END, b" . ").split()


def _counted_windows(words: list[bytes], parts: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """(part, windows, counts) of a block: its distinct windows as lines, by the part their first two words belong to.

    The last two words of the block only follow others.
    """
    numbers = _Numbers({_END: 0})
    at = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    lead, second, third = at[:-2], at[1:-1], at[2:]
    third = np.where(second == 0, 0, third)
    windows, counts = np.unique((lead << 42 | second << 21 | third)[lead != 0], return_counts=True)
    columns = (windows >> 42, windows >> 21 & 0x1FFFFF, windows & 0x1FFFFF)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
    part = ((hashes[columns[0]] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[columns[1]]) >> np.uint64(11)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    named = pa.array([b"", *list(numbers)[1:]], pa.binary()).cast(pa.string())
    lines = pc.binary_join_element_wise(*[named.take(pa.array(c[order])) for c in columns], " ")
    found, starts = np.unique(part[order], return_index=True)
    edges = pa.array(np.append(starts, len(order)), pa.int32())
    return found, pc.binary_join(pa.ListArray.from_arrays(edges, lines), "\n"), pa.ListArray.from_arrays(edges, pa.array(counts[order], pa.int64()))


def _cut(lang: str, words: list[bytes]) -> Iterator[tuple[str, list[bytes]]]:
    words += [_END, _END]
    yield from ((lang, words[at : at + BLOCK_WORDS + 2]) for at in range(0, len(words) - 2, BLOCK_WORDS))


def _blocks(texts: Iterator[tuple[str, str | None]]) -> Iterator[tuple[str, list[bytes]]]:
    """(lang, words) in blocks of about BLOCK_WORDS, each followed by the two words that its last windows need."""
    held: dict[str, list[bytes]] = {}
    for lang, text in texts:
        words = held.setdefault(lang, [])
        words += [*_words(text), _END]
        if len(words) > BLOCK_WORDS:
            yield from _cut(lang, words)
            held[lang] = []
    for lang, words in held.items():
        yield from _cut(lang, words)


def _merged(windows: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(windows).group_by("window").aggregate([("n", "sum")]).rename_columns(["window", "n"])


def _folded(windows: pa.Table, least: int) -> pa.Table:
    """Windows counted fewer than `least` times, with rare third and then rare second words turned into padding."""

    def shorter(rare: pa.Table, pattern: str) -> pa.Table:
        return _merged([rare.set_column(0, "window", pc.replace_substring_regex(rare["window"], pattern, r"\1"))])

    often = pc.greater_equal(windows["n"], least)
    frequent, pairs = windows.filter(often), shorter(windows.filter(pc.invert(often)), r"^([^ ]* [^ ]* ).*$")
    of_frequent = pc.replace_substring_regex(frequent["window"], r"^([^ ]* [^ ]* ).*$", r"\1")
    kept = pc.or_(pc.greater_equal(pairs["n"], least), pc.is_in(pairs["window"], value_set=of_frequent.combine_chunks()))
    single = shorter(pairs.filter(pc.invert(kept)), r"^([^ ]* ).*$")
    single = single.set_column(0, "window", pc.binary_join_element_wise(single["window"], "", " "))
    return pa.concat_tables([frequent, pairs.filter(kept), single])


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, w1, w2, w3, n): how often each phrase of one to three words occurs, and all words of a language.

    Words are null beyond the phrase's length.  Phrases of two or three words that occur fewer than
    `least` times are left out.  A null text is an empty one, a null language is 'und'.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // GROUP_CHARS

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((lang.as_py(), text.as_py()) for batch in batches for lang, text in zip(batch["lang"], batch["text"], strict=True))
        for lang, words in _blocks(rows):
            part, lines, counts = _counted_windows(words, parts)
            if len(part):
                yield pa.record_batch([pa.array(part, pa.int32()), pa.array([lang] * len(part), pa.string()), lines, counts], ["part", "lang", "windows", "counts"])

    def summed(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.table({"window": pc.split_pattern(batch["windows"], "\n").flatten(), "n": batch["counts"].flatten()}))
            if sum(map(len, held[1:])) > max(_MERGE_ROWS, len(held[0])):
                held = [_merged(held)]
        counted = _folded(_merged(held), least)
        words = pc.split_pattern(counted["window"], " ", max_splits=2).combine_chunks()
        columns = {"lang": pa.array([key[1].as_py()] * len(counted), pa.string())} | {f"w{i + 1}": pc.list_element(words, i) for i in range(3)}
        yield from pa.table(columns | {"n": counted["n"]}).to_batches()

    counted = texts.mapInArrow(windows, _WINDOWS).groupBy("part", "lang").applyInArrow(summed, "lang string, w1 string, w2 string, w3 string, n long")
    rolled = counted.rollup("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n"))
    unpadded = "lang IS NOT NULL AND coalesce(w2, '-') <> '' AND coalesce(w3, '-') <> ''"
    return rolled.where(unpadded).where((F.col("n") >= least) | F.col("w2").isNull())


def collocations(docs: DataFrame, least: int = LEAST, share: int = SHARE) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of phrases of two or three words found `least` times or more in `docs`.

    `a` counts the phrase.  Cut in two, its parts occur l and r times, and the score is
    1,000,000 * a * a / (l * r) rounded down; the cut with the lowest score counts, the first of
    equals.  A phrase inside a longer one with at least `share` % of its occurrences is left out.
    `n` counts the language's words.  Without texts there are no phrases.
    """
    counts = staged(phrase_counts(docs, least), "phrase-counts")
    known = counts.where(F.col("w1").isNotNull() & (F.col("n") >= least)).select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), (3 - F.col("w2").isNull().cast("int") - F.col("w3").isNull().cast("int")).alias("words"), "n"
    )
    cut = (
        known.where("words > 1")
        .withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
        .withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
        .withColumnRenamed("n", "a")
    )
    exact = {c: F.col(c).cast("decimal(20,0)") for c in ("a", "l", "r")}
    scored = (
        cut.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumns({f"_{c}": v for c, v in exact.items()})
        .withColumn("score", F.expr("(_a * _a * 1000000) div (_l * _r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inside = cut.where("words > 2").select("lang", "a", F.explode(F.array("first", "rest")).alias("phrase")).where("phrase LIKE '% %'")
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
    totals = counts.where("w1 IS NULL").select("lang", "n")
    return alone.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def highest(found: DataFrame, rows: int) -> DataFrame:
    """The first `rows` collocations of each language with their `rank`: by score, then count, then the phrase's bytes."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows)
