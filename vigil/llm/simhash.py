"""Near-duplicate documents by SimHash: tiled exact comparison of fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of the text's word
shingles.  Distinct fingerprints are compared in tiles keyed by the population counts of
their eight bytes.  Fingerprints within the radius differ in those counts by at most the
radius in sum, so tiles further apart are never paired, and no link is lost: within a tile
numpy compares every pair by exclusive-or and a bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from vigil.llm.components import components
from vigil.llm.staging import staged

WORDS = 3
MAX_BITS = 2
TILE_ROWS = 2048
_SEED = 42
_BLOCK = 1 << 16
_PAIRS = 1 << 19


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 for a text without words or null.

    A-Z is lower-cased and words are split at ASCII white space.  Shingles count as often as
    they occur; a text with fewer words than a shingle is one shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    line, digest = b" ".join(found), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(found) - size + 1].tolist()
    votes = np.zeros(64, np.int64)
    total = len(starts)
    ends = ends[size - 1 :].tolist()
    for at in range(0, total, _BLOCK):
        hashes = [digest(line[s:e], _SEED) for s, e in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK], strict=True)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def fingerprints(words: int = WORDS):
    """A column function giving the fingerprint of a text as a signed long."""

    @F.arrow_udf("long")
    def of(text: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in text], np.uint64).view(np.int64))

    return of


def _tile_keys(fp: Column, max_bits: int) -> Column:
    """The tiles a fingerprint belongs to: its own population counts and those half the radius away.

    Two fingerprints within the radius share at least one tile, halfway between their own.
    """
    own = sum((F.bit_count(F.shiftrightunsigned(fp, 8 * i).bitwiseAND(F.lit(255))).cast("long") * (1 << 5 * i) for i in range(8)), F.lit(0).cast("long"))
    steps = [s << 5 * i for i in range(8) for s in (1, -1)]
    away = {sum(c) for n in range((max_bits + 1) // 2 + 1) for c in combinations_with_replacement(steps, n)}
    return F.array(*[own + F.lit(d).cast("long") for d in sorted(away)])


def _links_in_tiles(max_bits: int):
    """Compare rows (tile, part, fp), sorted by tile and part, within each tile and part.

    Yields links (a, b) that connect exactly what the compared pairs connect: each linked
    fingerprint is tied to the smallest one it reaches in its tile, so links grow with the
    fingerprints and not with the pairs.
    """

    def tied(tile: np.ndarray, fp: np.ndarray) -> pd.DataFrame:
        first = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
        size = np.diff(np.append(first, len(tile)))
        later = np.repeat(first + size, size) - np.arange(len(tile)) - 1  # rows after this one in its tile
        seen = np.cumsum(later)
        cuts = np.unique(np.append(np.searchsorted(seen, np.arange(_PAIRS, seen[-1], _PAIRS)) + 1, len(tile)))
        a, b = [np.zeros(0, int)], [np.zeros(0, int)]
        for lo, hi in zip(np.append(0, cuts[:-1]), cuts, strict=True):
            n = later[lo:hi]
            left = np.repeat(np.arange(lo, hi), n)
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
            near = np.bitwise_count(fp[left] ^ fp[right]) <= max_bits
            a.append(left[near])
            b.append(right[near])
        a, b = np.concatenate(a), np.concatenate(b)
        root = np.arange(len(fp))
        while len(a) and not np.array_equal(root[a], root[b]):
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], least)
            np.minimum.at(root, root[b], least)
            root = root[root]
        moved = np.flatnonzero(root != np.arange(len(fp)))
        return pd.DataFrame({"a": fp[moved], "b": fp[root[moved]]})

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in parts:
            rows = rows if held is None else pd.concat([held, rows])
            key = rows[["tile", "part"]].to_numpy()
            open_from = len(rows) - int((key[::-1] == key[-1]).all(axis=1).argmin() or len(rows))  # the last tile may go on
            held = rows.iloc[open_from:]
            if open_from:
                yield run(rows.iloc[:open_from])
        if held is not None:
            yield run(held)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        _, tile = np.unique(rows[["tile", "part"]].to_numpy(), axis=0, return_inverse=True)
        return tied(tile.ravel(), rows["fp"].to_numpy())

    return compare


def links(distinct: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of `distinct` (fp) differing in `max_bits` bits or fewer.

    A tile with many fingerprints is cut into slices by hash, and every pair of slices becomes a
    part of its own, so no task holds a whole crowded tile and every pair still meets.
    """
    tiled = distinct.select("fp", F.explode(_tile_keys(F.col("fp"), max_bits)).alias("tile"))
    crowded = staged(tiled.groupBy("tile").count().where(F.col("count") > tile_rows).select("tile", F.ceil(F.col("count") / tile_rows).cast("int").alias("slices")), "crowded-tiles")
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    parted = (
        tiled.join(crowded, "tile", "left")
        .withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("tile", (F.least("own", "other") * F.col("slices") + F.greatest("own", "other")).cast("long").alias("part"), "fp")
    )
    return parted.repartition("tile", "part").sortWithinPartitions("tile", "part").mapInPandas(_links_in_tiles(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of `docs` (doc_id, text).

    component_id is the smallest doc_id reachable over links of at most `max_bits` differing
    bits.  Null and wordless texts have fingerprint 0 and link like any other.  Repeated rows
    each keep a row; a null doc_id never names a component unless the component has no other.
    """
    prints = staged(docs.select("doc_id", fingerprints(words)("text").alias("fp")), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    rooted = staged(components(links(distinct, max_bits)), "components")
    named = distinct.join(rooted.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
