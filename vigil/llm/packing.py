"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents are cut into pieces of at most one sequence.  Each group of pieces is packed by
best-fit decreasing, and lower bounds from dual-feasible functions tell how few sequences the
group can need.  A group that meets its bound is done, but for a sequence left half empty.  The
others give up their sequences with free space.  Pieces given up are dealt into new groups
together and packed again.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from vigil.llm.staging import staged

CAPACITY = 2048
END_OF_TEXT = 0
GROUP_ROWS = 50_000
ROUNDS = 3
# Latin, Greek and Cyrillic letters only: many later ones, and U+0130, turn into a letter and a mark
# when the tokenizer normalises them, and a mark goes with the punctuation after it.
_MARK_AFTER_LETTER = re.compile(r"[.,!%$&*#](?<=[^\W\d_].)(?<=[\x00-\u012f\u0131-\u052f].)")
_KNOWN_PARTS = 400_000
_LONGEST_KEPT = 48


class TokenBytes:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    Only for tokenizers that ignore case and white space, and split at white space and between
    letters and punctuation: a text's ids are then those of its parts in order.  Ids of the
    first `most` parts of up to _LONGEST_KEPT characters are kept, which covers nearly all words of a
    text to come and bounds their memory.
    """

    def __init__(self, tokenizer_path: str, most: int = _KNOWN_PARTS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.most = most
        self.known: dict[str, bytes] = {}

    def of(self, text: str) -> bytes:
        if "\u03a3" not in text and "\u0130" not in text:  # their lower case depends on context or is longer
            text = text.lower()
        parts = _MARK_AFTER_LETTER.sub(r" \g<0>", text.replace("\n", " ")).split(" ")
        ids = list(map(self.known.get, parts))
        missing, at = [], -1
        for _ in range(ids.count(None)):
            at = ids.index(None, at + 1)
            missing.append(at)
        if missing:
            new = self.encoded({parts[i] for i in missing})
            if len(self.known) + len(new) <= self.most:
                self.known |= {part: own for part, own in new.items() if len(part) <= _LONGEST_KEPT}
            for i in missing:
                ids[i] = new[parts[i]]
        return b"".join(ids)

    def encoded(self, parts: set[str]) -> dict[str, bytes]:
        """Ids of parts by the tokenizer; a word of plain letters goes straight to its merges."""
        words = [part for part in parts if part.isascii() and part.islower() and part.isalpha()]
        ids = {word: array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes() for word in words}
        rest = list(parts - ids.keys())
        found = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        return ids | {part: array("I", e.ids).tobytes() for part, e in zip(rest, found, strict=True)}


@cache
def token_bytes(tokenizer_path: str) -> TokenBytes:
    """One per Python worker, so that its tasks share the parts met before."""
    return TokenBytes(tokenizer_path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) per piece of each document, and `ids` if asked for.

    A document's ids end with END_OF_TEXT; only one longer than `capacity` is cut, into full
    pieces and a rest.  A null text is an empty one.  ids_crc32 is the CRC-32 of the piece's ids
    as little-endian unsigned 32-bit numbers, and `ids` holds those bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(tokenizer_path)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokens.of(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id.as_py(), piece, at // 4, len(own) // 4, zlib.crc32(own), *[own] * keep_ids))
            kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * keep_ids]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def least_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """The most that dual-feasible functions prove necessary for pieces of these lengths."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    bounds = [-(-int(counts @ size) // capacity)]
    # Pieces over capacity - k stand alone, those under k count nothing.
    above, tokens = np.cumsum(counts[::-1])[::-1], np.cumsum(counts * size)
    k = np.arange(1, capacity // 2 + 1)
    middle = tokens[capacity - k] - tokens[k - 1]
    bounds.append(int((above[capacity - k + 1] + -(-middle // capacity)).max()))
    for k in range(1, 33):  # sizes rounded to parts of 1/k, except exact multiples of 1/(k + 1)
        scaled = (k + 1) * size
        worth = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        bounds.append(-(-int(counts @ worth) // (k * capacity)))
    return max(bounds)


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece: longest first, into the fullest sequence with room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = made = 0  # bit r of rooms is set if a sequence has r tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            into = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, into, made = capacity, made, made + 1
        sequence[i], offset[i] = into, capacity - room
        if left := room - need:
            with_room[left].append(into)
            rooms |= 1 << left
    return sequence, offset


def packed(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS, rounds: int = ROUNDS) -> DataFrame:
    """Add `sequence_id` and `offset` to every row of `pieces` (length from 1 to `capacity`).

    Pieces of a sequence follow each other from offset 0 without gaps.  Groups hold about
    `group_rows` pieces, whatever the number of documents.
    """
    placed_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, settled boolean"
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "settled")]
    last = rounds - 1

    def pack_round(number: int):
        def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            lengths = part["length"].to_numpy(np.int64)
            sequence, offset = best_fit(lengths, capacity)
            made = int(sequence.max()) + 1
            filled = np.bincount(sequence, lengths)[sequence]
            certified = made == least_sequences(lengths, capacity)
            settled = (filled == capacity) | (number == last) | (certified & (2 * filled >= capacity))
            return part.drop(columns="group").assign(sequence_id=(number << 56) + (int(key[0]) << 24) + sequence, offset=offset, settled=settled)

        return pack

    done, rest = None, pieces.select(columns)
    schema = ", ".join(x for x in placed_schema.split(", ") if x.split(" ")[0].strip("`") in (*columns, "sequence_id", "offset", "settled"))
    for number in range(rounds):
        groups = max(1, -(-rest.count() // group_rows))
        # Rows of a written table keep their numbers, so equal rows go to different groups.
        dealt = rest.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(number)), F.lit(groups)))
        placed = staged(dealt.groupBy("group").applyInPandas(pack_round(number), schema), "packed")
        settled = placed.where("settled").drop("settled")
        done = settled if done is None else done.unionByName(settled)
        rest = placed.where("NOT settled").select(columns)
        if groups == 1 or rest.isEmpty():
            return done.unionByName(placed.where("NOT settled").drop("settled"))
    return done


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack `docs` (doc_id, text): one row per piece with its place."""
    return packed(staged(token_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)


def sequences(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """(sequence_id, ids): the packed training sequences themselves, as little-endian 32-bit ids."""
    placed = packed(staged(token_pieces(docs, tokenizer_path, capacity, keep_ids=True), "pieces"), capacity)
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.aggregate(in_order, F.lit(b""), lambda done, x: F.concat(done, x["ids"])).alias("ids"))
