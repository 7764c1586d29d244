"""SentencePiece ids of texts, and the texts that ids stand for.

The library marks white space before it looks for pieces.  If no piece of a model goes on past
the end of a marked word, a text's ids are those of its marked words in order.  Each distinct
marked word is then segmented once and stored in a table, and every text's ids are put together
from the table by the positions of its words.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

_MARK = "▁"
_MARKED_WORD = re.compile(f"{_MARK}+[^{_MARK}]*|[^{_MARK}]+")
_NEXT_WORD = re.compile(f"(?<=[^{_MARK}]){_MARK}")
_SPAN_CHARS = 1 << 20
_TABLE_WORDS = 250_000
_LONGEST_KEPT = 64
_OUTPUT_ROWS = 500


class MarkedWords:
    """Ids of texts by a model, from a table of the marked words met lately.

    The table has two halves of up to `most` words.  When the newer one is full it replaces the
    older one, so words in use stay, and words of over _LONGEST_KEPT characters aren't kept: its size
    is bounded.  With a model whose pieces cross words, texts are segmented whole.
    """

    def __init__(self, model_path: str, most: int = _TABLE_WORDS):
        self.model = SentencePieceProcessor(model_file=model_path)
        self.apart = not any(_NEXT_WORD.search(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))
        self.added = len(self.model.normalize("a")) - 1  # the mark that a text gets in front
        self.alone = array("i", [self.model.piece_to_id(_MARK)]).tobytes()
        self.most = most
        self.table: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Have the ids of all these marked words in the newer half of the table."""
        new = words.difference(self.table)
        if len(self.table) + len(new) > self.most:
            self.older, self.table, new = self.table, {}, words
        self.table |= {word: self.older[word] for word in new if word in self.older}
        unknown = [word for word in new if word not in self.table]
        found = self.model.encode([word[self.added :] for word in unknown], num_threads=1)
        self.table |= {word: array("i", ids).tobytes() for word, ids in zip(unknown, found, strict=True)}
        self.table[_MARK] = self.alone

    def spans(self, texts: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
        """The marked words of texts by the text's number, in turns of about _SPAN_CHARS characters."""
        turn, held = [], 0
        for i, marked in enumerate(self.model.normalize(texts)):
            at = 0
            while at < len(marked):
                end = _NEXT_WORD.search(marked, at + _SPAN_CHARS)
                span = marked[at : end.start() if end else len(marked)]
                turn.append((i, _MARKED_WORD.findall(span)))
                at, held = at + len(span), held + len(span)
                if held >= _SPAN_CHARS:
                    yield turn
                    turn, held = [], 0
        yield turn

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, the same as the library's own."""
        if not self.apart:
            return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]
        parts: list[list[bytes]] = [[] for _ in texts]
        for turn in self.spans(texts):
            distinct = set().union(*(words for _, words in turn))
            self.learn(distinct)
            for i, words in turn:
                parts[i].append(b"".join(map(self.table.__getitem__, words)))
            for word in distinct:
                if len(word) > _LONGEST_KEPT:
                    del self.table[word]
        return [np.frombuffer(b"".join(own), np.int32) for own in parts]


@cache
def marked_words(model_path: str) -> MarkedWords:
    """One per Python worker, so that its tasks share the table."""
    return MarkedWords(model_path)


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Arrow batches cut into parts of _OUTPUT_ROWS, to hold few results at once."""
    return (batch.slice(at, _OUTPUT_ROWS) for batch in batches for at in range(0, len(batch), _OUTPUT_ROWS))


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `ids`, the ids of `text` without begin or end ids, to every row of `docs`.

    A null text is an empty one and has no ids.  A column of this name is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = marked_words(model_path)
        for part in _slices(batches):
            found = words.ids([text or "" for text in part.to_pylist()])
            edges = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return docs.withColumn("ids", encode("text"))


def decoded(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `decoded`, the text that `ids` stand for, to every row of `docs`; null ids are none.

    A column of this name is replaced.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = marked_words(model_path).model
        for part in _slices(batches):
            ids, edges = part.flatten().to_numpy(), np.cumsum([0, *part.value_lengths().fill_null(0).to_numpy()])
            yield pa.array((model.decode(ids[a:b].tolist()) for a, b in pairwise(edges)), pa.string())

    return docs.withColumn("decoded", decode("ids"))
