"""Secrets in texts, found through a trigram index.

From each rule's regular expression follow runs of characters that every match must hold.
They give a Boolean query over trigrams: any of several alternatives, each with all of its
trigrams.  Texts are indexed in segments, one per block of rows: a posting list names the
rows that hold a trigram.  Intersecting the lists leaves a few candidate rows, on which the
expression itself is run.  A rule without mandatory trigrams, such as a run of hexadecimal
digits, is run on every row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as syntax

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SEGMENT_CHARS = 1 << 20
_MOST_STRINGS = 64
_OUTPUT_ROWS = 500
Query = frozenset[frozenset[str]]


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of a match or of one of its groups."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


ASSIGN = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, any_case=True)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 20)
HEX = Rule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)

# What a private key holds after its BEGIN line: headers, then lines of base64, of which only the
# last may be short, then the END line.  In source code and JSON, line breaks are escaped, and quotes,
# commas, joining signs or quoting marks stand between the lines.  Prose has none of this.
_BETWEEN = r"""(?:\\+[nrt]?|[\s"',>#|*]|\+(?=[\s"']))*+"""
_HEADER = r"(?:Proc-Type|DEK-Info|Comment|Version):[^\\\r\n]*"
_LINE = r"(?:(?=[A-Za-z]*[0-9+/=])[A-Za-z0-9+/]{16,}|[A-Za-z]{40,})={0,2}"
_END_LINE = r"-----END [A-Z ]*PRIVATE KEY-----"
_LAST_LINE = rf"(?:{_BETWEEN}[A-Za-z0-9+/]+={{0,2}}(?={_BETWEEN}{_END_LINE})|(?:\\+[nrt]|\s)+[A-Za-z0-9+/]+={{0,2}}\Z)"
_KEY_BODY = rf"(?:{_BETWEEN}{_HEADER})*(?:(?:{_BETWEEN}{_LINE})+{_LAST_LINE}?(?:\\+[nrt]|\s)*)?(?:{_BETWEEN}{_END_LINE})?"

# Published formats of keys and tokens that carry a fixed mark.
MARKED_RULES = (
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----{_KEY_BODY}"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MARKED_RULES


def trigram_query(pattern: str) -> Query | None:
    """The trigrams that a match must hold: one of the sets, in full.  None if there are none.

    Letters are lower-cased, as in the index.
    """
    best: list[set[str]] = []

    def close(run: set[str]) -> set[str]:
        if min(map(len, run)) >= 3:
            best.append(run)
        return {""}

    def walk(nodes: object) -> set[str] | None:
        """All strings that `nodes` match, or None if they aren't few; mandatory runs met on the way go to `best`."""
        run, whole = {""}, True
        for op, value in nodes:
            strings: set[str] | None = None
            if op is ops.LITERAL:
                strings = {chr(value).lower()} if value < 128 else None
            elif op is ops.SUBPATTERN:
                strings = walk(value[3])
            elif op is ops.BRANCH:
                held = len(best)
                parts = [walk(b) for b in value[1]]
                del best[held:]  # what one alternative demands isn't mandatory
                strings = None if None in parts else set().union(*parts)
            elif op is ops.MAX_REPEAT and value[1] == 1:
                held = len(best)
                once = walk(value[2])
                if value[0] == 0:
                    del best[held:]
                strings = once and (once | {""} if value[0] == 0 else once)
            elif op is ops.MAX_REPEAT and value[0] >= 1:
                walk(value[2])
            if strings and len(run) * len(strings) <= _MOST_STRINGS:
                run = {a + b for a, b in product(run, strings)}
            else:
                run, whole = close(run), False
                if strings:
                    run = strings
        if whole:
            return run
        close(run)
        return None

    tree = syntax.parse(pattern)
    if all_strings := walk(tree):
        close(all_strings)
    if not best:
        return None
    longest = max(best, key=lambda run: (min(map(len, run)), -len(run)))
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in longest)


_LOWER = np.array([ord(chr(c).lower()) if c < 128 else 0 for c in range(129)], np.uint32)


class SegmentIndex:
    """Posting lists of the wanted ASCII trigrams over a block of texts, A-Z lower-cased."""

    def __init__(self, texts: list[str], wanted: frozenset[str]):
        grams = sorted(wanted)
        number = np.zeros(1 << 21, np.uint8 if len(grams) < 256 else np.uint32)
        number[[ord(a) << 14 | ord(b) << 7 | ord(c) for a, b, c in grams]] = range(1, len(grams) + 1)
        codes = np.frombuffer("\x80".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")  # no trigram spans two texts
        codes = _LOWER[np.minimum(codes, 128)]
        which = number[codes[:-2] << 14 | codes[1:-1] << 7 | codes[2:]] if len(codes) > 2 else number[:0]
        at = np.flatnonzero(which)
        row_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        rows, which = np.searchsorted(row_ends, at, "right"), which[at]
        self.postings = {gram: set(rows[which == i].tolist()) for i, gram in enumerate(grams, 1)}

    def candidates(self, query: Query) -> list[int]:
        """The rows that hold all trigrams of one of the query's sets."""
        return sorted(set().union(*(set.intersection(*(self.postings[g] for g in grams)) for grams in query)))


def _segments(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive blocks of about SEGMENT_CHARS characters, each with its first row's number."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= SEGMENT_CHARS or i + 1 == len(texts):
            yield start, texts[start : i + 1]
            start, held = i + 1, 0


def find_spans(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, str]]]:
    """(start, end, kind) of every match in each text, by start and then in the order of the rules.

    Matches of one rule don't overlap; those shorter than the rule's least length are dropped.
    """
    planned = [(rule, rule.compiled(), trigram_query(rule.pattern)) for rule in rules]
    wanted = frozenset(g for _, _, query in planned if query for grams in query for g in grams)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, segment in _segments(texts):
        index = SegmentIndex(segment, wanted)
        for order, (rule, pattern, query) in enumerate(planned):
            for row in index.candidates(query) if query else range(len(segment)):
                for m in pattern.finditer(segment[row]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[start + row].append((m.start(), order, m.end()))
    return [[(s, e, rules[order].kind) for s, order, e in sorted(spans)] for spans in found]


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add `secrets`, an array of (start, end, kind) in code points, to every row of `docs`.

    A null text is an empty one and holds none.  Ends are exclusive.  A column of this name is
    replaced.
    """

    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def find(text: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in spans] for spans in find_spans(text.fillna("").tolist(), rules)])

    return docs.withColumn("secrets", find("text"))


def redacted(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` with every secret in `text` replaced by its kind in square brackets.

    Overlapping secrets are replaced as one, by the kind of the first.  Null texts stay null.
    """

    def cleaned(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
        parts, done = [], 0
        for start, end, kind in spans:
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if spans else text

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), _OUTPUT_ROWS):  # few texts as Python strings at once
                texts = batch.slice(at, _OUTPUT_ROWS).to_pylist()
                yield pa.array(map(cleaned, texts, find_spans([t or "" for t in texts], rules)), pa.string())

    return docs.withColumn("text", clean("text"))
