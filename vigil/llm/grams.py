"""Hashed character and word n-grams of a text as numpy arrays."""

from __future__ import annotations

import re

import numpy as np
import xxhash

_MIX = np.uint32(2654435761)
_BLOCK = 1 << 20
_WORD = re.compile(r"\w+")
_BIGRAM, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def char_gram_counts(text: str, bits: int) -> np.ndarray:
    """How often each of 2**bits hashed features occurs: every run of one to three characters.

    Long texts are read in blocks whose edges overlap, so every run counts once and memory
    stays bounded.
    """
    counts = np.zeros(1 << bits, np.int64)
    shift = np.uint32(32 - bits)
    for at in range(0, len(text), _BLOCK):
        codes = np.frombuffer(text[at : at + _BLOCK + 2].encode("utf-32-le", "surrogatepass"), "<u4")
        h = codes * _MIX
        grams = [h[:_BLOCK]]
        for n in (1, 2):
            if len(codes) > n:
                h = (h[:-1] ^ (codes[n:] + np.uint32(n))) * _MIX
                grams.append(h[:_BLOCK])
        counts += np.bincount(np.concatenate(grams) >> shift, minlength=1 << bits)
    return counts


class _WordHashes(dict):
    """Hashes of the words met so far, emptied when full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        h = self[word] = xxhash.xxh64_intdigest(word)
        return h


_HASHES = _WordHashes()


def words(text: str) -> list[str]:
    """The runs of letters, digits and underscores of a text."""
    return _WORD.findall(text)


def word_grams(text: str, bits: int) -> np.ndarray:
    """Hashed features of a text, repeats included: words, word pairs, and pairs that skip a word."""
    found = words(text.lower())
    h = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    pairs = (h[:-1] * _BIGRAM) ^ h[1:]
    skips = (h[:-2] * _SKIP) ^ h[2:]
    return ((np.concatenate([h, pairs * _BIGRAM, skips * _SKIP])) >> np.uint64(64 - bits)).astype(np.int64)
