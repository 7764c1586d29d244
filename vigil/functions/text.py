"""Text analysis for log search: words, wildcard patterns, fuzzy matching, n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters and digits in the lower-cased text.
WORD_PATTERN = "[a-z0-9]+"


def words(c: Column) -> Column:
    """Array of words of a text column; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_PATTERN), 0)


def has_word(c: Column, term: str) -> Column:
    """True when the lower-cased term is one of the words of `c`; NULL text never matches."""
    return F.coalesce(F.array_contains(words(c), term.lower()), F.lit(False))


def wildcard_to_like(pattern: str, escape: str = "!") -> str:
    """Translate a search wildcard ('*' any run, '?' one character) to a LIKE pattern.

    Every other character, LIKE's own '%' and '_' included, stands for itself.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in ("%", "_", escape):
            out.append(escape + ch)
        else:
            out.append(ch)
    return "".join(out)


def matches_wildcard(c: Column, pattern: str) -> Column:
    """Case-sensitive wildcard match against the whole stored value; NULL never matches."""
    escape = "!"
    like = F.like(c, F.lit(wildcard_to_like(pattern, escape)), F.lit(escape))
    return F.coalesce(like, F.lit(False))


def has_fuzzy_word(c: Column, term: str, max_edits: int = 2) -> Column:
    """True when some word of `c` lies within `max_edits` Levenshtein edits of `term`.

    Spark's bounded levenshtein returns -1 beyond the threshold, so test for >= 0.
    """
    t = F.lit(term.lower())
    return F.coalesce(
        F.exists(words(c), lambda w: F.levenshtein(w, t, max_edits) >= 0), F.lit(False)
    )


def deletions(word: Column) -> Column:
    """`word` and every form of it that lacks one or two of its characters.

    Two words within two edits of each other have such a form in common.
    """

    def shorter(w: Column) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1)))
        return F.transform(at, lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))

    once = shorter(word)
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, shorter))))


def ngrams(value: Column, n: int = 3) -> Column:
    """The distinct runs of `n` characters of a text; none for a shorter one."""
    at = F.sequence(F.lit(1), F.greatest(F.length(value) - (n - 1), F.lit(1)))
    return F.filter(F.array_distinct(F.transform(at, lambda i: F.substring(value, i, F.lit(n)))), lambda g: F.length(g) == n)
