"""Quality rules on documents and on the hosts they come from, in DataFrame functions only.

Each document is measured against simple rules.  Rule failures are then counted per host, and
each host's failure rate is shrunk towards the rate of all hosts by a beta prior fitted to
the hosts themselves, so a small host isn't judged by a few pages.  Documents of a host that
fails too often are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from vigil.llm.staging import staged

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
HOST_LIMIT = 0.7
SYMBOLS = "#*$%&|<>"
_WHITE = "\t\n\x0b\x0c\r"
RULES = ("short", "repetitive", "symbols", "duplicate_lines")


def measures(docs: DataFrame, host: str | Column) -> DataFrame:
    """(doc_id, host, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words) of every row.

    Words are runs without ASCII white space.  n_lines counts lines with a word,
    n_dup_lines those that equal an earlier one, n_repeat_words the words in three-word windows that occur twice or more, told
    apart by 64-bit hashes.  A null text is an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda line: F.length(F.translate(line, _WHITE + " ", "")) > 0
    base = docs.select(
        "doc_id",
        (F.col(host) if isinstance(host, str) else host).alias("host"),
        F.filter(F.split(F.translate(text, _WHITE, " " * len(_WHITE)), " "), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.translate(text, _WHITE + " ", "")).cast("long").alias("word_chars"),
    )
    hashed = base.select(
        "doc_id", "host", "n_symbols", "word_chars",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    window = lambda words: F.transform(words, lambda w, i: F.when(i + 2 < F.size(words), F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
    windows = hashed.withColumn("windows", F.when(F.col("n_words") >= 3, F.slice(window(F.col("words")), 1, F.greatest(F.lit(1), F.size("words") - 2)))).drop("words")
    # Texts without a repeated window, most of them, need no sort.
    placed = F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    same = lambda s, i: F.coalesce(F.get(F.col("placed"), i)["h"] == s["h"], F.lit(False))
    repeated = F.filter("placed", lambda s, i: same(s, i - 1) | same(s, i + 1))
    covered = F.array_distinct(F.flatten(F.transform("repeated", lambda s: F.array(s["i"], s["i"] + 1, s["i"] + 2))))
    return (
        windows.withColumn("placed", placed)
        .withColumn("repeated", repeated)
        .select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"))
        .withColumn("n_repeat_words", F.greatest("n_repeat_words", F.lit(0).cast("long")))
    )


def failed_rules() -> dict[str, Column]:
    """Each rule as a condition on the measures that is true when a document fails it."""
    return {
        "short": F.col("n_words") < LEAST_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("word_chars"),
        "duplicate_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
    }


def host_rates(measured: DataFrame) -> DataFrame:
    """(host, rule, failures, documents, rate): failure rates per host, shrunk by a beta prior.

    The prior has the mean and the spread of the hosts' own rates, by the method of moments.
    When hosts don't differ beyond chance, every host gets nearly the common rate.
    """
    counted = measured.groupBy("host").agg(F.count("*").alias("documents"), *[F.count_if(c).alias(rule) for rule, c in failed_rules().items()])
    by_rule = counted.unpivot(["host", "documents"], list(RULES), "rule", "failures")
    rate = F.col("failures") / F.col("documents")
    prior = (
        by_rule.groupBy("rule")
        .agg((F.sum("failures") / F.sum("documents")).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("documents")).alias("chance"))
        .withColumn("room", F.col("mean") * (1 - F.col("mean")))
        .withColumn("between", F.greatest(F.col("spread") - F.col("room") * F.col("chance"), F.col("room") * 0.001, F.lit(1e-9)))
        .select("rule", "mean", F.greatest(F.col("room") / F.col("between") - 1, F.lit(1.0)).alias("weight"))
    )
    shrunk = (F.col("failures") + F.col("weight") * F.col("mean")) / (F.col("documents") + F.col("weight"))
    return by_rule.join(F.broadcast(prior), "rule").select("host", "rule", "failures", "documents", shrunk.alias("rate"))  # one row per rule


def judged(docs: DataFrame, host: str | Column) -> DataFrame:
    """The measures of every row with `base_failed`, `host_failed` and `kept`.

    base_failed is the document's own verdict, from the rules on length and repetition; host_failed
    is true if the host's shrunk rate of any rule is above HOST_LIMIT.  A null host is a host.
    """
    measured = staged(measures(docs, host), "quality-measures")
    failing = staged(host_rates(measured).groupBy("host").agg((F.max("rate") > HOST_LIMIT).alias("host_failed")).where("host_failed"), "failing-hosts")
    rules = failed_rules()
    own = measured.withColumn("base_failed", rules["short"] | rules["repetitive"])
    failing = failing.withColumnRenamed("host", "failing_host")
    return (
        own.join(failing, F.col("host").eqNullSafe(F.col("failing_host")), "left")
        .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
        .drop("failing_host")
    )
