"""Mixing documents from sources to target weights.

Documents are first counted by membership pattern, the set of sources that they belong to.  A
min-cost flow then routes the patterns' tokens to the sources' quotas.  Repeating a document
costs more with each pass, so every pattern is used once before any is used twice.  The
resulting amounts are met by documents in the order of a seeded hash.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from vigil.llm.staging import staged

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2
SEED = 11
BUCKET_BITS = 12


def words(text: str | Column) -> Column:
    """The number of runs without ASCII white space in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quotas(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_passes: int = MOST_PASSES) -> dict[str | None, float]:
    """The target of each source: `share` of all sizes, dealt by weight.

    Sources take the weights in turn, in code point order with null last.  A target stops at
    `most_passes` times its source's size; the excess is dealt again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass")))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    left, open_sources, target = share * sum(sizes.values()), list(order), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        capped = [s for s in open_sources if left * weight[s] / total > most_passes * sizes[s]]
        if not capped:
            return target | {s: left * weight[s] / total for s in open_sources}
        target |= {s: float(most_passes * sizes[s]) for s in capped}
        left -= sum(target[s] for s in capped)
        open_sources = [s for s in open_sources if s not in target]
    return target


def route(patterns: Sequence[tuple[Sequence[str | None], int]], targets: dict[str | None, float], most_passes: int = MOST_PASSES) -> dict[tuple[int, str | None], int]:
    """Tokens that each pattern (sources, size) gives to each source: a min-cost flow.

    The n-th use of a token costs n, whichever source it goes to.  A cheapest path to a source in
    need therefore starts at a token used least often, so filling the quotas pass by pass, each
    time along any path that still leads somewhere, gives the least cost.
    """
    need = {s: round(t) for s, t in targets.items()}
    flow: dict[tuple[int, str | None], int] = defaultdict(int)
    givers: dict[str | None, set[int]] = defaultdict(set)

    def path_from(origin: int) -> list[tuple[int, str | None]]:
        """Steps (pattern, source) to a source in need; later steps move tokens already given on."""
        queue, came = deque([origin]), {origin: []}
        while queue:
            p = queue.popleft()
            for s in patterns[p][0]:
                steps = [*came[p], (p, s)]
                if need[s] > 0:
                    return steps
                for other in givers[s] - came.keys():
                    came[other] = steps
                    queue.append(other)
        return []

    for _ in range(most_passes):
        for origin, (_, unused) in enumerate(patterns):
            while unused and (steps := path_from(origin)):
                moved = [(p, s) for (p, _), (_, s) in zip(steps[1:], steps, strict=False)]
                amount = min(unused, need[steps[-1][1]], *(flow[m] for m in moved))
                for p, s in steps:
                    flow[p, s] += amount
                    givers[s].add(p)
                for p, s in moved:
                    flow[p, s] -= amount
                    if not flow[p, s]:
                        givers[s].discard(p)
                need[steps[-1][1]] -= amount
                unused -= amount
    return {k: v for k, v in flow.items() if v}


def mixed(docs: DataFrame, sources: Column, weights: Sequence[float] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """(doc_id, sources, size, taken) for every row of `docs` (doc_id, text).

    `sources` is the array of sources that a document belongs to; null is a source like any
    other.  size is the text's number of words, taken the words that the mix uses of it, repeats
    counted.  Within a pattern, documents are used in the order of a hash of seed and doc_id; the
    one at the edge is used in part, so the amounts come out exactly.  Repeated rows each count.
    Sizes per pattern go to the Spark driver: one row per distinct set of sources.
    """
    rank = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    sized = staged(docs.select("doc_id", sources.alias("sources"), words("text").alias("size"), rank.alias("rank")), "document-sizes")
    sized = sized.withColumn("bucket", F.shiftright("rank", 63 - BUCKET_BITS))

    by_pattern = [(tuple(r["sources"]), r["size"]) for r in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()]
    by_pattern.sort(key=repr)
    source_sizes: dict[str | None, int] = defaultdict(int)
    for members, size in by_pattern:
        for s in members:
            source_sizes[s] += size
    given: dict[int, int] = defaultdict(int)
    for (p, _), amount in route(by_pattern, quotas(source_sizes, weights, share)).items():
        given[p] += amount
    amounts = docs.sparkSession.createDataFrame(
        [(list(members), *divmod(given[p], max(1, size))) for p, (members, size) in enumerate(by_pattern)],
        "sources array<string>, passes long, rest long",
    )

    # The bucket of hashes in which a pattern's last pass ends, and the words before it.
    so_far = Window.partitionBy("sources").orderBy("bucket")
    ends = (
        sized.groupBy("sources", "bucket").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .join(F.broadcast(amounts), "sources")  # one row per pattern, just made from the driver's list
        .where("before < rest AND before + words >= rest")
        .select("sources", F.col("bucket").alias("end"), "before")
    )
    planned = sized.join(F.broadcast(staged(amounts.join(ends, "sources", "left"), "mix-amounts")), "sources")
    clear = planned.where("NOT bucket <=> end").withColumn("part", F.when(F.col("bucket") < F.col("end"), F.col("size")).otherwise(0))
    in_order = Window.partitionBy("sources").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    edge = planned.where("bucket = end").withColumn("part", F.greatest(F.lit(0), F.least("size", left)))
    return clear.unionByName(edge).select("doc_id", "sources", "size", (F.col("passes") * F.col("size") + F.col("part")).alias("taken"))
