"""The corpus operators over a folder of stored tables, each `(spark, root) -> DataFrame`."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vigil.llm import centroids, host_quality, language, mixing, packing, phrases, piece_codec, quality_cotraining, secret_scan, simhash, site_tree, topk, toxicity
from vigil.sources.tables import read_table

TOXIC_FROM = 0.7
CLUSTERS, CLUSTER_DIMS, CLUSTER_SCALE, CLUSTER_SEED = 40, 64, 256.0, 2
PHRASES_SHOWN = 2000


def _remainder(n: int) -> Column:
    """CRC-32 of doc_id as text, modulo `n`: splits rows into those learned from and those held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))


def word_pieces_path() -> str:
    """The tokenizer file used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a 2048-token training sequence."""
    placed = packing.packed_documents(read_table(spark, root, "documents"), word_pieces_path())
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, root, "documents").withColumn("held_out", _remainder(5) == 0)
    model = language.train(docs.where("NOT held_out"))
    return language.predicted(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors by integer inner product of every hundredth vector."""
    vectors = topk.whole_vectors(read_table(spark, root, "embeddings"))
    return topk.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the basic kinds, and all spans."""
    base = F.array(*[F.lit(rule.kind) for rule in secret_scan.BASE_RULES])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.secret_spans(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[counted(rule.kind) for rule in secret_scan.BASE_RULES],
        F.sha2(joined(F.filter("secrets", lambda s: F.array_contains(base, s["kind"]))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a third of them is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(_remainder(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def rule_checked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, with its own verdict and that of its source."""
    judged = host_quality.judged(read_table(spark, root, "documents"), "source")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = site_tree.main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of sources takes, and the target of its source."""
    mix = mixing.mixed(read_table(spark, root, "documents"), F.array("source")).withColumn("source", F.col("sources")[0])
    sizes = mix.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = [(r["source"], r["source_size"]) for r in sizes.collect()]  # one row per source
    targets = mixing.quotas(dict(rows))
    named = spark.createDataFrame([(s, n, targets[s]) for s, n in rows], "of string, source_size long, target double")
    return mix.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("of")), "left").select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document by two classifiers that taught each other, and whether it is kept."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_cotraining.scored(docs, quality_cotraining.train(docs, labels)).select("doc_id", "quality", "kept")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 40 centroids of every whole vector of 64 components, with the clusters' inertia."""
    vectors = topk.whole_vectors(read_table(spark, root, "embeddings"), CLUSTER_SCALE).where(F.col("dims") == CLUSTER_DIMS)
    start = centroids.first_centroids(vectors, CLUSTERS, CLUSTER_SEED)
    shape = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(start):
        return spark.createDataFrame([], f"vec_id long, distance long, {shape}").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    found, final = centroids.clustered(vectors, start)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final.tolist()]
    figures = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()], shape)
    return found.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = piece_codec.decoded(piece_codec.encoded(read_table(spark, root, "documents").select("doc_id", "text"), model), model)
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    found = phrases.highest(phrases.collocations(read_table(spark, root, "documents")), PHRASES_SHOWN)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
