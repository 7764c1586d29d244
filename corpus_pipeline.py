"""Prepare a corpus for training: five stages, from raw documents to packed sequences.

Each stage takes (spark, docs, root) and works on all rows that its predecessor returned;
`root` is the folder of stored tables.  `run` writes every stage's rows to shared storage and
starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vigil.llm import mixing, packing, quality_cotraining, secret_scan, simhash
from vigil.llm.queries import word_pieces_path
from vigil.llm.staging import staged
from vigil.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the co-trained quality classifiers reject."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_cotraining.train(docs, labels)
    return quality_cotraining.scored(docs, model).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest doc_id; null ids come last."""
    # Ids can repeat or be null, so rows are told apart by numbers, which stay the same once written.
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicates(rows.select(key.alias("doc_id"), "text"))
    dropped = staged(groups.where("doc_id._row <> component_id._row").select("doc_id._row"), "near-duplicates")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by their kind; no document goes."""
    return secret_scan.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    # Rows that share a doc_id get one number of copies, so the join never multiplies them.
    taken = mixing.mixed(docs, F.array("source")).groupBy(F.col("doc_id").alias("_id")).agg(F.max(copies).alias("_copies"))
    mixed = docs.join(taken.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences: one row per piece with its place."""
    return packing.packed_documents(docs, word_pieces_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
