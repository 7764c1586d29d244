"""Intermediate tables on shared storage, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vigil.sinks.store import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared work folder and read it back.

    Later steps start from the written files, so a lost executor costs a retried task
    and not a recomputation, and Spark knows the table's true size when it plans joins.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(keys: DataFrame, key: str, rows: int) -> DataFrame:
    """At most `rows` rows of a narrow table, chosen by the hash of `key`, the same on every run."""
    return keys.orderBy(F.xxhash64(key), key).limit(rows)


class Successive:
    """Tables of one computation that replace each other on shared storage.

    Once the next table is written, the one before, which nothing reads any more, is removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.written = spark, new_run_dir(spark, name), 0

    def replaced_by(self, df: DataFrame) -> DataFrame:
        """Write `df`, which may read the table before it, and read it back."""
        df.write.parquet(f"{self.folder}/{self.written + 1}")
        if self.written:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.written}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        self.written += 1
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.written}")
