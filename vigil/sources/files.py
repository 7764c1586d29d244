"""Plain file sources: JSON lines with an inferred schema and one-value-per-line text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_json_lines(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON lines, inferring a nullable schema (integers become bigint)."""
    return spark.read.option("samplingRatio", str(sampling_ratio)).json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as one row per line (column `value`), keeping repeats.

    Lines split on '\\n', '\\r\\n' and '\\r'; the break characters are not kept.
    """
    return spark.read.text(path)
