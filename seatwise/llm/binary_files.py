"""Binary files in any store that Spark can write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_records(records: DataFrame, path: str, separator: str) -> None:
    """Write the binary column ``record``: one file for each partition, ``separator`` after each record.

    Spark's own writer places the files, so those of lost or repeated tasks never show.
    """
    records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", separator).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(part, content) for each file: its number in writing order and its bytes."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("part"), "content")
