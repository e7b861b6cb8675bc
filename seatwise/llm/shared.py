"""Helpers of the corpus operators: tables kept in the cluster's shared folder, joins that split hot keys."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new path under ``spark.checkpoint.dir``, which driver and executors both see.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps reuse the rows instead of computing them again, a lost executor costs nothing that
    was written, and Spark knows the table's size when it chooses joins.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """``docs``, after telling its session to send Python at most ``rows`` rows at a time.

    Texts can be long. At Spark's default of 10,000 rows, each batch would take much of an executor's memory,
    once in the JVM and again in Python.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    return docs


def attach(rows: DataFrame, groups: DataFrame, key: str, spread: Column, slots: int = 64) -> DataFrame:
    """Inner-join ``groups`` (one row per ``key``) onto ``rows`` without gathering a hot key in one task.

    Rows of a key are dealt over ``slots`` by the hash of ``spread``. The group's columns are first
    joined to the distinct (key, slot) pairs, at most ``slots`` per key, and then to the rows by both.
    """
    dealt = rows.withColumn("_slot", F.pmod(F.xxhash64(spread), F.lit(slots)).cast("int"))
    pairs = dealt.select(key, "_slot").distinct().join(groups, key)
    return dealt.join(pairs, [key, "_slot"]).drop("_slot")
