"""What jobs return, and steps computed once for several consumers.

A bulk job returns a ``JobOutput``: the outcome rows it reports plus every
table it changed (full new versions) and the new rows of every table it
appends to. ``seatwise.sources.history`` writes them as the next snapshot.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class JobOutput:
    """``shared`` names frames that several of the tables are built from, for a writer to compute once."""

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)
    shared: list[DataFrame] = field(default_factory=list)


def checkpoint_dir(spark, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    ``fallback`` is used only when the session names none (local runs and
    tests); it is then also set on the context so ``DataFrame.checkpoint`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    With a shared checkpoint folder configured (``spark.checkpoint.dir``) the
    rows are written there as Parquet and read back, so a lost executor does not
    force the expensive step to run again, consumers read only the columns they
    need and the rows take a fraction of their size in memory; otherwise the rows are persisted
    (memory, spilling to disk), and recomputed from lineage if an executor is lost.
    """
    spark = df.sparkSession
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        path = f"{configured.rstrip('/')}/steps/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.persist()
