"""Consecutive row numbers without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.sources.sinks import materialize


def number_rows(df: DataFrame, *order: str | Column, name: str = "n") -> DataFrame:
    """``df`` with the long column ``name``: 0, 1, 2, ... in the order of ``order``, NULLs first.

    Each range of the order is sorted and counted in a task of its own; what the ranges before it hold is
    then added. Rows that tie in ``order`` may be numbered either way, so name enough columns to part them.
    """
    within = F.monotonically_increasing_id()
    ranged = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.shiftright(within, 33).alias("_part"), within.bitwiseAND((1 << 33) - 1).alias("_at")))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = ranged.join(F.broadcast(parts), "_part")  # one row a partition
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_before") + F.col("_at")).alias(name))
