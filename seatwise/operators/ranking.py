"""Skew-aware ranking primitives.

``first_wins`` marks, per key, the row with the lowest order value.  It avoids a
window partitioned by the key (which sends every row of a hot key to one task):
the winners come from a grouped ``min`` that Spark pre-aggregates on the map
side, and are joined back on the key *and* the order value, so the rows of a
hot key are spread over partitions by their order value.

``latest_per_key`` keeps the row with the greatest ordering struct per key with
``max_by``, again a partially aggregated reduction rather than a sort.

``top_k_per_key`` is a ``row_number`` window followed by a rank filter, which
Catalyst turns into a ``WindowGroupLimit`` that trims each partition to k rows
per key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_wins(df: DataFrame, keys: Sequence[str], order: str, flag: str = "wins") -> DataFrame:
    """Add boolean ``flag``: true on the row with the lowest ``order`` of each key.

    ``order`` must be unique within a key (a sequence number); rows with a NULL
    key never win.
    """
    keys = list(keys)
    present = F.col(order).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    winners = (
        df.where(present)
        .groupBy(*keys)
        .agg(F.min(order).alias(order))
        .withColumn(flag, F.lit(True))
    )
    return df.join(winners, on=keys + [order], how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key holding ``values`` of the row with the greatest ``order`` tuple."""
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(picked.alias("_latest")).select(*keys, "_latest.*")


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Global top-k with a 1..k rank column.

    The limit runs first (``TakeOrderedAndProject`` keeps k rows per partition),
    so the unpartitioned rank window only ever sees k rows.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank, F.row_number().over(w))


def one_row(*frames: DataFrame) -> DataFrame:
    """Merge single-row aggregates that share no columns into one row, without a join.

    The rows are stacked (each frame fills only its own columns) and reduced by
    one global aggregate that takes every column's only non-NULL value.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    columns = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def row_number_in_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                          buckets: Sequence[tuple[Column, bool]], out: str = "rank") -> DataFrame:
    """``row_number`` per key in ``order`` without sorting a whole key in one task.

    ``buckets`` are (expression, descending) pairs forming a coarse prefix of
    the ordering: sorting by them in the given directions never contradicts
    ``order``.  Rows are numbered inside each (key, bucket) and shifted by the
    number of rows in the key's earlier buckets, taken from a window over the
    per-bucket counts -- one row per bucket, not per row.
    """
    keys = list(keys)
    names = [f"_bucket{i}" for i in range(len(buckets))]
    b = df.select("*", *[e.alias(n) for (e, _), n in zip(buckets, names)])
    inside = Window.partitionBy(*keys, *names).orderBy(*order)
    b = b.withColumn("_in_bucket", F.row_number().over(inside))
    counts = b.groupBy(*keys, *names).agg(F.count("*").alias("_n"))
    bucket_order = [F.col(n).desc() if desc else F.col(n).asc() for (_, desc), n in zip(buckets, names)]
    before = Window.partitionBy(*keys).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return b.join(counts, keys + names).withColumn(out, (F.col("_offset") + F.col("_in_bucket")).cast("int")).drop(
        "_in_bucket", "_offset", *names
    )


def previous_per_key(df: DataFrame, key: str | Sequence[str], order: str, values: Sequence[str], block: int,
                     prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><value>`` columns holding the values of the preceding row of the same key by ``order``.

    Two levels, so a key with a very long history is never sorted in one
    task: a ``lag`` inside each (key, block of ``block`` order values), and for
    the first row of a block the last row of the key's previous non-empty
    block, found by a ``lag`` over one summary row per block.  ``<prefix>found``
    tells whether any preceding row exists.
    """
    keys = [key] if isinstance(key, str) else list(key)
    b = df.withColumn("_blk", F.floor(F.col(order) / block))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order)
    for v in values:
        b = b.withColumn(f"_in_{v}", F.lag(v).over(inside))
    b = b.withColumn("_in_found", F.lag(order).over(inside).isNotNull())
    last = b.groupBy(*keys, "_blk").agg(F.max_by(F.struct(*values), order).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_blk")
    last = last.withColumn("_prev_last", F.lag("_last").over(across)).select(*keys, "_blk", "_prev_last")
    j = b.join(last, [*keys, "_blk"])
    for v in values:
        j = j.withColumn(f"{prefix}{v}", F.when(F.col("_in_found"), F.col(f"_in_{v}")).otherwise(F.col(f"_prev_last.{v}")))
    j = j.withColumn(f"{prefix}found", F.col("_in_found") | F.col("_prev_last").isNotNull())
    return j.drop("_blk", "_in_found", "_prev_last", *[f"_in_{v}" for v in values])
