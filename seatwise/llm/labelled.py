"""Labelled example documents for training a classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most documents of each class that a model is trained on; they pass through the driver.
PER_CLASS = 1200


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)).cast("int")


def examples(docs: DataFrame, labels: DataFrame, label: str, per_class: int = PER_CLASS) -> tuple[list[str], np.ndarray]:
    """Whole texts and labels of up to ``per_class`` documents of each class, picked by the hash of doc_id.

    Rows of ``labels`` without an id or a label are left out, repeated ones count once.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("y"))
    picked = [usable.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return [r.text or "" for r in rows], np.array([r.y for r in rows], float)
