"""Exact deduplication of documents by two-pass Bloom filtering.

Texts count as equal when they are identical after lower-casing A-Z. The first pass over the text
digests notes which bits of a Bloom filter are hit by at least two rows. In the second pass a digest
whose bits were all hit twice is possibly repeated; only such rows are shuffled and grouped by their
full digest, all others pass straight through. The filter has 16 bits per row up to a fixed maximum
of ``MAX_BITS``, so its broadcast is bounded; a fuller filter sends more single rows through the
grouping but never changes the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from seatwise.llm.shared import attach, stored

MAX_BITS = 1 << 28
SEGMENT_BITS = 1 << 19
HASHES = 3


@F.arrow_udf(BinaryType())
def text_digest(text: pa.Array) -> pa.Array:
    """SHA-256 of each text with A-Z lower-cased; NULL counts as empty."""
    lowered = pc.ascii_lower(pc.fill_null(text, ""))
    return pa.array([hashlib.sha256(t.as_buffer() or b"").digest() for t in lowered], pa.binary())


def _positions(digests: pa.Array, bits: int) -> np.ndarray:
    """Filter bits of each digest, one row of ``HASHES`` per digest."""
    raw = np.frombuffer(b"".join(digests.to_pylist()), dtype="<u8").reshape(-1, 4)
    return (raw[:, :HASHES] % np.uint64(bits)).astype(np.int64)


def _hit_bits(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            hit, times = np.unique(_positions(batch.column(0), bits), return_counts=True)
            segment = hit // SEGMENT_BITS
            starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            offsets = (hit % SEGMENT_BITS).astype("<u4") * 2 + (times > 1)
            yield pa.record_batch(
                [pa.array(segment[starts], pa.int32()),
                 pa.array([part.tobytes() for part in np.split(offsets.astype("<u4"), starts[1:])], pa.binary())],
                ["segment", "hits"],
            )
    return run


def _hit_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, hits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts = seen.setdefault(segment, np.zeros(SEGMENT_BITS, np.uint8))
            packed = np.frombuffer(hits, "<u4")
            at = packed >> 1
            counts[at] = np.minimum(counts[at] + 1 + (packed & 1), 2)
    yield pa.record_batch(
        [pa.array(list(seen), pa.int32()), pa.array([np.packbits(c == 2).tobytes() for c in seen.values()], pa.binary())],
        ["segment", "twice"],
    )


def possibly_repeated(digests: DataFrame, column: str = "digest") -> Column:
    """Boolean column: false only where no other row of ``digests`` has the same ``column``.

    It may be applied to any table with that column whose rows are among those of ``digests``.
    """
    spark = digests.sparkSession
    bits = SEGMENT_BITS
    while bits < min(16 * digests.count(), MAX_BITS):
        bits *= 2
    merged = (
        digests.select(column).mapInArrow(_hit_bits(bits), "segment int, hits binary")
        .repartition("segment").mapInArrow(_hit_twice, "segment int, twice binary")
    )
    filter_bits = np.zeros(bits // 8, np.uint8)
    size = SEGMENT_BITS // 8
    for row in merged.collect():
        filter_bits[row.segment * size:(row.segment + 1) * size] = np.frombuffer(row.twice, np.uint8)
    shared = spark.sparkContext.broadcast(filter_bits)

    @F.arrow_udf("boolean")
    def maybe(digest: pa.Array) -> pa.Array:
        at = _positions(digest, bits)
        return pa.array(((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1))

    return maybe(F.col(column))


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, keep_id, group_size) for every row of ``docs``.

    ``keep_id`` is the largest doc_id among equal texts (NULL if none of them has one). Repeated rows
    count separately in ``group_size``. An empty table gives an empty result.
    """
    rows = stored(docs.select("doc_id", text_digest("text").alias("digest")))
    flagged = stored(rows.withColumn("maybe", possibly_repeated(rows)))
    single = flagged.where(~F.col("maybe")).select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    again = flagged.where("maybe").drop("maybe")
    return single.unionByName(attach(again, _groups(again), "digest", F.col("doc_id")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest doc_id, all columns kept.

    Rows whose text occurs once are not shuffled. Rows that repeat both text and doc_id leave one row.
    """
    columns = [F.col(f"_row.`{c}`") for c in docs.columns]
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), text_digest("text").alias("digest"))
    digests = stored(rows.select("_id", "digest"))
    maybe = possibly_repeated(digests)
    flagged = rows.withColumn("_maybe", maybe)
    again = digests.where(maybe)
    keep = again.groupBy("digest").agg(F.max("_id").alias("_keep"))
    first = Window.partitionBy("digest", "_id").orderBy("_id")
    kept = (
        flagged.where("_maybe").join(keep, (flagged.digest == keep.digest) & flagged._id.eqNullSafe(keep._keep), "left_semi")
        .withColumn("_nth", F.row_number().over(first)).where("_nth = 1")
    )
    return flagged.where(~F.col("_maybe")).select(*columns).unionByName(kept.select(*columns))


def exact_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of the equal texts in ``documents`` stays, for every document."""
    found = exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
