"""Near-duplicate documents by SimHash fingerprints of word shingles.

A fingerprint is eight bytes. Two fingerprints that differ in at most ``reach`` bits differ in at most
that many bytes, so they share at least ``8 - reach`` bytes at the same positions. An inverted index
finds such pairs: its keys are sets of three (position, byte) entries, chosen so that any four shared
positions contain one of the sets. Within a posting list the shared positional bytes of a pair are
tallied, pairs below the guaranteed minimum are dropped, and the rest is verified by the bit distance.

Only distinct fingerprints are indexed, and a posting list yields links that connect its members
rather than all of its pairs, so large groups of copies stay cheap and no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.llm.shared import attach, stored

SHINGLE_WORDS = 4
REACH = 4
SEED = 42
SMALL = 8
LARGE = 4096


def _index_sets() -> list[tuple[int, int, int]]:
    """Twenty sets of three byte positions; any four of the eight positions contain at least one set.

    The positions form three parts in a ring. A set lies within one part, or has two members in a part
    and one in the next.
    """
    parts = [(0, 1, 2), (3, 4, 5), (6, 7)]
    inside = [s for p in parts for s in combinations(p, 3)]
    across = [(*two, one) for i, p in enumerate(parts) for two in combinations(p, 2) for one in parts[(i + 1) % 3]]
    return [tuple(sorted(s)) for s in inside + across]


INDEX_SETS = _index_sets()


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    A-Z is lower-cased, words are runs of anything but ASCII white space. Fewer words than a shingle
    has make one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]]
    count = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:count].tolist(), (ends[-count:] - 1).tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in spans]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 8192):
        ones += np.unpackbits(hashes[at:at + 8192], axis=1).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long."""
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return run(F.col(text))


def _close(differences: np.ndarray, reach: int) -> np.ndarray:
    """Which XORed pairs share enough positional bytes and pass the bit distance."""
    shared = (differences.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    close = shared >= 8 - reach
    close[close] = np.bitwise_count(differences[close]) <= reach
    return close


def _connect(members: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members which links within ``reach`` connect: one link for each member reached."""
    left = members
    while left.size > 1:
        queue, left = [left[0]], left[1:]
        while queue and left.size:
            at = queue.pop()
            near = _close(left ^ at, reach)
            if near.any():
                found, left = left[near], left[~near]
                queue.extend(found)
                yield np.full(found.size, at), found


def _posting_links(members: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of one posting list; a long one is first divided by each further byte.

    Its members share three bytes, and linked ones share at least one more, so none is missed. If all members
    share more than three, linked ones need not agree in any other byte, and the list stays whole.
    """
    columns = members.view(np.uint8).reshape(-1, 8)
    varying = np.flatnonzero((columns != columns[0]).any(axis=0))
    if members.size <= LARGE or varying.size < 5:
        yield from _connect(members, reach)
        return
    for position in varying:
        order = np.argsort(columns[:, position], kind="stable")
        for part in np.split(members[order], np.flatnonzero(np.diff(columns[order, position])) + 1):
            yield from _connect(part, reach)


def _links(keys: np.ndarray, prints: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, keys.size])
    size_of = np.repeat(sizes, sizes)
    small = np.flatnonzero((size_of > 1) & (size_of <= SMALL))
    k, f = keys[small], prints[small]
    for step in range(1, min(SMALL, k.size)):
        same = np.flatnonzero(k[step:] == k[:-step])
        same = same[_close(f[same] ^ f[same + step], reach)]
        yield f[same], f[same + step]
    for i in np.flatnonzero(sizes > SMALL):
        yield from _posting_links(prints[starts[i]:starts[i] + sizes[i]], reach)


def _link_postings(reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(keys, prints):
            for a, b in _links(keys, prints, reach):
                if a.size:
                    yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not keys.size:
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (held and held[0][0][0] != keys[0]):
                head = [*held, (keys[:last], prints[:last])]
                yield from out(*(np.concatenate(x) for x in zip(*head)))
                held = []
            held.append((keys[last:], prints[last:]))
        if held:
            yield from out(*(np.concatenate(x) for x in zip(*held)))

    return run


def fingerprint_links(prints: DataFrame, reach: int = REACH) -> DataFrame:
    """Links (a, b) between distinct fingerprints of column ``fingerprint``.

    Two fingerprints are connected by the result exactly when pairs within ``reach`` bits connect them.
    """
    if not 0 <= reach <= 4:
        raise ValueError("the index guarantees distances of 0 to 4 bits")
    byte = lambda p: F.shiftrightunsigned("fingerprint", 56 - 8 * p).bitwiseAND(F.lit(255))
    keys = [
        F.lit(n << 24).cast("long") + byte(a) * 65536 + byte(b) * 256 + byte(c) for n, (a, b, c) in enumerate(INDEX_SETS)
    ]
    postings = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    return postings.repartition("key").sortWithinPartitions("key").mapInArrow(_link_postings(reach), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, reach: int = REACH) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, the row's own included. NULL texts count
    as empty and have fingerprint zero like all texts without words. Rows without a doc_id take part in
    links but name no component, so it is NULL where none of the members has an id.
    """
    rows = stored(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")))
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(nodes, reach)).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return attach(rows, rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint", F.col("doc_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, reach: int = REACH) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Rows are told apart by doc_id; those without one always stay.
    """
    surplus = near_duplicates(docs, shingle_words, reach).where("doc_id <> component_id").select("doc_id").distinct()
    rows = docs.select(F.col("doc_id").alias("_id"), F.struct("*").alias("_row"))
    return rows.join(stored(surplus), F.col("_id") == F.col("doc_id"), "left_anti").select("_row.*")


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
