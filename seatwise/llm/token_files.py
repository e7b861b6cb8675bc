"""Token-id files: a tokenised corpus in doc_id order, compressed and decodable in parallel.

A file is a run of segments, each followed by a line feed. A segment holds whole documents:

    8 bytes   ``TOKSEG01``
    40 bytes  five little-endian unsigned 64-bit numbers: documents, ids, blocks, words, length of the header
    header    zlib-compressed arrays, each little-endian: doc_id (int64) and its validity (uint8), ids of each
              document (int64), number of symbols (int64), symbols and frequencies (uint32), states (uint64) and
              number of words (int64) of each block, CRC-32 of all ids as uint32 (int64)
    words     uint32

Segments have their own frequency table, shared by their blocks (see ``rans``).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm import rans
from seatwise.llm.binary_files import read_files, write_records
from seatwise.llm.shared import shared_folder, stored
from seatwise.llm.tokens import ID, tokenizer_definition, worker_encoder

MAGIC = b"TOKSEG01"
FIELDS = "<8s5Q"
SEGMENT_IDS = 1 << 21
#: Words that each process remembers while it encodes, about 200 MB.
MEMORY = 1_000_000


def pack_segment(doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """One segment from the ids of at least one document that ends with an end id."""
    joined = b"".join(documents)
    ids = np.frombuffer(joined, ID)
    coded = rans.encode(ids)
    header = zlib.compress(b"".join(np.ascontiguousarray(a).astype(kind).tobytes() for a, kind in (
        (np.array([d or 0 for d in doc_ids]), "<i8"), (np.array([d is not None for d in doc_ids]), "u1"),
        (np.array([len(d) // ID.itemsize for d in documents]), "<i8"), (np.array([coded.symbols.size]), "<i8"),
        (coded.symbols, "<u4"), (coded.frequencies, "<u4"), (coded.states, "<u8"), (coded.counts, "<i8"),
        (np.array([zlib.crc32(joined)]), "<i8"),
    )))
    return struct.pack(FIELDS, MAGIC, len(documents), ids.size, len(coded.counts), coded.words.size, len(header)) + header + (
        coded.words.astype("<u4").tobytes())


def read_segments(content: bytes) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """doc_ids and token ids of the documents of each segment; a damaged file raises ValueError."""
    at = 0
    while at < len(content):
        if len(content) < at + struct.calcsize(FIELDS):
            raise ValueError("truncated segment")
        magic, docs, size, blocks, words, length = struct.unpack_from(FIELDS, content, at)
        at += struct.calcsize(FIELDS)
        end = at + length + 4 * words
        if magic != MAGIC or content[end:end + 1] != b"\n":
            raise ValueError("not a segment, or a truncated one")
        header, used = zlib.decompress(content[at:at + length]), 0

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal used
            found = np.frombuffer(header, kind, count, used)
            used += found.nbytes
            return found

        doc_ids, valid, sizes = take("<i8", docs), take("u1", docs), take("<i8", docs)
        symbols = int(take("<i8", 1)[0])
        coded = rans.Coded(take("<u4", symbols), take("<u4", symbols), take("<u8", blocks * rans.LANES).reshape(blocks, -1),
                           take("<i8", blocks), np.frombuffer(content, "<u4", words, at + length))
        ids = rans.decode(coded, size)
        if zlib.crc32(ids.astype(ID).tobytes()) != take("<i8", 1)[0]:
            raise ValueError("checksum of a segment does not match")
        yield [int(d) if v else None for d, v in zip(doc_ids, valid)], np.split(ids, np.cumsum(sizes)[:-1])
        at = end + 1


def _segments(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(definition, MEMORY), np.array([end_id], ID).tobytes()
        doc_ids, documents, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                documents.append(encoder.ids(text.as_py()) + end)
                held += len(documents[-1]) // ID.itemsize
                if held >= SEGMENT_IDS:
                    yield pa.record_batch([pa.array([pack_segment(doc_ids, documents)], pa.binary())], ["record"])
                    doc_ids, documents, held = [], [], 0
        if documents:
            yield pa.record_batch([pa.array([pack_segment(doc_ids, documents)], pa.binary())], ["record"])

    return run


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Tokenise whole texts, append ``end_id`` to each, and write them in ascending doc_id order, NULL first.

    File names follow the order. NULL texts count as empty, repeated rows are all written.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_records(ordered.mapInArrow(_segments(definition, end_id), "record binary"), path, "\n")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            before = 0
            for doc_ids, documents in read_segments(content.as_py()):
                sizes = np.array([d.size for d in documents], np.int64)
                sums = [zlib.crc32(d.astype(ID).tobytes()) for d in documents]
                yield pa.record_batch(
                    [pa.array([part] * len(sizes), pa.int64()), pa.array(doc_ids, pa.int64()),
                     pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )
                before += int(sizes.sum())


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files, all blocks decoded and checked."""
    schema = "part long, doc_id long, start long, n_tokens long, ids_crc32 long"
    found = stored(read_files(spark, path).mapInArrow(_summaries, schema))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")
    )
    return found.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and index them from what was written."""
    path = shared_folder(spark)
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_definition("byte_bpe_50k.json"), 2)
    return token_index(spark, path)
