"""Packing tokenised documents into training sequences of several context lengths.

Documents are routed to the shortest context that holds them; of longer ones, full windows of the longest
context are cut off first. Each tier is packed on its own, longest documents first. What a window has
left is filled by the longest documents of the same or shorter tiers that fit, and at last by a piece
cut from one. So every window is full, and only the end of a partition can need padding. Sequences of
a tier are dealt to steps of equal token counts.

A partition is packed where it was read, in runs of a bounded number of ids; nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.tokens import ID, tokenizer_definition, worker_encoder

CONTEXTS = (4096, 2048, 1024, 512)
SHORTEST = 64
STEP_IDS = 1 << 16
RUN_IDS = 1 << 22
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "context int, step_id long")

#: A piece of a document: its number in the run, where it starts, its length.
Piece = tuple[int, int, int]


class Pool:
    """Pieces by length, with the longest one up to a limit found at once."""

    def __init__(self, pieces: list[Piece]):
        self.by_length: dict[int, list[Piece]] = {}
        self.lengths = 0
        self.total = 0
        for piece in pieces:
            self.add(piece)

    def add(self, piece: Piece) -> None:
        self.by_length.setdefault(piece[2], []).append(piece)
        self.lengths |= 1 << piece[2]
        self.total += piece[2]

    def longest(self, limit: int) -> int:
        """Length of the longest piece of at most ``limit`` ids, 0 if there is none."""
        return max(0, (self.lengths & ((2 << limit) - 1)).bit_length() - 1)

    def take(self, length: int) -> Piece:
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << length
        self.total -= length
        return piece

    def window(self, context: int) -> list[Piece]:
        """Pieces that fill a window of ``context`` ids exactly; the pool must hold as many."""
        window, room = [], context
        while room:
            fits = self.longest(room)
            if fits:
                window.append(self.take(fits))
            else:
                doc, start, length = self.take(self.lengths.bit_length() - 1)
                window.append((doc, start, room))
                self.add((doc, start + room, length - room))
            room -= window[-1][2]
        return window


def pack(sizes: list[int], last: bool, contexts: tuple[int, ...] = CONTEXTS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Pack documents of so many ids into windows: (context, pieces) each, and the pieces left over.

    Without ``last``, less than a window of the shortest context is left over for the next run. With it, the
    rest goes to ever shorter windows, and what is below ``SHORTEST`` to a padded one of the longest context.
    """
    windows, tails = [], []
    longest = contexts[0]
    for doc, size in enumerate(sizes):
        full = size - size % longest
        windows.extend((longest, [(doc, at, longest)]) for at in range(0, full, longest))
        if size > full:
            tails.append((doc, full, size - full))
    pool = Pool(tails)
    shorter = contexts[-1] // 2
    final = []
    while last and shorter >= SHORTEST:
        final.append(shorter)
        shorter //= 2
    for context, below in zip([*contexts, *final], [*contexts[1:], *final, 0]):
        # A tier is done when no document needs this context; the shortest takes all that is there.
        need = 0 if context <= contexts[-1] else below
        while pool.total >= context and pool.lengths.bit_length() - 1 > need:
            windows.append((context, pool.window(context)))
    rest = [piece for pieces in pool.by_length.values() for piece in pieces]
    if last and rest:
        windows.append((longest, rest))
        rest = []
    return windows, rest


def _packed(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(definition), np.array([end_id], ID).tobytes()
        first = TaskContext.get().partitionId() << 33
        sequence, placed = first, {}
        # Documents of the run: doc_id, ids, where these start in the document, ids of the whole document.
        docs: list[tuple[int | None, bytes, int, int]] = []

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, docs
            windows, rest = pack([len(d[1]) // ID.itemsize for d in docs], last)
            rows = []
            for context, pieces in windows:
                step = first + (CONTEXTS.index(context) if context in CONTEXTS else len(CONTEXTS)) + 8 * (
                    placed.get(context, 0) * context // STEP_IDS)
                placed[context] = placed.get(context, 0) + 1
                offset = 0
                for doc, at, length in pieces:
                    doc_id, ids, start, size = docs[doc]
                    crc = zlib.crc32(memoryview(ids)[at * ID.itemsize:(at + length) * ID.itemsize])
                    rows.append((doc_id, start + at, length, crc, size, sequence, offset, context, step))
                    offset += length
                sequence += 1
            docs = [(docs[d][0], docs[d][1][at * ID.itemsize:(at + n) * ID.itemsize], docs[d][2] + at, docs[d][3]) for d, at, n in rest]
            if rows:
                kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
                names = [c.split()[0] for c in SCHEMA.split(", ")]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py()) + end
                docs.append((doc_id, ids, 0, len(ids) // ID.itemsize))
                held += docs[-1][3]
                if held >= RUN_IDS:
                    yield from flush(last=False)
                    held = 0
        yield from flush(last=True)

    return run


def pack_documents(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    A document's ids are those of its whole text (NULL: empty) and ``end_id``. ``start`` counts its ids
    before the piece and ``offset`` those before it in the sequence. ``context`` is the window's length and
    ``step_id`` names the sequences that make up one training step. Repeated rows are packed as often.
    """
    return docs.select("doc_id", F.col("text")).mapInArrow(_packed(definition, end_id), SCHEMA)


def packing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 ids."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_definition("word_bpe_49k.json"), 2)
