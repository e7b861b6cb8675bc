"""Training texts from chat logs: final messages rebuilt from events, then formatted with a loss mask.

A log holds what a chat service records: a message starts, text streams in, a user edits a message, an answer is
generated anew. Its rows are partitioned by conversation and sorted by sequence, and each message is folded from
its events. Partitions are ranges of (conversation, turn), so a conversation of any length is spread over as many
tasks as its rows need.

A turn is written as ``### role: text</turn>`` and a line feed. Inside roles and texts a backslash breaks up
whatever looks like such a mark, so a reader can cut at the marks and then take the backslashes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.shared import in_small_batches

OPEN, COLON, CLOSE = "### ", ": ", "</turn>\n"
_MARKS = re.compile(r"\\|(?<=#)(?=## )|(?<=<)(?=/turn>)")
_ROLE_MARKS = re.compile(rf"{_MARKS.pattern}|(?<=:)(?= )")
_BROKEN = re.compile(r"\\(\\?)")
#: Events that replace what a message held; any other adds its text.
REPLACING = {"start", "edit", "regenerate"}
#: A longer conversation is written in several parts, cut between turns.
PART_CHARS = 1 << 20
CHATS = pa.schema([("conv_id", pa.int64()), ("first_turn", pa.int64()), ("first_message", pa.int64()), ("formatted", pa.string()),
                   ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("whole", pa.bool_())])
CHATS_DDL = "conv_id long, first_turn long, first_message long, formatted string, loss array<struct<start: int, stop: int>>, whole boolean"


def escape(text: str, marks: re.Pattern = _MARKS) -> str:
    """``text`` without anything that reads as a mark of the template."""
    return marks.sub(lambda m: "\\" + m.group(), text)


def unescape(text: str) -> str:
    return _BROKEN.sub(r"\1", text)


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, str, str]]:
    """((conv_id, turn, message), role, text) of each message, folded from its sorted events."""
    key, role, pieces = None, "", []
    for batch in batches:
        for *here, event, spoken_by, text in zip(*[c.to_pylist() for c in batch.columns]):
            if here != key:
                if key:
                    yield key, role, "".join(pieces)
                key, role, pieces = here, "", []
            if event in REPLACING:
                pieces.clear()
            role = role if spoken_by is None else spoken_by
            pieces.append(text or "")
    if key:
        yield key, role, "".join(pieces)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    turns, loss, at, start = [], [], 0, None

    def part(whole: bool) -> None:
        nonlocal turns, loss, at, held
        rows.append((*start, "".join(turns), loss, whole))
        turns, loss, at, held = [], [], 0, held + at

    # The first and the last conversation of a partition may go on in its neighbours.
    whole = False
    for key, role, text in _messages(batches):
        if start and (key[0] != start[0] or at >= PART_CHARS):
            ended = key[0] != start[0]
            part(whole and ended)
            whole = ended
            if held >= PART_CHARS:
                yield _batch(rows)
                rows, held = [], 0
        if not turns:
            start = key
        head, body = f"{OPEN}{escape(role, _ROLE_MARKS)}{COLON}", escape(text)
        if role == "assistant":
            loss.append({"start": at + len(head), "stop": at + len(head) + len(body)})
        turns += head, body, CLOSE
        at += len(head) + len(body) + len(CLOSE)
    if turns:
        part(False)
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), CHATS)], schema=CHATS)


def format_chats(events: DataFrame) -> DataFrame:
    """Formatted conversations from a log with conv_id, turn, message, seq, event, role and text.

    ``message`` parts messages that share a turn. Events of a message apply by ``seq``: ``start``, ``edit`` and
    ``regenerate`` replace its text, any other adds to it; its last known role counts. NULL texts and roles count
    as empty, NULL turns come first, an event that is repeated applies again. Other columns are ignored.

    Each row is a conversation, or a part of a long one: ``first_turn`` and ``first_message`` order the parts, and
    ``whole`` is true where no other part can exist. ``loss`` marks the assistant's texts in ``formatted``, in
    code points.
    """
    key = ["conv_id", "turn", "message"]
    ordered = in_small_batches(events).select(*key, "seq", "event", "role", "text").repartitionByRange(*key)
    return ordered.sortWithinPartitions(*key, "seq").drop("seq").mapInArrow(_format, CHATS_DDL)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation; ValueError if it isn't one."""
    *turns, rest = formatted.split(CLOSE)
    for turn in turns:
        role, colon, text = turn.removeprefix(OPEN).partition(COLON)
        if not turn.startswith(OPEN) or not colon:
            raise ValueError("a turn without its opening mark")
        yield unescape(role), unescape(text)
    if rest:
        raise ValueError("a turn without its closing mark")


class _Summary:
    """Counts and checksums of a conversation whose parts arrive in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        for role, text in read_turns(formatted):
            self.turns += 1
            self.turns_hash.update(f"{role}\n{text}\n".encode())
        for span in loss:
            text = unescape(formatted[span["start"]:span["stop"]])
            self.loss_chars += len(text)
            self.loss_hash.update(text.encode())
        self.chars += len(formatted)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.turns_hash.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss_hash.hexdigest(), "formatted_chars": self.chars}


SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, SUMMARY.split(", "))])
    summary = None
    for batch in batches:
        ended = []
        for conv_id, formatted, loss in zip(*[c.to_pylist() for c in batch.columns]):
            if summary is None or conv_id != summary.conv_id:
                ended += [summary.row()] if summary else []
                summary = _Summary(conv_id)
            summary.add(formatted, loss)
        yield pa.RecordBatch.from_pylist(ended, kinds)
    if summary:
        yield pa.RecordBatch.from_pylist([summary.row()], kinds)


def summarise_chats(chats: DataFrame) -> DataFrame:
    """Turns, length and checksums of each conversation, read back from its formatted text.

    ``turns_sha256`` covers role and text of every turn, ``loss_chars`` and ``loss_sha256`` the text under the loss
    mask. Only conversations in several parts are shuffled; their parts pass one by one, so none must fit in memory.
    """
    parts = in_small_batches(chats).where("not whole").repartition("conv_id")
    parts = parts.sortWithinPartitions("conv_id", "first_turn", "first_message")
    whole, parts = (c.select("conv_id", "formatted", "loss").mapInArrow(_summarise, SUMMARY) for c in (chats.where("whole"), parts))
    return whole.unionByName(parts)
