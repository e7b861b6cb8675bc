"""Web archives (WARC 1.1) compressed by Zstandard with a shared dictionary, one frame per record.

A file begins with a skippable frame that holds the dictionary, followed by the records' frames. An empty
skippable frame, which every Zstandard decoder passes over, ends each of them. Pages with equal payloads are
stored once: the page with the smallest id as a response, the others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.binary_files import read_files, write_records
from seatwise.llm.shared import attach, shared_folder, stored

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 1 << 16
SAMPLE_PAGES = 300
SAMPLE_CHARS = 1 << 16
#: Bytes handed to the decoder at a time; what lies behind a frame's end is looked at again.
SLICE = 1 << 14
RECORD_ID = "urn:page:"
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(value: str | None, page_id: int | None) -> str:
    """A header value on one line: white space and control characters are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value or f"{RECORD_ID}{page_id}")


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, whose length and digest are those of the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{RECORD_ID}{page_id}>", f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {_uri(url, page_id)}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    """An HTTP body without its chunked transfer coding."""
    parts, at = [], 0
    while found := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[found.end():found.end() + size])
        at = found.end() + size + 2
    raise ValueError("chunked payload without an end")


def _matches(digest: str, payload: bytes) -> bool:
    """Whether a labelled digest, in base 32 or hexadecimal, is that of the payload; unknown algorithms pass."""
    name, _, value = digest.partition(":")
    name = name.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(name, payload).digest()
    return value.upper().rstrip("=") in (base64.b32encode(found).decode().rstrip("="), found.hex().upper())


def parse_record(record: bytes) -> dict:
    """Fields of a record of any type; ValueError if headers, lengths or the digest are not as they should be.

    The payload is the HTTP body without transfer coding, or the whole block where it is not HTTP. A revisit
    has none; its length is that of the HTTP headers, if they name one.
    """
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("not a WARC record")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"block of {fields['warc-record-id']} is not {length} bytes long")
    http, payload = b"", rest[:length]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    named = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", http)
    size, digest = int(named[1]) if named else None, fields.get("warc-payload-digest")
    if fields["warc-type"] == "revisit":
        payload = None
    elif "warc-truncated" not in fields:
        stored_body = payload
        if re.search(rb"(?im)^Transfer-Encoding:.*\bchunked\b", http):
            payload, size = _unchunked(payload), None
        # Some writers take the digest before the transfer coding is removed.
        if size not in (None, len(payload)) or digest and not (_matches(digest, payload) or _matches(digest, stored_body)):
            raise ValueError(f"payload of {fields['warc-record-id']} does not match its length or digest")
    number = lambda name: int(m[1]) if (m := re.search(rf"<{RECORD_ID}(-?\d+)>", fields.get(name, ""))) else None
    return {"page_id": number("warc-record-id"), "payload_bytes": size if payload is None else len(payload),
            "payload_digest": digest and digest.removeprefix("sha1:"),
            "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"), "url": fields.get("warc-target-uri"),
            "payload": payload}


def read_archive(content: bytes) -> Iterator[dict]:
    """Records of a .warc.zst file: the dictionary from the leading frame, then one record from each frame.

    The dictionary may itself be compressed.
    """
    magic, size = struct.unpack_from("<II", content) if len(content) >= 8 else (0, 0)
    if magic != DICTIONARY_FRAME or len(content) < 8 + size:
        raise ValueError("archive without a leading dictionary frame")
    dictionary = content[8:8 + size]
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    at = 8 + size
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at) if len(content) >= at + 8 else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        frame, record = decoder.decompressobj(), []
        while not frame.eof and at < len(content):
            piece = content[at:at + SLICE]
            record.append(frame.decompress(piece))
            at += len(piece)
        if not frame.eof:
            raise ValueError("truncated frame")
        at -= len(frame.unused_data)
        yield parse_record(b"".join(record))


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the records of up to ``SAMPLE_PAGES`` pages; where they are too few, their own text.

    Ids are picked first, so nothing but the sampled pages, up to ``SAMPLE_CHARS`` of each, reaches the driver.
    """
    ids = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES).collect()
    sample = pages.where(F.col("page_id").isin([r.page_id for r in ids])).select("page_id", "url", F.left("html", F.lit(SAMPLE_CHARS)).alias("html"))
    records = [make_record(r.page_id, r.url, (r.html or "").encode(), None, False) for r in sample.limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join([make_record(0, None, b"", 0, True), *records])[:DICTIONARY_BYTES]


def _frames(dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda frames: pa.record_batch([pa.array(frames, pa.binary())], ["record"])
        encoder = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        first = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = batch.slice(start, 64).to_pylist()
                frames = [encoder.compress(make_record(
                    r["page_id"], r["url"], (r["html"] or "").encode(), r["refers_to"], bool(r["revisit"]))) for r in rows]
                yield out([first, *frames] if first else frames)
                first = None

    return run


def revisits(pages: DataFrame, least: int = 0) -> DataFrame:
    """(page_id, refers_to) of pages whose payload, of at least ``least`` bytes, an earlier page_id has too."""
    payload = F.coalesce("html", F.lit(""))
    rows = stored(pages.where(F.octet_length(payload) >= least).select("page_id", F.sha1(payload.cast("binary")).alias("digest")))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return attach(rows, firsts, "digest", F.col("page_id")).where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, least: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archives, one file for each partition.

    NULL html counts as empty. Rows without a page_id are responses. Rows that repeat a page_id with
    different texts are each stored, as revisits if any of them is one.
    """
    again = stored(revisits(pages, least)).groupBy("page_id").agg(F.min("refers_to").alias("refers_to")).withColumn("revisit", F.lit(True))
    rows = pages.select("page_id", "url", "html").join(again, "page_id", "left")
    write_records(rows.mapInArrow(_frames(train_dictionary(pages)), "record binary"), path, EMPTY_FRAME.decode())


ARCHIVE_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``; revisits, or all without ``payloads``, have a NULL payload."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in ARCHIVE_SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        pack = lambda rows: pa.record_batch([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)
        for batch in batches:
            for content in batch.column(1):
                held = []
                for record in read_archive(content.as_py()):
                    held.append(record if payloads else record | {"payload": None})
                    if len(held) == 64:
                        yield pack(held)
                        held = []
                if held:
                    yield pack(held)

    return read_files(spark, path).mapInArrow(run, ARCHIVE_SCHEMA)


def archive_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    path = shared_folder(spark)
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).drop("url", "payload")
