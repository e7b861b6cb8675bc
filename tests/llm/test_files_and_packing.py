import os
import random
import struct
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from seatwise.llm import packing, rans, token_files, warc
from seatwise.llm.shared import shared_folder
from seatwise.llm.simhash import drop_near_duplicates
from seatwise.llm.tokens import ID, TokenEncoder, tokenizer_definition

# Made-up texts with uneven white space, written-out special tokens, combining marks and a very long one.
PARTS = [" ", " ", "a", "B", "é", "1", ".", "'s", "\n", "\t", "_", "ß", "́", "中", "!", "<|endoftext|>", "\x1f", "\0", "Σ"]
TEXTS = [None, "", " ", "It's here.\n", "word " * 30_000, "end <|endoftext|> next"] + [
    "".join(random.Random(i).choices(PARTS, k=i % 40)) for i in range(2000)]


def _ids(name):
    definition = tokenizer_definition(name)
    plain = Tokenizer.from_str(definition)
    return TokenEncoder(definition), [np.array(plain.encode(t or "", add_special_tokens=False).ids, ID) for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    encoder, want = _ids(name)
    assert [encoder.ids(t) for t in TEXTS] == [w.tobytes() for w in want]


@pytest.mark.parametrize("size,symbols", [(1, 1), (33, 3), (50_000, 2000), (200_000, 50_000)])
def test_range_coding_round_trip(size, symbols):
    rng = np.random.default_rng(size)
    ids = (rng.integers(0, symbols, size) * rng.random(size)).astype(ID)
    coded = rans.encode(ids)
    assert (rans.decode(coded, size) == ids).all()


def test_token_files_index(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    path = shared_folder(spark)
    token_files.write_token_files(docs, path, tokenizer_definition("byte_bpe_50k.json"), 2)
    found = {r.doc_id: r for r in token_files.token_index(spark, path).collect()}
    start = 0
    for i, ids in enumerate(_ids("byte_bpe_50k.json")[1]):
        ids = np.append(ids, 2).astype(ID)
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, ids.size, zlib.crc32(ids.tobytes()))
        start += ids.size


def test_damaged_segment_is_refused():
    good = token_files.pack_segment([1, None], [np.arange(9, dtype=ID).tobytes(), np.array([2], ID).tobytes()]) + b"\n"
    (doc_ids, documents), = token_files.read_segments(good)
    assert doc_ids == [1, None] and [d.tolist() for d in documents] == [list(range(9)), [2]]
    for bad in (good[:-1], good[:20], b"X" + good[1:]):
        with pytest.raises(ValueError):
            list(token_files.read_segments(bad))


@pytest.mark.parametrize("sizes", [[], [1], [4096], [10_000, 3, 3], [700] * 50, list(range(1, 900, 7)) + [5000] * 3])
def test_packing_places_every_id_once(sizes):
    windows, rest = packing.pack(sizes, last=True)
    assert not rest
    placed = sorted(p for _, pieces in windows for p in pieces)
    for doc, size in enumerate(sizes):
        at = 0
        for _, start, length in (p for p in placed if p[0] == doc):
            assert start == at
            at += length
        assert at == size
    short = [c for c, pieces in windows if sum(p[2] for p in pieces) != c]
    assert len(short) <= 1


def test_packed_documents(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, None)], "doc_id long, text string")
    found = packing.pack_documents(docs.coalesce(1), tokenizer_definition("word_bpe_49k.json"), 2).collect()
    assert sorted(r.doc_tokens for r in found) == [1, 4, 4] and {r.sequence_id for r in found} == {0}
    assert packing.pack_documents(docs.limit(0), tokenizer_definition("word_bpe_49k.json"), 2).count() == 0


def test_archives_round_trip(spark):
    pages = [(3, "http://a/\r\nX: 1", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (5, "http://c", ""), (9, "http://d", "x" * 300_000)]
    path = shared_folder(spark)
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        1: ("response", None, 9), 3: ("revisit", 1, 9), 2: ("response", None, 0), 5: ("revisit", 2, 0), 9: ("response", None, 300_000)}
    assert found[1].payload.decode() == "<p>é</p>" and found[3].payload_digest == found[1].payload_digest
    assert found[3].url == "http://a/%0D%0AX:%201"


def test_archive_with_wrong_length_is_refused():
    record = warc.make_record(1, "http://a", b"text", None, False)
    assert warc.parse_record(record)["payload"] == b"text"
    for bad in (record[:-1], record.replace(b"text\r\n", b"texts\r\n"), record.replace(b"text\r\n", b"test\r\n"), b"HTTP" + record):
        with pytest.raises(ValueError):
            warc.parse_record(bad)


def test_records_of_other_writers_are_read():
    def record(kind, content_type, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", "WARC-Date: 2020-01-01T00:00:00Z",
                f"Content-Type: {content_type}", f"Content-Length: {len(block)}", *more]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    # Made-up records.
    http = "application/http; msgtype="
    records = [
        record("warcinfo", "application/warc-fields", b"software: test\r\n"),
        record("request", http + "request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        record("response", http + "response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2\r\nde\r\n0\r\n\r\n",
               f"WARC-Payload-Digest: sha1:{warc.payload_digest(b'abcde')}"),
        record("revisit", http + "response", b"HTTP/1.1 304 Not Modified\r\n\r\n"),
    ]
    dictionary = b"".join(records)
    packed = zstandard.ZstdCompressor().compress(dictionary)
    encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    content = struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed + b"".join(map(encoder.compress, records))
    found = [(r["record_type"], r["payload_bytes"], r["payload"]) for r in warc.read_archive(content)]
    assert found == [("warcinfo", 16, b"software: test\r\n"), ("request", 0, b""), ("response", 5, b"abcde"), ("revisit", None, None)]


def test_reading_an_archive_looks_at_each_byte_a_few_times(monkeypatch):
    # Made-up archive of many records; what the decoder is given in all must stay near the archive's size.
    record = warc.make_record(1, "http://a", os.urandom(3000), None, False)
    frame = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(b"text " * 9)).compress(record)
    content = struct.pack("<II", warc.DICTIONARY_FRAME, 45) + b"text " * 9 + frame * 2000
    given, slices = [0], bytes.__getitem__

    class Counted(bytes):
        def __getitem__(self, key):
            found = slices(self, key)
            given[0] += len(found) if isinstance(key, slice) else 0
            return found

    assert sum(1 for _ in warc.read_archive(Counted(content))) == 2000
    assert given[0] < 8 * len(content)


def test_recurring_words_stay_remembered():
    encoder = TokenEncoder(tokenizer_definition("byte_bpe_50k.json"), memory=200)
    want = encoder.ids("often")
    for i in range(2000):
        encoder.ids(f"often w{i}")
        assert "often" in encoder or "often" in encoder.older
        assert len(encoder) + len(encoder.older) <= 202
    assert encoder.ids("often") == want


def test_columns_with_dots_survive_near_duplicates(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "a b c", "y")], "doc_id long, text string, `a.b` string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and [r[0] for r in kept.collect()] == [1]
