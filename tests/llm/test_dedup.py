import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seatwise.llm import simhash
from seatwise.llm.components import connected_components
from seatwise.llm.exact_dedup import drop_exact_copies, exact_copies
from seatwise.llm.simhash import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, source string, digest string, row string"
# Made-up documents: copies that differ in case, repeated rows, NULLs, non-ASCII capitals, columns with clashing names.
DOCS = [
    (1, "The same text", "a", "x", "r"), (2, "the SAME text", "b", None, "r"), (3, "other", "a", "y", None), (4, None, "a", None, None),
    (5, "", None, None, None), (6, "É", "a", None, None), (7, "é", "a", None, None), (3, "other", "a", "y", None), (None, "no id", "a", None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


def test_exact_copies(docs):
    found = {(r.doc_id, r.keep_id, r.group_size) for r in exact_copies(docs).collect()}
    assert found == {(1, 2, 2), (2, 2, 2), (3, 3, 2), (4, 5, 2), (5, 5, 2), (6, 6, 1), (7, 7, 1), (None, None, 1)}


def test_drop_exact_copies_keeps_columns(docs):
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, 7]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_copies(none).count() == drop_exact_copies(none).count() == 0
    assert near_duplicates(none).count() == drop_near_duplicates(none).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE  four five\nsix É"
    words = "one two three four five six É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == 0
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest(b"a b", 42)


def _components(prints, reach):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= reach and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("small,large", [(8, 4096), (2, 16)])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, small, large):
    monkeypatch.setattr(simhash, "SMALL", small)
    monkeypatch.setattr(simhash, "LARGE", large)
    rng = np.random.default_rng(5)
    prints = [int(x) for x in rng.integers(0, 1 << 64, 60, dtype=np.uint64)]
    for _ in range(240):  # neighbours of earlier ones at one to five bits
        near = prints[rng.integers(0, len(prints))]
        for bit in rng.choice(64, rng.integers(1, 6), replace=False):
            near ^= 1 << int(bit)
        prints.append(near)
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(table)).collect()}
    want = _components(prints, 4)
    pairs = {(roots.get(s, s), w) for s, w in zip(signed, want)}
    assert len(pairs) == len({a for a, _ in pairs}) == len(set(want))


def test_near_duplicates_name_the_smallest_id(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [(9, " ".join(words)), (4, " ".join([*words, "end"])), (7, "something else entirely here now"), (8, None), (3, " ")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {9: 4, 4: 4, 7: 7, 8: 3, 3: 3}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 7, 3}


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_long_posting_list_with_four_equal_bytes_keeps_its_links():
    rng = np.random.default_rng(3)
    pair = np.array([0, 0x01010101], np.uint64)
    others = np.unique(rng.integers(0, 1 << 32, simhash.LARGE + 100, np.uint64))
    others = others[(np.bitwise_count(others[:, None] ^ pair) > 4).all(axis=1)]
    members = np.r_[pair, others] | np.uint64(0xABCDEF12 << 32)
    links = {frozenset(p) for a, b in simhash._posting_links(members, 4) for p in zip(a.tolist(), b.tolist())}
    assert members.size > simhash.LARGE and frozenset(members[:2].tolist()) in links
