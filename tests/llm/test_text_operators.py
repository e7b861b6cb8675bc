import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm import credentials, fingerprints, mixing
from seatwise.llm.quality import QualityNetwork, quality_score
from seatwise.llm.toxicity import ToxicityModel, toxicity


@pytest.mark.parametrize("words,mean_error", [(12, 0.2), (40, 0.1), (400, 0.03)])
def test_likeness_is_close_to_that_of_all_shingles(spark, words, mean_error):
    rng = np.random.default_rng(words)
    word = lambda: "".join(rng.choice(list("aeioulnrst"), rng.integers(2, 9)))
    pairs = []
    for i in range(60):
        text = " ".join(word() for _ in range(words))
        cut = len(text) * (i % 4) // 4
        pairs.append((text, text[:len(text) - cut] + " ".join(word() for _ in range(words))[:cut]))
    rows = spark.createDataFrame(pairs, "a string, b string").withColumn("near", fingerprints.containment(
        fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b")))).collect()
    shingles = lambda text: {tuple(text.split()[i:i + 5]) for i in range(len(text.split()) - 4)}
    true = [len(shingles(r.a) & shingles(r.b)) / min(len(shingles(r.a)), len(shingles(r.b))) for r in rows]
    assert np.mean([abs(r.near - t) for r, t in zip(rows, true)]) < mean_error
    assert all(r.near == 1 for r in rows if r.a == r.b)


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", "a", "éé中中", "x" * 500_000, "abcdefghijkl"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, sketch string")
    found = [r[0] for r in docs.select(fingerprints.sketch(F.col("text"))).collect()]
    assert found[0] == found[1] and all(len(f) == 1 for f in found)


def test_merged_fingerprint_is_that_of_all_shingles(spark):
    texts = [("abcdefghijkl", "bcdefghijklm"), ("".join(map(str, range(300))), "x"), ("z" * 40, "".join(map(str, range(900))))]
    rows = spark.createDataFrame(texts, "a string, b string").select(
        fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b")).withColumn(
        "both", fingerprints.merged(F.col("a"), F.col("b")))
    for r in rows.collect():
        low = sorted({h for h in r.a + r.b if h < fingerprints.THRESHOLD})
        assert r.both == (low or [min(r.a + r.b)])


def test_weak_credential_parts_need_their_counterparts(spark):
    # Made-up credentials.
    docs = spark.createDataFrame([
        (1, "user = anna wrote. " + "x " * 200 + "pwd = ab12"), (2, "é user = anna, pwd = ab12 at https://db.example/x"),
        (3, "token=secret:abcdefghij AKIA" + "A" * 12 + " " + "0f" * 16), (4, None), (5, "see https://db.example/x"),
    ], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.credential_spans(docs).collect()}
    assert found[1] == found[4] == found[5] == []
    assert found[2] == [("identifier", 2, 13), ("secret", 15, 25), ("endpoint", 29, 49)]
    assert found[3] == [("secret", 0, 12), ("access", 24, 40), ("hex", 41, 73)]


def test_named_keys_and_short_passwords_are_linked(spark):
    # Made-up credentials.
    docs = spark.createDataFrame([
        (1, "AKIA" + "B" * 16 + "\naws_secret_access_key = abc/def+ghi"), (2, "user=anna password=ab12 host=db.example"),
        (3, "password=ab12"), (4, "login: anna, secret_key=abcd"),
    ], "doc_id long, text string")
    found = {r.doc_id: sorted((s.start, s.end, s.kind) for s in r.spans) for r in credentials.credential_spans(docs).collect()}
    assert found[1] == [(0, 20, "access"), (25, 56, "secret")]
    assert found[2] == [(0, 9, "identifier"), (10, 23, "secret"), (24, 39, "endpoint")]
    assert found[3] == []
    assert found[4] == [(0, 11, "identifier"), (13, 28, "secret")]


def test_long_values_do_not_use_up_the_scope(spark):
    # Made-up credentials.
    token = "token=" + "Ab1" * 300
    docs = spark.createDataFrame([
        (1, f"{token}\nuser=anna"), (2, f"user=anna\n{token}"), (3, f"{token}{' ' * 201}user=anna"),
        (4, f"{token} pwd=ab12\nuser=anna"),
    ], "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in credentials.credential_spans(docs).collect()}
    assert found == {1: ["assign", "identifier"], 2: ["identifier", "assign"], 3: ["assign"], 4: ["assign", "secret", "identifier"]}


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 500), (3, None, 490), (4, "c", 0)], "doc_id long, source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": pytest.approx(970 * 2 / 7), "c": 0.0, None: pytest.approx(970 * 5 / 7)}


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, f"s{i % 3}" if i % 3 else None, 1 + i * i % 97) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first, again = ({r.doc_id: r for r in mixing.Mix(sizes).copies(sizes).collect()} for _ in range(2))
    assert first == again and len(first) == 3000
    for source in (None, "s1", "s2"):
        mine = [r for r in first.values() if r.source == source]
        assert sum(r.copies * r.size for r in mine) == pytest.approx(mine[0].target, rel=0.002)
        assert all(0 <= r.copies <= 3 for r in mine)


def test_documents_are_taken_as_often_as_their_odds_say(spark):
    """Many sources with the same documents stand for many draws."""
    sizes, draws = [3, 9, 20, 40, 90, 200, 300, 700], 40
    rows = [(s * 1000 + i, f"s{s:04}", sizes[i % 8]) for s in range(2 * draws) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = {}
    for r in mixing.Mix(table, weights=(3.0, 1.0)).copies(table).collect():
        found.setdefault((int(r.source[1:]) % 2, r["size"]), []).append(r.copies)
    for part, ratio in ((0, 1.5), (1, 0.5)):
        favour = np.array([2 ** (int(np.log2(n)) / 4) for n in sizes])
        level = ratio * sum(sizes) / (favour @ sizes)  # no document reaches the limit of three here
        for n, expected in zip(sizes, level * favour):
            copies = found[part, n]
            assert set(copies) <= {int(expected), int(expected) + 1}
            assert np.mean(copies) == pytest.approx(expected, abs=0.05)


def test_mixing_ties_and_repeated_rows(spark):
    rows = [(1, "a", 5, "x")] * 4 + [(2, "a", 5, "x"), (None, "a", 5, None), (3, None, 0, None), (4, "b", 900, "x")]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, words string")
    found = mixing.Mix(table).copies(table).collect()
    assert len(found) == 8 and len({r.copies for r in found if r.doc_id == 1}) == 1 and all(0 <= r.copies <= 3 for r in found)


def test_many_short_documents_replace_one_that_is_too_long(spark):
    rows = [(i, "long" if i % 2 else "short", 200_000 if i % 200 == 1 else 400) for i in range(4000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mine = mixing.Mix(sizes, weights=(1.5, 4.0)).copies(sizes).where("source = 'long'").collect()
    missing = mine[0].target - sum(r.copies * r.size for r in mine)
    assert 0 <= missing < 400 or all(r.copies for r in mine if r.size <= missing)


def test_mixing_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert mixing.mixed_documents(docs).count() == 0
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_quality_network_tells_held_out_texts(spark):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("aeioulnrst"), rng.integers(2, 8)))
    good = lambda: " ".join(word() for _ in range(rng.integers(20, 200))).capitalize() + "."
    # Made-up junk: shouting, and one word over and over.
    bad = lambda i: "!! ".join(word().upper() for _ in range(60)) if i % 4 < 2 else " ".join([word()] * 80)
    texts, labels = [good() for _ in range(150)] + [bad(i) for i in range(150)], np.repeat([1.0, 0.0], 150)
    network = QualityNetwork()
    network.fit(texts[::2], labels[::2])
    assert ((network.scores(texts[1::2]) >= 0.5) == labels[1::2]).mean() > 0.95
    docs = spark.createDataFrame([(None,), ("",), ("a" * 300_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in docs.select(quality_score(F.col("text"), network)).collect())


def test_toxic_sentence_is_found_from_document_labels(spark):
    rng = np.random.default_rng(2)
    sentence = lambda: " ".join(rng.choice(["sun", "tree", "river", "stone", "cloud", "bird"], 6)) + "."
    def text(toxic):
        parts = [sentence() for _ in range(8)]
        if toxic:
            parts[rng.integers(8)] = "you vilewort" + rng.choice(["en", "er", "ish"]) + "."  # a made-up insult
        return " ".join(parts)
    labels = np.tile([0.0, 1.0], 100)
    model = ToxicityModel()
    model.fit([text(y) for y in labels], labels)
    docs = spark.createDataFrame([("Sun tree. Go, vilewortest bird. River.",), (sentence(),), (None,)], "text string")
    bad, clean, none = (r[0] for r in docs.select(toxicity(F.col("text"), model)).collect())
    assert bad.score > 0.5 and [(s.start, s.end) for s in bad.sentences] == [(9, 31)]
    assert clean.score < 0.1 and none.score < 0.1 and not clean.sentences
