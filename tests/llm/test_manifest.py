import hashlib

import pytest
from pyspark.sql import functions as F

from seatwise.llm import manifest
from seatwise.llm.manifest import follow_proof, prove_rows, row_digest


def _digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _paths(nodes):
    """Root of a binary tree and the siblings of each leaf on its way there, built level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, node in enumerate(nodes):
            if (i ^ 1) < len(nodes):
                for leaf in below[i]:
                    paths[leaf].append(nodes[i ^ 1])
        below = [sum(below[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [_digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("levels,sizes", [(10, [1]), (2, [37, 1, 2, 0, 16]), (3, [5, 70]), (10, [3] * 9)])
def test_proofs_lead_to_the_root(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    groups = [None, "", "a", "b", "é", "中", "x1", "x2", "x3"]
    rows = [(i, g, f"text {i}") for g, size in zip(groups, sizes) for i in range(size)]
    table = spark.createDataFrame(rows, "id long, grp string, text string").repartition(4)
    table = table.withColumn("leaf", row_digest("id", "grp", "text")).withColumn("proof", F.lit("clash"))
    proved = prove_rows(table, "grp", "id").withColumn("way", follow_proof("leaf", "proof")).collect()

    leaf = {(g, i): _digest(f"{len(str(i))}:{i}", "-" if g is None else f"{len(g.encode())}:{g}", f"{len(t)}:{t}") for i, g, t in rows}
    trees = {g: _paths([leaf[g, i] for i in range(size)]) for g, size in sorted(
        zip(groups, sizes), key=lambda x: (x[0] is not None, (x[0] or "").encode())) if size}
    root, above = _paths([subroot for subroot, _ in trees.values()])
    above = dict(zip(trees, above))
    assert len(proved) == len(rows)
    for r in proved:
        siblings = trees[r.grp][1][r.id] + above[r.grp]
        assert (r.leaf, r.way.subroot, r.way.root, r.way.folded_root, r.way.proof_sha256) == (
            leaf[r.grp, r.id], trees[r.grp][0], root, root, _digest(*siblings))


def test_changed_rows_are_found(spark):
    # Made-up rows with a NULL id and a repeated row; one is changed after the manifest was made.
    rows = [(1, "a", "x"), (2, "a", None), (None, "a", "y"), (4, None, ""), (4, None, "")]
    table = spark.createDataFrame(rows, "id long, grp string, text string").withColumn("leaf", row_digest("id", "text"))
    now = F.when(F.col("id") == 2, F.lit("changed")).otherwise(F.col("text"))
    proved = prove_rows(table.withColumn("now", row_digest("id", now)), "grp", "id").withColumn("way", follow_proof("now", "proof"))
    assert sorted((r.id or 0, r.way.folded_root == r.way.root) for r in proved.collect()) == [
        (0, True), (1, True), (2, False), (4, True), (4, True)]
    assert prove_rows(table.limit(0), "grp", "id").count() == 0


def test_row_digest_parts_values(spark):
    row = spark.range(1).select(row_digest(F.lit("ab"), F.lit("c")).alias("a"), row_digest(F.lit("a"), F.lit("bc")).alias("b"),
                                row_digest(F.lit(None), F.lit("é")).alias("c")).first()
    assert (row.a, row.b, row.c) == (_digest("2:ab1:c"), _digest("1:a2:bc"), _digest("-2:é"))
