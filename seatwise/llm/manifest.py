"""A Merkle manifest: one digest that commits to every row of a dataset, with a proof for each row.

A leaf is the SHA-256 of a row. The leaves of a group form a binary tree in the order of their ids; the groups'
roots, in the order of the groups, form another one above, whose root stands for the dataset. A node is the
SHA-256 of the one or two digests below it, joined as lower-case hex text.

Proofs come from pointer jumping. Each node starts with the segment of its way up that leads to its parent: the
digest of its sibling and the side it stands on. Joining the nodes with themselves appends to each segment that
of the node it leads to and so doubles the distance, until every leaf has reached the root. A join at distance d
needs only the nodes of each d-th level.

Bytes of a segment, for each step: ``L`` or ``R`` and the 32 bytes of a sibling on that side, ``-`` for a node
without sibling, ``S`` and the digest at a group's root, ``T`` and the digest at the root of all.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seatwise.llm.shared import attach, stored
from seatwise.operators.numbering import number_rows

#: Levels that one task builds over a block of neighbouring nodes; a block has two to this power of them.
LEVELS = 10
#: Number of the tree over the groups' roots; the groups' own trees count from 0.
TOP = -1
NODE = ("tree", "level", "n")
NODES = pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("n", pa.int64()), ("height", pa.int32()),
                   ("digest", pa.binary()), ("segment", pa.binary())])
STATED = StructType([StructField(name, StringType()) for name in ("subroot", "root", "proof_sha256", "folded_root")])
NODES_DDL = "tree long, level int, n long, height int, digest binary, segment binary"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 in hex of a row's values as text, each after its length in bytes; NULL reads as ``-``."""
    fields = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _parent(digests: list[bytes]) -> bytes:
    return hashlib.sha256("".join([d.hex() for d in digests]).encode()).digest()


def _grow(block: pa.Table) -> pa.Table:
    """The nodes of a block and above it with their segments, then the topmost one with its digest."""
    block = block.sort_by("n")
    tree, level, n, height = (block.column(c)[0].as_py() for c in ("tree", "level", "n", "height"))
    digests, rows = block.column("digest").to_pylist(), []
    for level in range(level, min(level + LEVELS, height)):
        pairs = [digests[i:i + 2] for i in range(0, len(digests), 2)]
        ways = [way for p in pairs for way in ((b"R" + p[1], b"L" + p[0]) if len(p) == 2 else (b"-",))]
        rows += [(tree, level, n + i, height, None, way) for i, way in enumerate(ways)]
        digests, n = [_parent(p) for p in pairs], n >> 1
    rows.append((tree, min(block.column("level")[0].as_py() + LEVELS, height), n, height, digests[0], None))
    return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows), NODES)], schema=NODES)


def _tree(leaves: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """(nodes below the roots, roots) of the trees over ``leaves``, none higher than ``height``."""
    nodes, roots = [], []
    level = leaves.withColumn("segment", F.lit(None).cast("binary"))
    for _ in range(0, max(height, 1), LEVELS):
        block = F.shiftright("n", LEVELS).alias("block")
        built = stored(level.select(*NODES.names).groupBy("tree", block).applyInArrow(_grow, NODES_DDL))
        nodes.append(built.where("segment is not null"))
        roots.append(built.where("segment is null and level = height"))
        level = built.where("segment is null and level < height")
    return reduce(DataFrame.unionByName, nodes), reduce(DataFrame.unionByName, roots)


def _leading(nodes: DataFrame, segment: Column | str, *up: Column) -> DataFrame:
    return nodes.select(*NODE, F.struct(*[c.alias(name) for c, name in zip(up, NODE)]).alias("up"),
                        (F.col(segment) if isinstance(segment, str) else segment).alias("segment"))


def _jump(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their segments continued by those of the nodes that they lead to."""
    target = above.select(F.struct(*NODE).alias("up"), F.col("up").alias("_up"), F.col("segment").alias("_segment"))
    joined = nodes.join(target, "up", "left")
    return joined.select(*NODE, F.col("_up").alias("up"), F.concat("segment", F.coalesce("_segment", F.lit(b""))).alias("segment"))


def _height(leaves: Column) -> Column:
    """Levels above ``leaves`` leaves: the binary digits of the last one's number."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0).cast("int")


def prove_rows(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` with ``proof``, the way from each row's ``leaf`` (a digest in hex) to the dataset's root.

    Leaves of a ``group`` follow ``order``, then the digest; groups follow their text, NULL first. Repeated rows
    are leaves of their own. An empty table gives an empty result. A column named ``proof`` is replaced.
    """
    key = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-"))
    rows = number_rows(rows.drop("proof").withColumn("_key", key), group, order, "leaf", name="_row")
    groups = rows.groupBy("_key").agg(F.min("_row").alias("_first"), F.count("*").alias("_leaves"))
    groups = stored(number_rows(groups, "_first", name="_tree"))
    count, largest = groups.agg(F.count("*"), F.max("_leaves")).first()
    if not count:
        return rows.select("*", F.lit(b"").alias("proof")).drop("_key", "_row")
    placed = stored(attach(rows, groups, "_key", F.col("_row")).withColumn("_n", F.col("_row") - F.col("_first")))

    height = (largest - 1).bit_length()
    nodes, roots = _tree(placed.select(
        F.col("_tree").alias("tree"), F.lit(0).alias("level"), F.col("_n").alias("n"), _height(F.col("_leaves")).alias("height"),
        F.unhex("leaf").alias("digest")), height)
    top_height = (count - 1).bit_length()
    top_nodes, top = _tree(roots.select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("n"), F.lit(top_height).alias("height"),
        "digest"), top_height)

    parent = F.col("tree"), F.col("level") + 1, F.shiftright("n", 1)
    none = [F.lit(None).cast(kind) for kind in ("long", "int", "long")]
    ways = _leading(nodes, "segment", *parent)
    group_roots = _leading(roots, F.concat(F.lit(b"S"), "digest"), F.lit(TOP).cast("long"), F.lit(0), F.col("tree"))
    inner = (ways.where("level > 0").unionByName(group_roots.where("level > 0"))
             .unionByName(_leading(top_nodes, "segment", *parent)).unionByName(_leading(top, F.concat(F.lit(b"T"), "digest"), *none)))
    leaves, inner = ways.where("level = 0").unionByName(group_roots.where("level = 0")), stored(inner)
    distance = 1
    while distance < height + top_height + 2:
        leaves, distance = _jump(leaves, inner), 2 * distance
        inner = stored(_jump(inner.where((F.col("level") % distance == 0) | (F.col("tree") == TOP)), inner))
    proofs = leaves.select(F.col("tree").alias("_tree"), F.col("n").alias("_n"), F.col("segment").alias("proof"))
    return placed.join(proofs, ["_tree", "_n"]).drop("_tree", "_n", "_key", "_row", "_first", "_leaves")


@F.arrow_udf(STATED)
def follow_proof(leaf: pa.Array, proof: pa.Array) -> pa.Array:
    """What a proof states and what ``leaf`` leads to: the row is as it was if ``folded_root`` equals ``root``.

    ``proof_sha256`` is the digest of all siblings on the way, joined as hex text.
    """
    found = []
    for here, way in zip(leaf.to_pylist(), proof.to_pylist()):
        at, siblings, stated = 0, [], {}
        while at < len(way):
            step, digest = way[at:at + 1], way[at + 1:at + 33].hex()
            at += 1 if step == b"-" else 33
            if step in b"ST":
                stated[step] = digest
                continue
            if step == b"-":
                digest = ""
            else:
                siblings.append(digest)
            here = hashlib.sha256((digest + here if step == b"L" else here + digest).encode()).hexdigest()
        found.append({"subroot": stated[b"S"], "root": stated[b"T"], "folded_root": here,
                      "proof_sha256": hashlib.sha256("".join(siblings).encode()).hexdigest()})
    return pa.array(found, pa.struct([(name, pa.string()) for name in STATED.names]))
