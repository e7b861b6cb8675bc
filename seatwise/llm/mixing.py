"""Mixing text sources to target shares by Pareto order sampling.

Each source is to contribute a target number of words. Its long documents are to be taken more often than its short
ones: how often grows with the fourth root of a document's size (rounded down to a power of two), up to a limit. A
document is first taken the whole number of times that this makes certain. What remains is its inclusion probability
in a sample without replacement, which fills the rest of the target: documents are ranked by their random odds
divided by the odds of that probability, and taken in that order until the next one is too long. What is then missing is less than that document; the first ``CLOSING``
documents in rank order that fit are tried from the longest on to close it. As long as documents are left
that fit what is still missing, they are gone through in the same way. The random numbers are hashes of
doc_id, so a rerun takes the same documents.

Ranks are cut by a histogram of words over ``BINS`` ranges of the rank, so no source is ever sorted as a
whole; only the documents of the range in which the target is met are ordered one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.shared import stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BINS = 4096
CLOSING = 64
SEED = 20


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources ordered by code point, NULL last, weigh ``weights`` in turn and share the total size by weight.
    No target exceeds ``most`` times its source; what is beyond goes to the others by weight. That fixes one
    level of words per weight, found by going through the sources in the order in which they reach their cap.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    every = Window.partitionBy()
    capped = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = capped.rowsBetween(Window.unboundedPreceding, -1)
    rest = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = (
        sources.withColumn("weight", F.get(cycle, F.pmod(nth, F.lit(len(weights)))))
        .withColumn("cap", F.col("source_size") * most).withColumn("level", rest)
        .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
    )
    target = F.least(F.col("cap").cast("double"), F.coalesce(F.max("level").over(every) * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def _favour(size: Column) -> Column:
    """How much more often a document of this size is taken than one of a single word."""
    return F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(size, F.lit(1)))) / 4)


def _levels(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``targets`` with ``level``, how often a source takes documents of one word, and ``room``, the words left to the sample.

    The expected words of a source, ``level`` times the favour of each document up to ``most``, are its target. A source
    has one row for each power of two here; the level is found by going through them from the longest documents on,
    which are the first to reach the limit.
    """
    classes = sizes.groupBy("_source", _favour(F.col("size")).alias("favour")).agg(F.sum("size").alias("words")).join(targets, "_source")
    source = Window.partitionBy("_source")
    longer = source.orderBy(F.desc("favour")).rowsBetween(Window.unboundedPreceding, -1)
    favoured = F.col("words") * F.col("favour")
    level = F.try_divide(F.col("target") - most * F.coalesce(F.sum("words").over(longer), F.lit(0)),
                         F.sum(favoured).over(source) - F.coalesce(F.sum(favoured).over(longer), F.lit(0.0)))
    classes = classes.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("favour") <= most * (1 + 1e-9), F.col("level"))).over(source))
    rooms = classes.groupBy("_source").agg(
        F.coalesce(F.max("level"), F.lit(0.0)).alias("level"),
        F.floor(F.coalesce(F.sum(F.col("words") * _times(most)[1]), F.lit(0.0)) + 0.001).alias("room"))
    return targets.join(rooms, "_source")


def _times(most: int) -> tuple[Column, Column]:
    """Certain copies of a document and the probability of one more."""
    expected = F.coalesce(F.least(F.lit(float(most)), F.col("level") * F.col("favour")), F.lit(0.0))
    whole = F.floor(expected + 1e-9)
    return whole.cast("int"), F.greatest(expected - whole, F.lit(0.0))


def _rank() -> Column:
    """Random odds over inclusion odds, mapped to (0, 1) without changing the order."""
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11).cast("double") + 0.5) / float(1 << 53)
    mine, others = u * (1 - F.col("share")), (1 - u) * F.col("share")
    return mine / (mine + others)


def _named(df: DataFrame) -> DataFrame:
    """With a key for the source that NULL has too."""
    return df.withColumn("_source", F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce("source", F.lit(""))))


class Mix:
    """Which documents a mix takes, and how often. ``sizes`` has the columns doc_id, source and size."""

    def __init__(self, sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES):
        self.most = most
        named = _named(sizes)
        sources = stored(_levels(named, _named(source_targets(sizes, weights, most)).drop("source"), most))
        self.sources = stored(sources.join(self._cuts(self._ranked(named, sources).where(F.col("whole") < most)), "_source", "left"))
        ranked = self._ranked(named, self.sources).where(F.col("whole") < most)
        columns = ["_source", "doc_id", "size", "rank", "bin"]
        found = stored(self._singles(ranked))
        taken = found
        gaps = self.sources.where("cut is not null").select("_source", (F.col("room") - F.col("before")).alias("room"))
        left = ranked.where("bin >= cut").select(columns)
        while True:
            words = found.groupBy("_source").agg(F.sum("size").alias("words"))
            gaps = stored(gaps.join(words, "_source", "left").select(
                "_source", (F.col("room") - F.coalesce("words", F.lit(0))).alias("room")))
            same = (left._source == found._source) & left.doc_id.eqNullSafe(found.doc_id)
            fitting = stored(left.join(found, same, "left_anti").join(gaps, "_source").where("size > 0 and size <= room"))
            if fitting.isEmpty():
                break
            cut = fitting.join(self._cuts(fitting), "_source", "left")
            below = cut.where("cut is null or bin < cut").select("_source", "doc_id", "size")
            found = stored(below.unionByName(self._singles(cut)))
            taken = taken.unionByName(found)
            left = fitting.select(columns)
        self.singles = stored(taken.select("_source", "doc_id").distinct())

    @staticmethod
    def _cuts(ranked: DataFrame) -> DataFrame:
        """The range of ranks in which the documents of a source exceed its room, and the words before it."""
        bins = ranked.groupBy("_source", "bin").agg(F.sum("size").alias("words"), F.first("room").alias("room"))
        upto = F.sum("words").over(Window.partitionBy("_source").orderBy("bin"))
        return (
            bins.withColumn("upto", upto).where("upto > room")
            .groupBy("_source").agg(F.min(F.struct("bin", (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))
            .select("_source", F.col("cut.bin").alias("cut"), "cut.before")
        )

    def _ranked(self, rows: DataFrame, sources: DataFrame) -> DataFrame:
        whole, share = _times(self.most)
        joined = rows.join(sources, "_source").withColumn("favour", _favour(F.col("size"))).withColumn("whole", whole).withColumn("share", share)
        return joined.withColumn("rank", _rank()).withColumn("bin", F.floor(F.col("rank") * BINS).cast("int"))

    @staticmethod
    def _singles(ranked: DataFrame) -> DataFrame:
        """Documents decided one by one: those in the range where the target is met, and the closing ones."""
        order = Window.partitionBy("_source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
        edge = stored(ranked.where("bin = cut").withColumn("upto", F.col("before") + F.sum("size").over(order)))
        taken = edge.where("upto <= room")
        gaps = edge.groupBy("_source").agg(
            (F.max("room") - F.coalesce(F.max(F.when(F.col("upto") <= F.col("room"), F.col("upto"))), F.max("before"))).alias("gap")
        )
        columns = ["_source", "doc_id", "size", "rank"]
        left = ranked.where("bin > cut").select(columns).unionByName(edge.where("upto > room").select(columns))
        first = Window.partitionBy("_source").orderBy("rank", "doc_id")
        fitting = (
            left.join(gaps, "_source").where("size > 0 and size <= gap")
            .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= CLOSING)
        )
        start = F.expr("struct(0L as words, cast(array() as array<struct<size:bigint,nth:int,doc_id:bigint>>) as docs)")
        closing = fitting.groupBy("_source").agg(
            F.max("gap").alias("gap"), F.sort_array(F.collect_list(F.struct("size", "nth", "doc_id")), asc=False).alias("tried")
        ).select("_source", F.explode(F.aggregate("tried", start, lambda taken, doc: F.when(
            taken["words"] + doc["size"] <= F.col("gap"),
            F.struct((taken["words"] + doc["size"]).alias("words"), F.array_append(taken["docs"], doc).alias("docs")),
        ).otherwise(taken), lambda taken: taken["docs"])).alias("doc")).select("_source", "doc.doc_id", "doc.size")
        return taken.select("_source", "doc_id", "size").unionByName(closing)

    def copies(self, docs: DataFrame) -> DataFrame:
        """``docs`` (doc_id, source, size) with source_size, target and copies: how often the mix takes each row.

        Repeated rows and rows that share a doc_id are taken equally often. Documents that tie in rank go by doc_id.

        The tables joined here have one row per source and the documents decided one by one.
        """
        rows = self._ranked(_named(docs), self.sources.select("_source", "source_size", "target", "level", "cut"))
        singles = self.singles.withColumn("_single", F.lit(1))
        joined = rows.join(singles, (rows._source == singles._source) & rows.doc_id.eqNullSafe(singles.doc_id), "left").drop(
            singles.doc_id, singles._source)
        below = F.when((F.col("share") > 0) & (F.col("bin") < F.coalesce("cut", F.lit(BINS + 1))), 1).otherwise(0)
        copies = F.col("whole") + F.greatest(below, F.coalesce("_single", F.lit(0)))
        return joined.withColumn("copies", copies).drop(
            "whole", "share", "level", "favour", "cut", "rank", "bin", "_single", "_source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows repeated or left out, columns unchanged."""
    row = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("_row"))
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = Mix(sizes).copies(row).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def source_mix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return Mix(sizes).copies(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
