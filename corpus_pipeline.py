"""From raw documents to training sequences: the corpus operators as one pipeline.

Each stage gets what the one before it kept, as a table written in between. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.exact_dedup import drop_exact_copies
from seatwise.llm.mixing import mixed_documents
from seatwise.llm.packing import pack_documents
from seatwise.llm.quality import ACCEPTED, quality_score, train_quality
from seatwise.llm.shared import in_small_batches, stored
from seatwise.llm.simhash import drop_near_duplicates
from seatwise.llm.tokens import tokenizer_definition


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` accepts."""
    network = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return in_small_batches(docs).where(quality_score(F.col("text"), network) >= ACCEPTED)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_copies(in_small_batches(docs))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(in_small_batches(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their shares."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, placed in sequences."""
    return pack_documents(in_small_batches(docs), tokenizer_definition("word_bpe_49k.json"), 2)


STAGES = [
    ("quality", good_quality),
    ("exact copies", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; a failed run can be repeated from its start without leftovers counting."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
