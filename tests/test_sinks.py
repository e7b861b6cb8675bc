import os

import pytest
from pyspark.sql import functions as F
from seatwise.sources.sinks import materialize


def test_rows_computed_once_take_little_disk(spark):
    def size() -> int:
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(spark.conf.get("spark.checkpoint.dir")) for f in files)

    before = size()
    rows = materialize(spark.range(200_000).select("id", F.lit("Reserved").alias("status"), F.lit("Pending").alias("payment_status")))
    assert size() - before < 10 * 200_000
    assert rows.where("status = 'Reserved' and payment_status = 'Pending'").agg(F.sum("id")).first()[0] == sum(range(200_000))
