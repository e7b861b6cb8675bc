"""The skew-safe building blocks equal their plain single-window forms, also with one very hot key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from seatwise.operators.ranking import first_wins, one_row, previous_per_key, row_number_in_buckets


def _events(spark, n=4000):
    # Made-up rows: key 0 holds about a third of them.
    return spark.range(0, n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 17).alias("k"),
        ((F.col("id") * 7919) % 100003).alias("seq"),
        (F.col("id") % 5).alias("v"),
        (F.col("id") % 11).alias("d"),
    )


def test_previous_per_key_matches_lag(spark):
    df = _events(spark)
    got = previous_per_key(df, "k", "seq", ["v"], block=97, prefix="p_")
    w = Window.partitionBy("k").orderBy("seq")
    want = df.withColumn("p_v", F.lag("v").over(w)).withColumn("p_found", F.lag("seq").over(w).isNotNull())
    cols = ["k", "seq", "v", "d", "p_v", "p_found"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_row_number_in_buckets_matches_row_number(spark):
    df = _events(spark)
    order = [F.col("d").desc(), F.col("seq").desc()]
    got = row_number_in_buckets(df, ["k"], order, [(F.col("d"), True), (F.floor(F.col("seq") / 1000), True)], out="r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("int"))
    assert sorted(got.select("k", "seq", "r").collect()) == sorted(want.select("k", "seq", "r").collect())


def test_first_wins_marks_lowest_seq_per_key(spark):
    df = _events(spark)
    got = {(r["k"], r["seq"]) for r in first_wins(df, ["k"], "seq").where("wins").collect()}
    want = {(r["k"], r["m"]) for r in df.groupBy("k").agg(F.min("seq").alias("m")).collect()}
    assert got == want


def test_one_row_merges_without_join(spark):
    a = spark.range(10).agg(F.count("*").alias("n"))
    b = spark.range(5).agg(F.sum("id").alias("s"))
    assert one_row(a, b).collect()[0].asDict() == {"n": 10, "s": 10}
