"""Tables that micro-batches add to, where all rows of a batch become visible together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


class BatchTables:
    """Tables under ``root``, each with a folder for every batch.

    A batch is listed once all its folders are complete, with a mark of its own, such as the last position it read.
    Rows of unlisted batches are never read. A batch that is replayed after a failure writes its folders again; one
    that was listed before is left alone.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        spark.createDataFrame([], "mark long, batch long").write.mode("ignore").partitionBy("batch").parquet(f"{self.root}/listed")

    def last(self) -> Row | None:
        """(batch, mark) of the last listed batch."""
        listed = self.spark.read.schema("mark long, batch long").parquet(f"{self.root}/listed")
        return listed.orderBy(F.desc("batch")).first()

    def write(self, batch: int, mark: int | None, **tables: DataFrame) -> None:
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch}")
        self.spark.createDataFrame([(mark,)], "mark long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/listed/batch={batch}")

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Rows of all listed batches, with the column ``batch``."""
        fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
        last, whole = self.last(), StructType([*fields]).add("batch", LongType())
        if last is None:
            return self.spark.createDataFrame([], whole)
        return self.spark.read.schema(whole).parquet(f"{self.root}/{name}").where(F.col("batch") <= last.batch)
