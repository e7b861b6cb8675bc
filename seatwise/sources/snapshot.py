"""Typed, lazy access to one snapshot of the ticketing tables.

``Snapshot(spark, path)`` reads ``<path>/<table>.parquet`` with the declared
schema, so Parquet filter pushdown and column pruning reach every scan.  A
snapshot can also be built from DataFrames (tests, derived states), and
``replace`` gives a new snapshot with some tables swapped, which is how jobs
chain: the output tables of one job become the input of the next.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from seatwise.sources.schemas import SCHEMAS


class Snapshot:
    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name!r} is not part of this snapshot")
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(f"{self.path.rstrip('/')}/{name}.parquet")
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        return name in self._frames or (self.path is not None and name in SCHEMAS)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self.table(name)
        except KeyError as exc:
            raise AttributeError(name) from exc

    def replace(self, **frames: DataFrame) -> "Snapshot":
        merged = dict(self._frames)
        merged.update(frames)
        return Snapshot(self.spark, self.path, merged)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Snapshot":
        return cls(spark, None, frames)
