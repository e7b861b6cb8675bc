"""Exact k-means over integer vectors by Shallot search.

Each vector remembers its nearest and second-nearest centroid, an upper bound of the distance to the first and a
lower bound of the distance to all others. Where the bounds still part them, a round does not look at the vector
again. Otherwise the search measures both remembered centroids and starts from the closer one. It then goes
through that centroid's neighbours, nearest first: one that could be among the two nearest lies within a ball
around the start, whose radius is the sum of the two smallest distances found, so the ball shrinks as closer ones
turn up. The survivors are compared by squared distance in integers, so ties are real ties and go to the
smaller number. Bounds are whole numbers too, rounded to the safe side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.shared import in_small_batches, stored

#: Bounds count in this fraction of a unit.
FINE = 1024
#: Components may lie this far from zero, so that squared distances fit 64 bits.
LARGEST = 1 << 27
FAR = np.int64(1) << 60
STATE = "vec_id long, vector array<int>, cluster int, second int, upper long, lower long"


def _up(squared: np.ndarray) -> np.ndarray:
    return np.floor(np.sqrt(squared.astype(float)) * FINE).astype(np.int64) + 2


def _down(squared: np.ndarray) -> np.ndarray:
    return np.maximum(np.floor(np.sqrt(squared.astype(float)) * FINE).astype(np.int64) - 1, 0)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to the centroid in the same row, or to a single one."""
    apart = vectors.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """Centroids of one round, with each one's neighbours in order of distance."""

    def __init__(self, at: np.ndarray, moved: np.ndarray | None = None):
        self.at = at
        apart = np.array([squared_distances(at, c) for c in at])
        np.fill_diagonal(apart, -1)
        self.neighbours = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.gaps = _down(np.take_along_axis(apart, self.neighbours, axis=1))
        self.moved = np.zeros(len(at), np.int64) if moved is None else moved

    def assign(self, vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        """The four state columns after the centroids moved; those given are changed in place."""
        if len(self.at) == 1:
            return cluster, second, upper, lower
        farthest, other = np.argsort(-self.moved, kind="stable")[:2]
        upper += self.moved[cluster]
        lower -= np.where(cluster == farthest, self.moved[other], self.moved[farthest])
        open_ = np.flatnonzero(upper >= np.maximum(lower, self.gaps[cluster, 0] // 2))
        if open_.size:
            found = self._search(vectors[open_], cluster[open_], second[open_])
            for column, values in zip((cluster, second, upper, lower), found):
                column[open_] = values
        return cluster, second, upper, lower

    def _search(self, vectors: np.ndarray, one: np.ndarray, two: np.ndarray):
        best, next_ = squared_distances(vectors, self.at[one]), squared_distances(vectors, self.at[two])
        one, two, best, next_ = _closer_first(one, two, best, next_)
        start, radius = one.copy(), _up(best)
        for centre in np.unique(start):
            rows = np.flatnonzero(start == centre)
            for neighbour, gap in zip(self.neighbours[centre], self.gaps[centre]):
                rows = rows[gap <= radius[rows] + _up(next_[rows])]
                if not rows.size:
                    break
                new = rows[two[rows] != neighbour]
                distance = squared_distances(vectors[new], self.at[neighbour])
                nearer = (distance < next_[new]) | ((distance == next_[new]) & (neighbour < two[new]))
                at = new[nearer]
                two[at], next_[at] = neighbour, distance[nearer]
                one[at], two[at], best[at], next_[at] = _closer_first(one[at], two[at], best[at], next_[at])
        return one, two, _up(best), _down(next_)


def _closer_first(one, two, best, next_):
    swap = (next_ < best) | ((next_ == best) & (two < one))
    return np.where(swap, two, one), np.where(swap, one, two), np.where(swap, next_, best), np.where(swap, best, next_)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    if values.size and max(-int(values.min()), int(values.max())) > LARGEST:
        raise ValueError(f"a component is farther than {LARGEST} from zero")
    return values.reshape(len(column), -1)


def _assign(centroids: Centroids):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                state = [batch.column(i).to_numpy(zero_copy_only=False).copy() for i in range(2, 6)]
                state = centroids.assign(_matrix(batch.column(1)), *state)
                yield pa.record_batch([batch.column(0), batch.column(1), *map(pa.array, state)], batch.schema.names)
    return run


def _sums(clusters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(clusters, np.int64), None
        for batch in batches:
            if batch.num_rows:
                cluster, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1)).astype(np.int64)
                sums = np.zeros((clusters, vectors.shape[1]), np.int64) if sums is None else sums
                for c in np.unique(cluster):
                    sums[c] += vectors[cluster == c].sum(axis=0)
                count += np.bincount(cluster, minlength=clusters)
        if sums is not None:
            full = np.flatnonzero(count)
            places = np.arange(sums.shape[1])
            yield pa.record_batch(
                [pa.array(np.repeat(full, places.size).astype("i4")), pa.array(np.tile(places, full.size).astype("i4")),
                 pa.array(np.repeat(count[full], places.size)), pa.array(sums[full].ravel())],
                ["cluster", "place", "n", "total"],
            )
    return run


def _means(assigned: DataFrame, before: np.ndarray) -> np.ndarray:
    """Rounded-down mean of each cluster's vectors; an empty cluster keeps its centroid."""
    parts = assigned.select("cluster", "vector").mapInArrow(_sums(len(before)), "cluster int, place int, n long, total long")
    after = before.copy()
    total, n = F.sum(F.col("total").cast("decimal(38,0)")), F.sum(F.col("n").cast("decimal(38,0)"))
    for row in parts.groupBy("cluster", "place").agg(total.alias("total"), n.alias("n")).collect():
        after[row.cluster, row.place] = int(row.total) // int(row.n)
    return after


def whole_vectors(table: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, vector) with components floor(``scale`` * x), of embeddings with ``size`` finite components.

    Others, also NULL ones, are left out. Repeated rows and rows without an id stay.
    """
    x = F.col("embedding").cast("array<double>")
    sound = (F.size(x) == size) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.where(F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """Vectors with the smallest SHA-256 of ``seed:vec_id``: a sample that depends on the ids alone."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Assign each row of ``vectors`` (vec_id, vector) to one of at most ``clusters`` clusters.

    Returns (vec_id, cluster, distance), distance squared, and the centroids after ``rounds`` rounds. Ties go to
    the smaller number. Repeated rows count separately. With fewer vectors than clusters each vector starts one;
    without vectors, both results are empty. The driver holds nothing but the centroids.
    """
    vectors = stored(vectors)
    at = first_centroids(vectors, clusters, seed)
    if not len(at):
        return vectors.selectExpr("vec_id", "0 cluster", "0L distance"), at
    state = vectors.selectExpr("vec_id", "vector", "0 cluster", f"{min(1, len(at) - 1)} second", f"{FAR} upper", "0L lower")
    moved = None
    for turn in range(rounds + 1):
        state = in_small_batches(state, 10_000).mapInArrow(_assign(Centroids(at, moved)), STATE)
        if turn < rounds:
            state = stored(state)
            after = _means(state, at)
            at, moved = after, _up(squared_distances(after, at))
    return state.select("vec_id", "cluster", _distance(at)("vector", "cluster").alias("distance")), at


def _distance(at: np.ndarray):
    @F.arrow_udf("long")
    def distance(vector: pa.Array, cluster: pa.Array) -> pa.Array:
        return pa.array(squared_distances(_matrix(vector), at[cluster.to_numpy()]) if len(vector) else [], pa.int64())

    return distance


def embedding_clusters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, with the inertia of each cluster and of all."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 64, 64)
    found, at = cluster_vectors(vectors, 16, 3)
    found = stored(found)
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance")).scalar()
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(at.tolist())]
    about = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(about), "cluster").select(  # one row a centroid
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256")
