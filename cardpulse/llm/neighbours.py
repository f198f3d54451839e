"""Nearest neighbours by lists of vectors and an adaptive dimension scan.

Vectors are dealt to the nearest of a few hundred centres.  A query visits the
lists nearest to it, as many as the wanted recall needs on a sample.  Within a
list, vectors are rotated at random and read in blocks of columns: after each
block a hypothesis test on the partial distance abandons the candidates that
are unlikely to come near enough.  Survivors are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.session import ship_package
from cardpulse.sources.tables import read_table

COLUMN_BLOCK = 16
#: The test's confidence: a distance estimated from d columns is trusted
#: within this many times 1/sqrt(d).
CONFIDENCE = 2.1


def usable(vector: Column) -> Column:
    """Vectors with finite components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T


@dataclass
class Lists:
    """Centres of the lists, how many of them a query visits, a rotation."""

    centres: np.ndarray
    visits: int
    rotation: np.ndarray

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Lists of each vector, nearest first."""
        return np.argsort(squared_distances(vectors, self.centres), axis=1, kind="stable")


def fit_lists(sample: np.ndarray, lists: int, recall: float, k: int, rounds: int = 8) -> Lists:
    """Centres by k-means on a sample, and the visits that find ``recall`` of
    the sample's own nearest neighbours."""
    rng = np.random.default_rng(0)
    different = np.unique(sample, axis=0)
    centres = different[rng.permutation(len(different))[:lists]]
    for _ in range(rounds):
        own = squared_distances(sample, centres).argmin(1)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, sample)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    own = squared_distances(sample, centres).argmin(1)
    asked = rng.permutation(len(sample))[:500]
    far = squared_distances(sample[asked], sample)
    far[np.arange(len(asked)), asked] = np.inf
    near = np.argpartition(far, min(k, len(sample)) - 1, axis=1)[:, :k]
    order = np.argsort(squared_distances(sample[asked], centres), axis=1)
    rank = np.argsort(order, axis=1)
    needed = np.sort(np.take_along_axis(rank, own[near], 1).ravel())
    visits = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    return Lists(centres, visits, rotation)


def scan(query: np.ndarray, vectors: np.ndarray, turned_query: np.ndarray, turned: np.ndarray,
         ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``vectors`` to one query, as (ids, distances),
    without the query's ``own`` id.

    Works in blocks of rows, so the bound set by earlier rows abandons later
    ones after a few columns.
    """
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    size = turned.shape[1]
    for first in range(0, len(ids), 2048):
        left = first + np.flatnonzero(ids[first:first + 2048] != own)
        if len(best) == k:
            partial = np.zeros(len(left))
            for column in range(0, size, COLUMN_BLOCK):
                to = min(column + COLUMN_BLOCK, size)
                partial += ((turned[left, column:to] - turned_query[column:to]) ** 2).sum(1)
                # Slack for rounding, so that ties with the bound survive.
                trust = (1 + CONFIDENCE / np.sqrt(to)) ** 2 if to < size else 1 + 1e-9
                stays = partial * size / to <= best[-1] ** 2 * trust + 1e-12
                left, partial = left[stays], partial[stays]
        exact = np.sqrt(((vectors[left] - query) ** 2).sum(1))
        best, best_ids = np.concatenate([best, exact]), np.concatenate([best_ids, ids[left]])
        order = np.lexsort((best_ids, best))[:k]
        best, best_ids = best[order], best_ids[order]
    return best_ids, best


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.95,
    sample_rows: int = 16000, list_rows: int = 1000, most_lists: int = 1024, slice_rows: int = 20000,
) -> DataFrame:
    """The ``k`` nearest other vectors of every query row.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score, the Euclidean distance in double precision; ties go to
    the smaller vec_id.  A query never finds rows of its own vec_id.

    Centres are fitted on ``sample_rows`` vectors, every vector is indexed.
    Lists have about ``list_rows`` vectors until there are ``most_lists``;
    a list beyond ``slice_rows`` is searched in slices.  Vectors that are null,
    zero, not finite or not of the commonest length take no part, nor do rows
    without a vec_id; of rows with equal vec_id the smallest vector counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    answer = "query_id long, vec_id long, score double"
    good = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"),
    ).filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    good = good.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query"))
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.filter(F.size("embedding") == sizes["size"])
    chosen = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    sample = matrix(chosen.column(0).combine_chunks())
    lists = fit_lists(sample, min(most_lists, max(1, sizes["count"] // list_rows)), recall, k)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = lists.order(matrix(batch.column("embedding")))[:, 0] if len(batch) else []
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(own, pa.int32())], names=[*batch.schema.names, "list"]
            )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = lists.order(matrix(batch.column("embedding"))) if len(batch) else np.zeros((0, 1), int)
            seen = np.cumsum(rows_of[order], axis=1)
            enough = np.maximum(lists.visits, (seen < k + 1).sum(1) + 1)
            visited = [row[:n].tolist() for row, n in zip(order, enough)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("embedding"), pa.array(visited, pa.list_(pa.int32()))],
                names=["query_id", "query", "lists"],
            )

    dealt = good.mapInArrow(deal, "vec_id long, embedding array<double>, is_query boolean, list int")
    counts = {r["list"]: r["count"] for r in dealt.groupBy("list").count().collect()}  # a row per list
    rows_of = np.array([counts.get(i, 0) for i in range(len(lists.centres))])
    slices = F.array(*[F.lit(int(-(-n // slice_rows)) or 1) for n in rows_of])
    candidates = dealt.select(
        "vec_id", "embedding", "list",
        F.pmod(F.xxhash64("vec_id"), F.get(slices, F.col("list"))).cast("int").alias("slice"),
    )
    queries = (
        good.filter("is_query").mapInArrow(visit, "query_id long, query array<double>, lists array<int>")
        .select("query_id", "query", F.explode("lists").alias("list"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.get(slices, F.col("list")) - 1)))
    )

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            ids = held["vec_id"].to_numpy()
            rows = matrix(held["embedding"].combine_chunks())
            turned = rows @ lists.rotation
            points = matrix(asked["query"].combine_chunks())
            for query_id, point, turned_point in zip(asked["query_id"].to_pylist(), points, points @ lists.rotation):
                near, far = scan(point, rows, turned_point, turned, ids, query_id, k)
                found.append((np.full(len(near), query_id), near, far))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table({
            "query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
            "score": pa.array(columns[2], pa.float64()),
        })

    found = (
        queries.groupBy("list", "slice").cogroup(candidates.groupBy("list", "slice"))
        .applyInArrow(search, answer)
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
