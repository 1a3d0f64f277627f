"""Exact search for the highest inner products with a pivot-distance index.

Every vector belongs to its nearest pivot, at some distance from it. Sorted by pivot and distance,
the vectors are cut into blocks, so a block is a part of an annulus around one pivot. For a query q
and a vector x at distance r from pivot p, the triangle inequality bounds the score from above:

    |q - x| >= | |q - p| - r |   and   q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2

A query first searches the block where its own distance falls, which gives a k-th best score. Of
the other blocks, only those are searched whose bound reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.tables import read_corpus, stored

PIVOTS = 64
BLOCK_ROWS = 1024
SCALE = 1024
TOP = 10


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with components floor(SCALE * x).

    Rows without an id, without components or with a null or non-finite one are left out. Of rows
    that repeat an id, the one with the smallest vector counts.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col(id_col).isNotNull() & usable & (F.size(vector_col) > 0))
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; short ones end with zeros, which adds nothing to a product."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    x, p = vectors.astype(float), pivots.astype(float)
    squares = (x * x).sum(1)[:, None] + (p * p).sum(1) - 2 * x @ p.T
    return np.sqrt(np.maximum(squares, 0))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, exact as long as they fit 64 bits."""
    size = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if size < 2**53 else a @ b.T


def best_places(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, the smaller id first among equal ones."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _blocks(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Rows of up to BLOCK_ROWS vectors with one nearest pivot and similar distances from it.

    For every pivot a block has its vectors' least and greatest distance; `pivot` is the nearest.
    Equal vectors are spread by id, so a frequent one fills many blocks.
    """
    width = pivots.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = _distances(_matrix(batch["vector"], width), pivots)
            pivot = distance.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(pivot, pa.int32()), pa.array(distance[np.arange(len(pivot)), pivot])],
                ["id", "vector", "pivot", "distance"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            pivot = batch["pivot"].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(pivot)) + 1).tolist(), len(pivot)]
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                for at in range(begin, end, BLOCK_ROWS):
                    part = batch.slice(at, min(BLOCK_ROWS, end - at))
                    matrix = _matrix(part["vector"], width)
                    distance = _distances(matrix, pivots)
                    yield pa.RecordBatch.from_pylist([{
                        "block": shard << 32 | number, "pivot": int(pivot[at]), "near": distance.min(0).tolist(), "far": distance.max(0).tolist(),
                        "square": float((matrix.astype(float) ** 2).sum(1).max()), "ids": part["id"].to_numpy().tobytes(), "vectors": matrix.tobytes()}])
                    number += 1

    return (vectors.mapInArrow(assign, "id long, vector array<long>, pivot int, distance double")
            .repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
            .mapInArrow(pack, "block long, pivot long, near array<double>, far array<double>, square double, ids binary, vectors binary"))


def _search(pairs: DataFrame, queries: DataFrame, index: DataFrame, width: int, k: int) -> DataFrame:
    """(asked, query_id, vec_id, score): the k best of each block for the queries of each pair (asked, block)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                scores = products(*(np.frombuffer(row[c], np.int64).reshape(-1, width) for c in ("query_vectors", "vectors")))
                found = []
                for query, own in zip(query_ids, scores, strict=True):
                    others = np.flatnonzero(ids != query)
                    best = others[best_places(own[others], ids[others], k)]
                    found.append((np.full(len(best), row["asked"]), np.full(len(best), query), ids[best], own[best]))
                yield pa.RecordBatch.from_arrays([np.concatenate(c) for c in zip(*found, strict=True)], ["asked", "query_id", "vec_id", "score"])

    asked = queries.select(F.col("block").alias("asked"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    return (pairs.join(index.select("block", "ids", "vectors"), "block").join(asked, "asked")
            .select("asked", "query_ids", "query_vectors", "ids", "vectors")
            .mapInArrow(search, "asked long, query_id long, vec_id long, score long"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("asked", "query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def highest_products(rows: DataFrame, is_query: Column, k: int = TOP, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the k other rows with the highest scores.

    A score is the inner product of components floor(1024 * x); equal scores go to the smaller id.
    Rows with the query's own id are no candidates. Vectors with null or non-finite components take
    no part, and of vectors of different lengths the common components count.
    """
    vectors = stored(whole_vectors(rows, id_col, vector_col), "nearest")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect() or [{"vector": [0]}]
    pivots = _matrix(pa.array([row["vector"] for row in chosen], pa.list_(pa.int64())), width)
    index = stored(_blocks(vectors, pivots), "nearest")
    queries = stored(_blocks(vectors.where(is_query), pivots), "nearest")

    # The annuli where the queries themselves lie.
    asked = queries.select(F.col("block").alias("asked"), "pivot", F.col("near").alias("from"), F.col("far").alias("to"), F.col("square").alias("size"))
    places = index.select("block", "pivot", "near", "far", "square")
    place = F.col("pivot").cast("int") + 1
    own = (F.element_at("near", place) <= F.element_at("to", place)) & (F.element_at("far", place) >= F.element_at("from", place))
    first = stored(asked.join(places, "pivot").where(own).select("asked", "block"), "nearest")
    found = stored(_ranked(_search(first, queries, index, width, k), k), "nearest")

    # The others, as long as their bound reaches the lowest k-th score of the queries asked together.
    kth = (found.groupBy("asked", "query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score"))
           .groupBy("asked").agg(F.min("n").alias("n"), F.min("score").alias("least"), F.count(F.lit(1)).alias("queries")))
    gap = F.array_max(F.concat(F.zip_with("near", "to", lambda a, b: a - b), F.zip_with("from", "far", lambda a, b: a - b)))
    bound = (F.col("size") + F.col("square") - F.pow(F.greatest(gap, F.lit(0)), 2)) / 2 + 1
    complete = (F.col("n") >= k) & (F.col("queries") * 8 == F.col("bytes"))
    others = (asked.join(queries.select(F.col("block").alias("asked"), F.octet_length("ids").alias("bytes")), "asked").join(kth, "asked", "left")
              .crossJoin(places.drop("pivot")).where(~F.coalesce(complete, F.lit(False)) | (bound >= F.col("least")))
              .select("asked", "block").join(first, ["asked", "block"], "left_anti"))
    rest = _search(others, queries, index, width, k)
    return _ranked(found.drop("rank").unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return highest_products(read_corpus(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0)
