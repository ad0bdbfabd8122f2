"""Nearest vectors by inner product, found in one vantage-point tree per shard of the table.

Each task cuts its rows into shards. A shard is searched as if every vector x had one more component that gives all its
vectors the length L of the longest one, and every query q a zero there. The squared distance is then |q|^2 + L^2 - 2 q.x,
so the nearest vector is the one with the largest inner product. The tree splits the vectors at each node by their distance
to a vantage point, and knows the least and largest distance on both sides. By the triangle inequality, a side whose
distances lie between a and b holds nothing nearer to a query at distance d than max(a - d, d - b).

A query first searches the leaf with the smallest such bound, then all leaves whose bound, times ``factor``, is not above
the distance of its k-th neighbour so far. A factor of 1 gives the exact result; a larger one skips more leaves and may
miss neighbours. Queries travel in blocks, so that a task holds one block and one shard at a time, and only the k best rows
of each block in each shard go on to the final ranking.

Vectors that are null, zero, empty, or hold null, NaN or infinite components take no part. Vectors of different lengths
don't meet. Equal scores rank by the smaller vec_id. Of equal vectors in a shard only the k + 1 smallest ids can be among
the k nearest, so the others are not indexed. Rows that share a vec_id are candidates one by one, but make one query, with
the smallest of their vectors, and are not candidates for it; rows with a null vec_id take no part. An empty table gives an
empty result. Other columns than vec_id and embedding are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_defer.llm.common import saved
from spark_defer.llm.vectors import embeddings, matrix, usable

#: Vectors in a shard, queries in a block, and vectors in a leaf of a tree, at most.
SHARD, BLOCK, LEAF = 16_384, 2_048, 512
#: Computed bounds and scores may be off by this share of the lengths involved.
ROUNDING = 1e-9


def vantage_tree(rows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float, float]]]:
    """The order that puts each leaf's rows side by side, and the nodes below the root.

    A node is (vantage point as a row number, first place, end, least distance, largest distance from the vantage point of
    its parent); children follow their parents.
    """
    lengths = (rows**2).sum(axis=1)
    extra = np.sqrt(np.maximum(lengths.max() - lengths, 0))
    order, nodes, todo = np.arange(len(rows)), [], [(0, len(rows))]
    while todo:
        start, end = todo.pop(0)
        if end - start <= LEAF:
            continue
        own, vantage = order[start:end], order[start]
        away = np.sqrt(((rows[own] - rows[vantage]) ** 2).sum(axis=1) + (extra[own] - extra[vantage]) ** 2)
        middle = (end - start) // 2
        places = np.argpartition(away, middle)
        order[start:end], away = own[places], away[places]
        for low, high in ((0, middle), (middle, end - start)):
            nodes.append((int(vantage), start + low, start + high, float(away[low:high].min()), float(away[low:high].max())))
            todo.append((start + low, start + high))
    return order, nodes


def leaf_bounds(queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """(first place and end of each leaf, for each query the least distance that a vector of the leaf can have)."""
    if not len(nodes):
        return np.array([[0, len(rows)]]), np.zeros((len(queries), 1))
    vantage, starts, ends = nodes[:, 0].astype(int), nodes[:, 1].astype(int), nodes[:, 2].astype(int)
    reach = (queries**2).sum(axis=1)[:, None] + longest**2
    away = np.sqrt(np.maximum(reach - 2 * queries @ rows[vantage].T, 0))
    bounds = np.maximum(np.maximum(nodes[:, 3] - away, away - nodes[:, 4]) - ROUNDING * np.sqrt(reach), 0)
    span = {(int(a), int(b)): i for i, (a, b) in enumerate(zip(starts, ends))}
    inner = {}
    for i, (a, b) in enumerate(zip(starts, ends)):  # both children of a node stand side by side
        if i % 2 == 0:
            inner[span.get((int(a), int(ends[i + 1])))] = i
    for parent, child in inner.items():
        if parent is not None:
            bounds[:, child : child + 2] = np.maximum(bounds[:, child : child + 2], bounds[:, [parent]])
    leaves = np.array([i for i in range(len(nodes)) if i not in inner])
    return np.c_[starts, ends][leaves], bounds[:, leaves]


class Best:
    """The k best (score, id) of each query, best first."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.own, self.k = queries, ids, k
        self.score = np.full((len(ids), k), -np.inf)
        self.id = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, asked: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> None:
        """Let some queries see some vectors."""
        score = self.queries[asked] @ rows.T
        score[self.own[asked][:, None] == ids] = -np.inf
        least = self.score[asked, -1]
        if len(ids) > self.k and (least == -np.inf).any():  # later on, few vectors pass anyway
            least = np.maximum(least, np.partition(score, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
        margin = ROUNDING * np.linalg.norm(self.queries[asked], axis=1) * np.linalg.norm(rows, axis=1).max()
        query, row = np.nonzero(score >= np.maximum(least - margin, np.finfo(float).min)[:, None])
        # equal vectors must get equal scores, which a matrix product does not promise
        exact = (self.queries[asked[query]] * rows[row]).sum(axis=1)
        query = np.r_[query, np.repeat(np.arange(len(asked)), self.k)]
        exact, found = np.r_[exact, self.score[asked].ravel()], np.r_[ids[row], self.id[asked].ravel()]
        order = np.lexsort((found, -exact, query))
        first = np.searchsorted(query[order], np.arange(len(asked)))
        kept = order[first[:, None] + np.arange(self.k)]
        self.score[asked], self.id[asked] = exact[kept], found[kept]


def search(best: Best, rows: np.ndarray, ids: np.ndarray, nodes: np.ndarray, factor: float) -> None:
    """Let all queries search one shard."""
    longest = float(np.linalg.norm(rows, axis=1).max())
    leaves, bounds = leaf_bounds(best.queries, rows, nodes, longest)
    reach = (best.queries**2).sum(axis=1) + longest**2
    first = bounds.argmin(axis=1)
    for closest in (True, False):
        for leaf, (start, end) in enumerate(leaves):
            if closest:
                asked = np.flatnonzero(first == leaf)
            else:
                furthest = np.sqrt(np.maximum(reach - 2 * best.score[:, -1], 0)) + ROUNDING * np.sqrt(reach)
                asked = np.flatnonzero((first != leaf) & (bounds[:, leaf] * factor <= furthest))
            if len(asked):
                best.add(asked, rows[start:end], ids[start:end])


def _shards(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shards of the vectors of a task: ids, rows in the order of the tree's leaves, and the tree."""

    def shard(ids: np.ndarray, rows: np.ndarray) -> dict[str, object]:
        rows = rows + 0.0  # no negative zeros
        order = np.lexsort((ids, *rows.T))
        ids, rows = ids[order], rows[order]
        changes = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)])
        copies = np.arange(len(ids)) - np.repeat(changes, np.diff(np.r_[changes, len(ids)]))
        kept = np.flatnonzero(copies <= k)
        kept = kept[np.argsort(ids[kept], kind="stable")]  # so that the first vantage points are arbitrary ones
        ids, rows = ids[kept], rows[kept]
        order, nodes = vantage_tree(rows.astype(float))
        place = np.argsort(order)
        nodes = np.array([(place[v], *rest) for v, *rest in nodes], float).reshape(-1, 5)
        return {"size": rows.shape[1], "ids": ids[order].tobytes(), "rows": rows[order].tobytes(), "nodes": nodes.tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def made(size: int) -> pa.RecordBatch:
            ids, rows = map(np.concatenate, zip(*held.pop(size)))
            return pa.RecordBatch.from_pylist([shard(ids, rows)], pa.schema(
                {"size": pa.int32(), "ids": pa.binary(), "rows": pa.binary(), "nodes": pa.binary()}))

        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                some = batch.take(pa.array(np.flatnonzero(lengths == size)))
                ids, rows = some.column("vec_id").to_numpy(), matrix(some.column("embedding"))
                for start in range(0, len(ids), SHARD):
                    held.setdefault(size, []).append((ids[start : start + SHARD], rows[start : start + SHARD]))
                    if sum(len(i) for i, _ in held[size]) >= SHARD:
                        yield made(size)
        for size in list(held):
            yield made(size)

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Queries of one length in blocks."""
    for batch in batches:
        lengths = batch.column("embedding").value_lengths().to_numpy()
        for size in np.unique(lengths).tolist():
            places = np.flatnonzero(lengths == size)
            for start in range(0, len(places), BLOCK):
                some = batch.take(pa.array(places[start : start + BLOCK]))
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array([size], pa.int32()), "queries": [some.column("vec_id").to_numpy().tobytes()],
                    "vectors": [matrix(some.column("embedding"), float).tobytes()]})


def _searched(k: int, factor: float, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                size, queries, vectors, ids, rows, nodes = (
                    batch.column(name)[i].as_py() for name in ("size", "queries", "vectors", "ids", "rows", "nodes"))
                best = Best(np.frombuffer(vectors).reshape(-1, size), np.frombuffer(queries, np.int64), k)
                rows = np.frombuffer(rows, kind).reshape(-1, size).astype(float)
                search(best, rows, np.frombuffer(ids, np.int64), np.frombuffer(nodes).reshape(-1, 5), factor)
                query, place = np.nonzero(best.score > -np.inf)
                yield pa.RecordBatch.from_pydict({
                    "query_id": best.own[query], "vec_id": best.id[query, place], "score": best.score[query, place]})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 2.0) -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors nearest to each query. Both tables have vec_id and embedding."""
    kind = {"float": "f4", "double": "f8"}[vectors.schema["embedding"].dataType.elementType.typeName()]

    def taking_part(table: DataFrame) -> DataFrame:
        rows = table.where(usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")

    shards = saved(taking_part(vectors).mapInArrow(_shards(k), "size int, ids binary, rows binary, nodes binary"), "shards")
    asked = taking_part(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = saved(asked.mapInArrow(_blocks, "size int, queries binary, vectors binary"), "queries")
    # every block goes to every group, and every shard to one, so that each block meets each shard once
    groups = max(1, shards.count())
    key = F.pmod(F.xxhash64("ids"), F.lit(groups))
    pairs = blocks.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    pairs = pairs.join(shards.withColumn("group", key), ["size", "group"])
    found = pairs.mapInArrow(_searched(k, factor, kind), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the embeddings table."""
    vectors = embeddings(spark, data_dir)
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
