"""Compression of vectors to short codes, by Lloyd's method on cover trees.

Every component x becomes floor(steps * x), and each vector is cut into equal parts. For each part position a codebook is
learned: it starts as that part of the vectors with the smallest ids; each round assigns every part to its nearest entry
(ties: the lower index) and moves each entry to the floor of its parts' mean. The code of a vector is the index of the
nearest entry for each of its parts.

The parts are indexed once. Each batch of rows in a task gets one cover tree for each part position: a node covers its
points within its radius, its children split them into balls of half that radius whose centers lie further apart than
that, and each node knows the number and the sum of its points. The trees are written as a table that every round reads.
A whole subtree goes to the entry nearest to its center, if by the triangle inequality no other entry can be nearer to any
of its points: that is, if the second entry is further from the center by more than twice the radius. Only other nodes
are opened, and only the points of small nodes that stay open are compared with all entries, in whole numbers.

Rows whose vector is null or holds null, NaN or infinite components are left out. All codes need one vector length, which
is that of the smallest vec_id whose vector can be cut into equal parts. A vector of another length, or with a component
beyond ``vectors.LARGEST``, stays with null as its code and error. Equal vectors and rows that share a vec_id are all
kept and counted. An empty table gives an empty result. Other columns than vec_id, embedding and label are not read.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.llm.common import saved
from spark_defer.llm.vectors import embeddings, matrix, on_grid, usable

#: Nodes with no more points than this are not split.
LEAF = 16
#: Labels with at least this share of all rows are joined apart from the others; there can't be more than so many.
FREQUENT = 1000


def cover_trees(points: np.ndarray, part: np.ndarray) -> dict[str, np.ndarray]:
    """One cover tree for each number in ``part``, over the points (rows) that have it.

    Returns for each node its ``center``, ``radius`` squared, ``part``, ``parent`` (itself for a root), ``count`` and
    ``sums``, and for each point the smallest ``node`` that covers it. Parents stand before their children.
    """
    order = np.argsort(part, kind="stable")
    rows, owner = order, part[order]  # the points still to be covered, by owner, and what they belong to
    limit = np.full(int(part.max()) + 1, np.iinfo(np.int64).max) if len(part) else np.zeros(0, np.int64)
    node_of, nodes, made = np.zeros(len(points), np.int64), [], 0
    roots = True
    while len(rows):
        level = made
        while len(rows):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            group = np.cumsum(np.r_[False, owner[1:] != owner[:-1]])
            centers = points[rows[starts]]
            away = ((points[rows] - centers[group]) ** 2).sum(axis=1)
            near = away <= limit[owner]
            covered, own = rows[near], group[near]
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])  # each center covers itself, so no group is empty
            nodes.append({
                "center": centers, "radius": np.maximum.reduceat(away[near], first), "part": part[rows[starts]],
                "parent": made + np.arange(len(starts)) if roots else owner[starts],
                "count": np.diff(np.r_[first, len(own)]), "sums": np.add.reduceat(points[covered], first, axis=0)})
            node_of[covered] = made + own
            made += len(starts)
            rows, owner = rows[~near], owner[~near]
        roots = False
        new = {name: np.concatenate([n[name] for n in nodes]) for name in nodes[0]}
        nodes = [new]
        limit = new["radius"] // 4  # half the radius
        split = (np.arange(made) >= level) & (new["count"] > LEAF) & (new["radius"] > 0)
        rows = np.flatnonzero(split[node_of])
        rows = rows[np.argsort(node_of[rows], kind="stable")]
        owner = node_of[rows]
    return (nodes[0] if nodes else {}) | {"node": node_of}


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between all points and all entries."""
    total = np.zeros((len(points), len(entries)), np.int64)
    for x, y in zip(points.T, entries.T):
        total += (x[:, None] - y) ** 2
    return total


def settle(tree: dict[str, np.ndarray], codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, whether the node itself was decided) for each node: the entry of all its points, or -1 if they differ."""
    entry, decided = np.full(len(tree["count"]), -1), np.zeros(len(tree["count"]), bool)
    radius = np.sqrt(tree["radius"])
    start = 0
    while start < len(entry):
        # all nodes whose parents are known: those up to the first one whose parent stands in the same stretch
        parents = tree["parent"][start:]
        inner = np.flatnonzero((parents >= start) & (parents != np.arange(start, len(entry))))
        end = start + (int(inner[0]) if len(inner) else len(parents))
        here = np.arange(start, end)
        entry[here] = np.where(tree["parent"][here] == here, -1, entry[tree["parent"][here]])
        for part in range(len(codebooks)):
            asked = here[(entry[here] < 0) & (tree["part"][here] == part)]
            for some in np.array_split(asked, len(asked) // 20_000 + 1):
                away = distances(tree["center"][some], codebooks[part])
                nearest = away.argmin(axis=1)
                two = np.sqrt(np.partition(away, 1, axis=1)[:, :2]) if away.shape[1] > 1 else np.c_[np.sqrt(away), np.full(len(away), np.inf)]
                sure = (two[:, 1] - two[:, 0] > 2 * radius[some] + 1e-9 * (two[:, 0] + 1)) | (tree["radius"][some] == 0)
                entry[some[sure]], decided[some[sure]] = nearest[sure], True
        start = end
    return entry, decided


def compared(tree: dict[str, np.ndarray], entry: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points of undecided nodes and their nearest entries."""
    open_points = np.flatnonzero(entry[tree["node"]] < 0)
    part, found = tree["part"][tree["node"][open_points]], np.zeros(len(open_points), np.int64)
    for k in range(len(codebooks)):
        for some in np.array_split(np.flatnonzero(part == k), len(open_points) // 20_000 + 1):
            found[some] = distances(tree["points"][open_points[some]], codebooks[k]).argmin(axis=1)
    return open_points, found


def _indexed(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each batch: its (vec_id, label) rows and its cover trees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = matrix(batch.column("point"), np.int64)
            points = points.reshape(len(points) * parts, -1)  # the parts of one vector after the other
            tree = cover_trees(points, np.tile(np.arange(parts), len(batch)))
            file = io.BytesIO()
            np.savez(file, points=points.astype(np.int32), **tree)
            rows = batch.column("row")
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([file.getvalue()], pa.binary())],
                names=["rows", "trees"])

    return run


def _read(trees: pa.Scalar) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(trees.as_py())) as file:
        return {name: file[name].astype(np.int64) for name in file}


def _totals(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each task, the number and the sums of the parts of each codebook entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                tree = _read(trees)
                entry, decided = settle(tree, codebooks)
                whole = np.flatnonzero(decided)
                np.add.at(sums, (tree["part"][whole], entry[whole]), tree["sums"][whole])
                np.add.at(counts, (tree["part"][whole], entry[whole]), tree["count"][whole])
                rows, found = compared(tree, entry, codebooks)
                part = tree["part"][tree["node"][rows]]
                np.add.at(sums, (part, found), tree["points"][rows])
                np.add.at(counts, (part, found), 1)
        part, used = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(used, pa.int32()), "points": counts[part, used],
            "sums": pa.array(list(sums[part, used]), pa.list_(pa.int64()))})

    return run


def _coded(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = len(codebooks)
        for batch in batches:
            for rows, trees in zip(batch.column("rows"), batch.column("trees")):
                tree = _read(trees)
                entry, _ = settle(tree, codebooks)
                code = entry[tree["node"]]
                some, found = compared(tree, entry, codebooks)
                code[some] = found
                part = np.arange(len(code)) % parts
                error = ((tree["points"] - codebooks[part, code]) ** 2).sum(axis=1).reshape(-1, parts).sum(axis=1)
                text = code.astype(np.uint8).tobytes().hex()
                codes = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_pydict({"row": rows.values, "code": codes, "error": error})

    return run


def first_codebooks(points: DataFrame, entries: int, parts: int) -> np.ndarray:
    """For each part, an entry from each of the vectors with the smallest ids."""
    rows = points.orderBy(F.col("row.vec_id").asc_nulls_last(), "point").limit(entries).collect()
    found = np.array([row.point for row in rows], np.int64)
    return found.reshape(len(found), parts, -1).swapaxes(0, 1).copy()


def moved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the floor of the mean of its parts; one without parts stays."""
    found = trees.mapInArrow(_totals(codebooks), "part int, entry int, points long, sums array<long>")
    found = found.select("part", "entry", "points", F.posexplode("sums").alias("position", "sum"))
    found = found.groupBy("part", "entry", "position").agg(
        F.sum(F.col("sum").cast("decimal(38,0)")).alias("total"), F.sum("points").alias("points"))
    result = codebooks.copy()
    for row in found.collect():  # one row for each component of an entry
        result[row.part, row.entry, row.position] = int(row.total) // row.points
    return result


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add label_error, the error summed over all rows of equal label.

    Labels that hold many rows are few, so their sums are broadcast; the other labels are joined by a shuffle in which no
    label is large.
    """
    sums = coded.groupBy("label").agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error"), F.count("*").alias("rows"))
    sums = saved(sums, "label-errors")
    least = (sums.agg(F.sum("rows")).first()[0] or 0) / FREQUENT
    same = coded["label"].eqNullSafe(sums["label"])
    frequent, others = sums.where(F.col("rows") >= least), sums.where(F.col("rows") < least)
    large = coded.join(F.broadcast(frequent), same).select(coded["*"], "label_error")
    rest = coded.join(F.broadcast(frequent), same, "left_anti")
    return large.unionByName(rest.join(others, rest["label"].eqNullSafe(others["label"])).select(rest["*"], "label_error"))


def coded(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, steps: int = 256) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 for every usable vector of (vec_id, embedding, label).

    ``code`` has two hex digits for each part, so ``entries`` is 256 at most. The codebooks go to every task; their size is
    set by the parameters and the length of a vector.
    """
    kept = vectors.where(usable("embedding")).select(
        F.struct(F.col("vec_id").cast("long").alias("vec_id"), "label").alias("row"), F.size("embedding").alias("size"),
        on_grid("embedding", steps).alias("point"))
    kept = saved(kept, "points")
    fitting = kept.where(f"size % {parts} = 0 AND point IS NOT NULL")
    first = fitting.orderBy(F.col("row.vec_id").asc_nulls_last(), "size").select("size").first()
    size = first.size if first else 0
    points, digest = fitting.where(F.col("size") == size).select("row", "point"), None
    found = kept.where((F.col("size") != size) | F.col("point").isNull())
    found = found.select("row", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    if first:
        codebooks, row_type = first_codebooks(points, entries, parts), kept.schema["row"].dataType.simpleString()
        trees = saved(points.mapInArrow(_indexed(parts), f"rows array<{row_type}>, trees binary"), "trees")
        for _ in range(rounds):
            codebooks = moved(trees, codebooks)
        digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
        found = trees.mapInArrow(_coded(codebooks), f"row {row_type}, code string, error long").union(found)
    found = saved(found.select("row.*", "code", "error"), "codes")
    return with_label_errors(found).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of the embeddings table as a short code."""
    return coded(embeddings(spark, data_dir))
