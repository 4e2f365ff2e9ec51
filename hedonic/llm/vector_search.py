"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Trees are grown on a bounded sample: each node splits its vectors at the median of
their projections on the line between two of them. Every vector is then routed to
its leaf in each tree. A query searches all trees through one priority queue, which
opens the nodes that it lies deepest inside, or least far outside, until it has
``leaves`` leaves; their vectors are ranked by their exact cosines.

Vectors of one leaf are compared with its queries in blocks of bounded size, as
matrix products. Equal vectors are searched once and expand only in the result, so a
much repeated vector costs no more than another.

Odd rows: vectors that are null, zero or of another length than most, or
hold null or non-finite components, take no part; repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.session import cut_lineage

SAMPLE_SIZE = 8000
TREES, DEPTH, LEAST_LEAF = 16, 6, 8
LEAVES = 112
BLOCK = 8192


class Tree:
    """Nodes as arrays; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, rng: np.random.Generator):
        self.planes, self.cuts, self.children = [], [], []
        self._grow(sample, DEPTH, rng)
        self.planes, self.cuts = np.array(self.planes), np.array(self.cuts)

    def _grow(self, vectors: np.ndarray, depth: int, rng: np.random.Generator) -> int:
        node = len(self.cuts)
        plane, cut, inner = np.zeros(vectors.shape[1]), 0.0, depth > 0 and len(vectors) >= 2 * LEAST_LEAF
        if inner:
            one, other = vectors[rng.choice(len(vectors), 2, replace=False)]
            plane = one - other
            sides = vectors @ plane
            cut = float(np.median(sides))
            inner = bool((sides <= cut).any() and (sides > cut).any())
        self.planes.append(plane / (np.linalg.norm(plane) or 1))
        self.cuts.append(cut / (np.linalg.norm(plane) or 1))
        self.children.append(None)
        if inner:
            self.children[node] = (self._grow(vectors[sides <= cut], depth - 1, rng),
                                   self._grow(vectors[sides > cut], depth - 1, rng))
        return node

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at = np.zeros(len(vectors), np.int64)
        for node, children in enumerate(self.children):
            if children:
                here = np.flatnonzero(at == node)
                above = vectors[here] @ self.planes[node] > self.cuts[node]
                at[here] = np.where(above, children[1], children[0])
        return at


def search(forest: list[Tree], vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs that a query opens, best first, through one queue for all trees."""
    margins = [tree.planes @ vector - tree.cuts for tree in forest]
    queue, found = [(-np.inf, t, 0) for t in range(len(forest))], []
    while queue and len(found) < leaves:
        outside, t, node = heappop(queue)
        children = forest[t].children[node]
        if children is None:
            found.append((t, node))
            continue
        margin = margins[t][node]
        heappush(queue, (max(outside, margin), t, children[0]))
        heappush(queue, (max(outside, -margin), t, children[1]))
    return found


def _unit(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = batch["vector"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    far = (lengths < 1e-200) | (lengths > 1e200)  # squares that leave the range of numbers
    if far.any():
        vectors = np.where(far[:, None], vectors / np.abs(vectors).max(axis=1, keepdims=True), vectors)
        lengths = np.einsum("ij,ij->i", vectors, vectors)
    return vectors / np.sqrt(lengths)[:, None]


PLACED = "tree int, leaf int, block int, id long, is_query boolean, vector array<double>"


def _placed(forest: list[Tree], blocks: dict[tuple[int, int], int] | None = None, leaves: int = 0) -> Callable:
    """Rows of vectors at their leaves or, given the leaves' ``blocks``, of queries at all blocks of the leaves they open."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                unit, ids = _unit(part), part["id"].to_numpy()
                if blocks is None:
                    rows = [(i, t, leaf, 0) for t, tree in enumerate(forest) for i, leaf in enumerate(tree.route(unit))]
                else:
                    rows = [(i, t, leaf, b) for i, vector in enumerate(unit) for t, leaf in search(forest, vector, leaves)
                            for b in range(blocks.get((t, leaf), 0))]
                row, tree, leaf, block = np.array(rows, np.int64).reshape(-1, 4).T
                yield pa.record_batch([
                    pa.array(tree, pa.int32()), pa.array(leaf, pa.int32()), pa.array(block, pa.int32()), pa.array(ids[row]),
                    pa.array(np.full(len(row), blocks is not None)), part["vector"].take(pa.array(row))],
                    ["tree", "leaf", "block", "id", "is_query", "vector"])
    return run


def _ranked(count: int) -> Callable:
    """The nearest vectors of one block for each query that opens it."""
    def run(block: pa.Table) -> pa.Table:
        unit, ids = _unit(block), block["id"].to_numpy()
        asks = block["is_query"].to_numpy()
        scores = unit[asks] @ unit[~asks].T
        if scores.shape[1] > count:
            least = -np.partition(-scores, count - 1, axis=1)[:, count - 1:count]
            query, found = np.nonzero(scores >= least)
        else:
            query, found = np.nonzero(np.ones(scores.shape, bool))
        exact = np.einsum("ij,ij->i", unit[asks][query], unit[~asks][found])
        return pa.table({"query": ids[asks][query], "found": ids[~asks][found], "score": exact})
    return run


def nearest(vectors: DataFrame, is_query: Column, count: int = 5, leaves: int = LEAVES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` vectors found nearest to each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries
    among its rows. A row is never its own neighbour; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])
    usable = cut_lineage(usable)
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == widths.width)
    sample = _unit(usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_SIZE).select("vector").toArrow())
    rng = np.random.default_rng(7)
    forest = [Tree(sample, rng) for _ in range(TREES)]

    # Of equal vectors, the first stands for all; no more than count + 1 can be in a result.
    same = Window.partitionBy("vector").orderBy("vec_id")
    copies = cut_lineage(usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= count + 1)
                         .withColumn("id", F.min("vec_id").over(Window.partitionBy("vector"))))
    firsts = copies.where("copy = 1").select("id", "vector")
    queries = cut_lineage(usable.where("asks").join(firsts, "vector").select("vec_id", "id", "vector"))

    placed = cut_lineage(firsts.mapInArrow(_placed(forest), PLACED))
    # One row per leaf of the forest, so at most TREES * 2 ** DEPTH.
    blocks = {(r.tree, r.leaf): -(-r.n // BLOCK) for r in placed.groupBy("tree", "leaf").agg(F.count("*").alias("n")).collect()}
    sizes = spark.createDataFrame([(*leaf, n) for leaf, n in blocks.items()], "tree int, leaf int, blocks int")
    placed = placed.drop("block").join(F.broadcast(sizes), ["tree", "leaf"]).withColumn(
        "block", F.expr("int(pmod(id, blocks))")).drop("blocks")
    asked = queries.dropDuplicates(["id"]).select("id", "vector").mapInArrow(_placed(forest, blocks, leaves), PLACED)
    found = (placed.unionByName(asked).groupBy("tree", "leaf", "block")
             .applyInArrow(_ranked(count + 1), "query long, found long, score double")
             .groupBy("query", "found").agg(F.max("score").alias("score")))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    expanded = (found.join(copies.select(F.col("id").alias("found"), "vec_id"), "found")
                .withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).join(expanded, "query")
            .where("query_id != vec_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
