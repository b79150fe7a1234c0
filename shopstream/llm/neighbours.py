"""Nearest neighbours of vectors, by a few stable random projections.

A projection onto ``PROJECTIONS`` Gaussian directions turns a distance d into
one whose square, divided by d squared, follows a chi-square law. So a row whose
projection lies far from the query's is unlikely to be near. Every row is
indexed: splits fitted on a bounded sample deal the projected rows out to cells,
cells of too many rows are cut into blocks, and each block is a kd-tree. A search
takes projected neighbours in order of distance and verifies them on the
original vectors, until the next one lies so far that a nearer row would have
shown up before it with probability ``CONFIDENCE``.

Queries first search the cell that they lie in. The distance found there bounds
their search of the others, most of which it rules out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.staging import checkpointed
from shopstream.llm.texts import read_documents

PROJECTIONS = 8
CONFIDENCE = 0.98
BLOCK_ROWS = 10_000
LEAF_ROWS = 50
#: The cell splits are fitted on this many rows at most; blocks take up what more cells would.
SAMPLE_ROWS = 20_000
MOST_CELLS = 1_024
QUERIES_PER_GROUP = 10_000
FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(p: float, degrees: int) -> float:
    """For an even number of degrees of freedom, by bisection of the closed form."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


REACH = chi_square_quantile(CONFIDENCE, PROJECTIONS)
#: Equal vectors may differ in the last digits of their projections.
SLACK = 1e-9


class Tree:
    """A kd-tree over projected points: its leaves as runs of rows, with their boxes."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        runs, leaves = [np.arange(len(points))], []
        while runs:
            rows = runs.pop()
            own = points[rows]
            spread = np.ptp(own, axis=0)
            if len(rows) <= leaf_rows or not spread.any():
                leaves.append(rows)
                continue
            order = np.argpartition(own[:, spread.argmax()], len(rows) // 2)
            runs += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        self.points, self.leaves = points, leaves
        self.low = np.array([points[rows].min(axis=0) for rows in leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in leaves])


def box_distances(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances from a point to boxes."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=-1)


def search(tree: Tree, vectors: np.ndarray, ids: np.ndarray, query_id: int, vector: np.ndarray, point: np.ndarray, k: int, bound: float):
    """The query's ``k`` nearest rows of one block, as ids and distances.
    ``bound``: a distance within which ``k`` rows are known already."""
    to_leaf = box_distances(tree.low, tree.high, point)
    order = np.argsort(to_leaf, kind="stable")
    near_ids, near = np.zeros(0, np.int64), np.zeros(0)
    waiting, apart = np.zeros(0, np.int64), np.zeros(0)
    at, step = 0, 1
    while True:
        rows = [tree.leaves[i] for i in order[at : at + step]]
        at, step = at + step, step * 2
        if rows:
            rows = np.concatenate(rows)
            rows = rows[ids[rows] != query_id]
            waiting = np.concatenate([waiting, rows])
            apart = np.concatenate([apart, ((tree.points[rows] - point) ** 2).sum(axis=1)])
        next_leaf = to_leaf[order[at]] if at < len(order) else np.inf
        reach = REACH * bound**2 + SLACK
        ready = (apart <= next_leaf) & (apart <= reach)
        rows = waiting[ready]
        waiting, apart = waiting[~ready], apart[~ready]
        near_ids = np.concatenate([near_ids, ids[rows]])
        near = np.concatenate([near, np.sqrt(((vectors[rows] - vector) ** 2).sum(axis=1))])
        best = np.lexsort((near_ids, near))[:k]
        near_ids, near = near_ids[best], near[best]
        if len(near) == k:
            bound = min(bound, near[-1])
        if next_leaf > REACH * bound**2 + SLACK or at >= len(order):
            left = waiting[apart <= min(reach, REACH * bound**2 + SLACK)]
            if len(left):
                near_ids = np.concatenate([near_ids, ids[left]])
                near = np.concatenate([near, np.sqrt(((vectors[left] - vector) ** 2).sum(axis=1))])
                best = np.lexsort((near_ids, near))[:k]
                near_ids, near = near_ids[best], near[best]
            return near_ids, near


def cell_splits(points: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Splits of a complete binary tree of cells: the axis and value of each inner node."""
    axes, values = np.zeros(cells, np.int64), np.zeros(cells)
    runs = {1: points}
    for node in range(1, cells):
        own = runs.pop(node)
        if len(own):
            axes[node] = np.ptp(own, axis=0).argmax()
            values[node] = np.median(own[:, axes[node]])
        right = own[:, axes[node]] > values[node]
        runs |= {2 * node: own[~right], 2 * node + 1: own[right]}
    return axes, values


def cells_of(points: np.ndarray, splits: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    axes, values = splits
    node = np.ones(len(points), np.int64)
    for _ in range(len(axes).bit_length() - 1):
        node = 2 * node + (points[np.arange(len(points)), axes[node]] > values[node])
    return node - len(axes)


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the rows that have a direction: not null, not zero,
    every component a finite number, and as many components as most rows have."""
    values = F.col(vector).cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), values.alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & ~bad & F.exists(values, lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding", seed: int = 7) -> DataFrame:
    """Each query's ``k`` nearest other rows by Euclidean distance.

    ``vectors`` has ``vec_id`` (unique) and an array column; ``is_query`` picks the
    queries among them. Returns ``query_id, rank`` (from 1), ``vec_id, score``
    (the distance), ties to the smaller ``vec_id``. A query has fewer rows only if
    there are fewer candidates. Rows that ``usable_vectors`` leaves out take no
    part. The search is approximate: it misses a true neighbour with a probability
    of at most 1 - ``CONFIDENCE``.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, vector)
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").collect()])
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    directions = np.random.default_rng(seed).standard_normal((sample.shape[1], PROJECTIONS))
    wanted = min(MOST_CELLS, len(sample) // 10 or 1, max(1, rows.count() // BLOCK_ROWS))
    splits = cell_splits(sample @ directions, 1 << (wanted.bit_length() - 1))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["vector"]) @ directions
                yield batch.assign(point=list(points), cell=cells_of(points, splits))

    placed = rows.mapInPandas(project, "vec_id long, vector array<double>, point array<double>, cell long")
    extent = [f(F.col("point")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max)) for i in range(PROJECTIONS)]
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), *extent).orderBy("cell").toPandas()
    low, high = (cells[[f"{n}{i}" for i in range(PROJECTIONS)]].to_numpy() for n in ("low", "high"))
    blocks = np.ceil(cells["n"].to_numpy() / BLOCK_ROWS).astype(int)
    names = cells["cell"].to_numpy()

    def route(home: bool):
        """Copies of the queries for each block that they have to search."""

        def copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for query_id, own, point, cell, bound in zip(batch["vec_id"], batch["vector"], batch["point"], batch["cell"], batch["bound"], strict=True):
                    if home:
                        to = np.flatnonzero(names == cell)
                    else:
                        to = np.flatnonzero((box_distances(low, high, point) <= REACH * bound**2 + SLACK) & (names != cell))
                    out += [(query_id, own, point, bound, int(names[c]), b) for c in to for b in range(blocks[c])]
                yield pd.DataFrame(out, columns=["query_id", "vector", "point", "bound", "cell", "block"])

        return copies

    def in_block(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(queries):
            ids, own = block["vec_id"].to_numpy(), np.stack(block["vector"])
            tree = Tree(np.stack(block["point"]))
            for query_id, vector, point, bound in zip(queries["query_id"], queries["vector"], queries["point"], queries["bound"], strict=True):
                near_ids, near = search(tree, own, ids, query_id, vector, point, k, bound)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": near_ids, "score": near}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    per_cell = F.create_map(*[F.lit(int(x)) for pair in zip(names, blocks, strict=True) for x in pair])
    dealt = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), per_cell[F.col("cell")]).cast("int"))

    def searched(queries: DataFrame, home: bool) -> DataFrame:
        routed = queries.mapInPandas(
            route(home), "query_id long, vector array<double>, point array<double>, bound double, cell long, block int"
        )
        groups = routed.groupBy("cell", "block").agg(F.ceil(F.count("*") / QUERIES_PER_GROUP).cast("int").alias("groups"))
        routed = routed.join(groups, ["cell", "block"]).withColumn("part", F.pmod(F.xxhash64("query_id"), "groups").cast("int"))
        to = groups.toDF("cell", "block", "copies")
        copied = dealt.join(to, ["cell", "block"]).withColumn("part", F.explode(F.expr("sequence(0, copies - 1)")))
        copied = copied.select(*[F.col(c).alias(f"own_{c}") for c in ("cell", "block", "part")], "vec_id", "vector", "point")
        own = copied.groupBy("own_cell", "own_block", "own_part")
        return own.cogroup(routed.groupBy("cell", "block", "part")).applyInPandas(in_block, FOUND)

    queries = placed.where(is_query)
    first = checkpointed(best(searched(queries.withColumn("bound", F.lit(float("inf"))), True), k))
    known = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    bounded = queries.join(known, "vec_id", "left").fillna(float("inf"), ["bound"])
    return best(searched(bounded, False).unionByName(first.drop("rank")), k)


def best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read_documents(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
