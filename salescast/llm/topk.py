"""Exact top-k inner products by a dual search over two cover trees.

Queries and data are both indexed by cover trees: a node has a centre, a radius
that covers its points, and children that cover them at half the radius. A pair of
nodes is skipped if centres and radii show that no data point there can beat
the worst k-th score of the query node. Data is indexed in blocks, one tree
each, and read once; queries are stored in blocks that every task reads in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.parts import store_blocks, with_blocks
from salescast.llm.vectors import is_finite, number_matrix, whole_numbers

#: Queries searched together, and data rows indexed by one tree.
QUERY_BLOCK = 8192
DATA_BLOCK = 8192
LEAF_POINTS = 32
_LEAST = np.iinfo(np.int64).min


@dataclass
class Node:
    """A node of a cover tree; only leaves hold points."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None) -> Node:
    """Cover tree over the rows ``points`` of ``vectors`` (default: all), which must not be empty.

    The first point is the centre and stays the centre of its own child.
    Children with few points are kept together in one leaf.
    """
    points = np.arange(len(vectors)) if points is None else points
    centre = vectors[points[0]]
    distance = np.linalg.norm(vectors[points] - centre, axis=1)
    node = Node(centre, float(distance.max()), points)
    if len(points) <= LEAF_POINTS or node.radius == 0:
        return node
    loose = []
    while len(points):
        near = distance <= node.radius / 2
        near[0] = True
        if near.sum() > LEAF_POINTS // 4:
            node.children.append(cover_tree(vectors, points[near]))
        else:
            loose.append(points[near])
        points = points[~near]
        if len(points):
            distance = np.linalg.norm(vectors[points] - vectors[points[0]], axis=1)
    if loose:
        rest = np.concatenate(loose)
        node.children += [Node(centre, node.radius, rest[at : at + 8 * LEAF_POINTS]) for at in range(0, len(rest), 8 * LEAF_POINTS)]
    node.points = np.zeros(0, np.int64)
    return node


class Best:
    """The k best (score, id) of every query so far: higher scores first, then smaller ids."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.scores = np.full((len(query_ids), k), _LEAST)
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.found = np.zeros(len(query_ids), np.int64)

    def worst(self, queries: np.ndarray) -> int:
        return int(self.scores[queries, -1].min())

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        n = self.found[query]
        scores, ids = np.concatenate([self.scores[query, :n], scores]), np.concatenate([self.ids[query, :n], ids])
        order = np.lexsort((ids, ~scores))[: self.k]
        self.found[query] = n = len(order)
        self.scores[query, :n], self.ids[query, :n] = scores[order], ids[order]


def _members(node: Node) -> np.ndarray:
    return np.concatenate([node.points, *map(_members, node.children)])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of ``a`` with all rows of ``b``."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return np.rint(a @ b.T).astype(np.int64)  # exact in floating point
    whole = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(whole, _LEAST + 1, np.iinfo(np.int64).max).astype(np.int64)


def dual_search(queries: np.ndarray, query_tree: Node, data: np.ndarray, ids: np.ndarray, data_tree: Node, best: Best) -> None:
    """Adds to ``best`` what the data tree has for the queries, except a query's own id."""
    members = {}
    waiting = [(query_tree, data_tree)]
    while waiting:
        q, d = waiting.pop()
        if id(q) not in members:
            members[id(q)] = _members(q)
        bound = float(q.centre @ d.centre) + q.radius * d.norm + d.radius * q.norm + q.radius * d.radius
        # The margin is far above the rounding error of the bound.
        if bound + 1 + 1e-9 * abs(bound) + 1e-9 * q.norm * d.norm < best.worst(members[id(q)]):
            continue
        if d.children and (not q.children or d.radius >= q.radius):
            waiting += [(q, x) for x in sorted(d.children, key=lambda x: float(q.centre @ x.centre))]
        elif q.children:
            waiting += [(x, d) for x in q.children]
        else:
            scores = _products(queries[q.points], data[d.points])
            hopeful = (scores >= best.scores[q.points, -1:]) & (ids[d.points] != best.query_ids[q.points, None])
            for row in np.flatnonzero(hopeful.any(axis=1)):
                best.add(q.points[row], scores[row][hopeful[row]], ids[d.points[hopeful[row]]])


def top_products(embeddings: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest integer inner products for each query.

    Both tables hold ``vec_id`` and ``embedding``, whose components x count as
    floor(1024 x). Vectors that are null, empty of ids, or hold a null or
    non-finite component take no part. A row with the query's own id is no
    candidate; repeated rows of ``embeddings`` count each. Ties go to the smaller
    id. Shorter vectors count as filled up with zeros.

    Equal rows of ``queries`` are searched once. Different vectors under one
    ``vec_id`` are queries of their own, each with its own ranks from 1 to ``k``.
    """

    def usable(df: DataFrame) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & is_finite("embedding")).select(F.col("vec_id").cast("long"), whole_numbers("embedding", 1024).alias("v"))

    def indexed(chunk: pa.Table) -> list[tuple[np.ndarray, np.ndarray, Node]]:
        vectors, ids = number_matrix(chunk["v"]).astype(float), np.asarray(chunk["vec_id"])
        parts = [slice(at, at + DATA_BLOCK) for at in range(0, len(ids), DATA_BLOCK)]
        return [(vectors[part], ids[part], cover_tree(vectors[part])) for part in parts]

    def search(chunk: list[tuple[np.ndarray, np.ndarray, Node]], _: int, block: pa.Table) -> Iterator[pa.RecordBatch]:
        # Components beyond the data's width meet zeros only.
        width = chunk[0][0].shape[1]
        vectors = number_matrix(block["v"], width)[:, :width].astype(float)
        tree, best = cover_tree(vectors), Best(np.asarray(block["vec_id"]), k)
        for data, ids, data_tree in chunk:
            dual_search(vectors, tree, data, ids, data_tree, best)
        query, place = np.nonzero(np.arange(k) < best.found[:, None])
        yield pa.record_batch(
            {"query": block["query"].combine_chunks().take(pa.array(query)), "query_id": pa.array(best.query_ids[query]), "vec_id": pa.array(best.ids[query, place]), "score": pa.array(best.scores[query, place])}
        )

    _, blocks = store_blocks(usable(queries), QUERY_BLOCK, "queries")
    found = with_blocks(usable(embeddings), blocks, indexed, search, "query long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding the 10 others with the highest inner product."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_products(embeddings, embeddings.where("vec_id % 100 = 0"))
