"""Hard negatives: vectors of another label that are near an anchor, but clearly less near than a positive.

Each task puts its vectors into a tree that splits every node by several of its
own points: a vector goes to the nearest one, and each point keeps the smallest
and largest distance to every sibling's vectors. A search asks for inner
products in a window. All vectors are lifted to one length by an extra
component, so that the window is a ring of distances around the anchor, and a
sibling whose range from some split point can't meet the ring is left out with
all below it. Leaves are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.common import staged
from tablesync.llm.neighbours import finite, leading, matrix, same_width, search_all
from tablesync.sinks.workspace import Workspace

SPLIT_POINTS, LEAF = 12, 512
#: Distances are rounded, so a range this much beyond the ring (relative to the longest distance) still counts.
SLACK = 1e-9
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
#: Inner products beyond this are reported as this.
LIMIT = 2.0 ** 62


@dataclass
class Node:
    """Rows of a leaf, or split points with their children and the ranges of distances from each point to each child."""

    rows: np.ndarray
    points: np.ndarray | None = None
    children: list["Node"] | None = None
    least: np.ndarray | None = None
    most: np.ndarray | None = None


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    """Vectors in a multiway tree; ``search`` finds the highest inner products within windows."""

    def __init__(self, vectors: np.ndarray, *, points: int = SPLIT_POINTS, leaf: int = LEAF):
        squares = (vectors * vectors).sum(axis=1)
        self.longest = squares.max(initial=0)
        self.vectors, self.points, self.leaf = vectors, points, leaf
        self.lifted = np.column_stack([vectors, np.sqrt(self.longest - squares)])
        self.root = self.node(np.arange(len(vectors)))

    def node(self, rows: np.ndarray) -> Node:
        if len(rows) <= self.leaf:
            return Node(rows)
        chosen = [0]  # then always the row farthest from all points so far
        away = distances(self.lifted[rows], self.lifted[rows[:1]])
        while len(chosen) < self.points:
            chosen.append(int(away.min(axis=1).argmax()))
            away = np.column_stack([away, distances(self.lifted[rows], self.lifted[rows[chosen[-1:]]])])
        nearest = away.argmin(axis=1)
        members = [np.flatnonzero(nearest == i) for i in range(self.points)]
        members = [m for m in members if len(m)]
        if len(members) == 1:  # all rows alike
            return Node(rows)
        return Node(rows, self.lifted[rows[chosen]], [self.node(rows[m]) for m in members],
                    np.stack([away[m].min(axis=0) for m in members]), np.stack([away[m].max(axis=0) for m in members]))

    def search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, fits, ident: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and score of each query's ``k`` best rows with ``low <= score <= high`` that ``fits(queries, rows)`` accepts."""
        low, full = low.astype(np.float64), np.zeros(len(queries), np.int64)
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        reach = (queries * queries).sum(axis=1) + self.longest
        query, row, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        work = [(self.root, np.arange(len(queries)))]
        while work:
            node, asked = work.pop()
            if node.children:
                slack = SLACK * np.sqrt(4 * self.longest + reach[asked])[:, None]
                inner = np.sqrt(np.maximum(reach[asked] - 2 * high[asked], 0))[:, None] - slack
                outer = np.sqrt(np.maximum(reach[asked] - 2 * low[asked], 0))[:, None] + slack
                away = distances(lifted[asked], node.points)
                for child, least, most in zip(node.children, node.least, node.most):
                    open_ = ((away - most <= outer) & (least - away <= outer) & (away + most >= inner)).all(axis=1)
                    if open_.any():
                        work.append((child, asked[open_]))
                continue
            product = queries[asked] @ self.vectors[node.rows].T
            i, j = np.nonzero((product >= low[asked][:, None]) & (product <= high[asked][:, None])
                              & fits(asked, node.rows))
            query, row = np.append(query, asked[i]), np.append(row, node.rows[j])
            score = np.append(score, product[i, j])
            best = leading(query, score, ident[row], k)
            query, row, score = query[best], row[best], score[best]
            # A query with k results needs no lower scores than its last one.
            full[:] = 0
            np.add.at(full, query, 1)
            last = np.full(len(queries), np.inf)
            np.minimum.at(last, query, score)
            low = np.where(full == k, np.maximum(low, last), low)
        return query, row, score


def best_in_window(rows: DataFrame, requests: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each of ``requests`` the ``k`` best ``rows`` whose inner product is from ``low`` to ``high``, with their ``rank``.

    Only rows of the request's own label are found, or only rows of others; never the anchor itself.
    """
    def search(part: pa.Table, block: pa.Table) -> pa.Table:
        out = {name: np.empty(0, np.int64) for name in (field.split()[0] for field in FOUND.split(", "))}
        if len(part) and len(block):
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            anchors, own = block["anchor_id"].to_numpy(), block["label"].to_numpy()
            stored, asked = same_width(matrix(part["vector"]), matrix(block["vector"]))

            def fits(queries: np.ndarray, found: np.ndarray) -> np.ndarray:
                alike = own[queries][:, None] == labels[found]
                return (alike == same_label) & (anchors[queries][:, None] != ids[found])

            query, row, score = Tree(stored).search(asked, block["low"].to_numpy(), block["high"].to_numpy(), fits, ids, k)
            values = (anchors[query], block["positive_id"].to_numpy()[query], block["positive_score"].to_numpy()[query],
                      ids[row], np.clip(score, -LIMIT, LIMIT).astype(np.int64))
            out = dict(zip(out, values))
        return pa.table(out)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return search_all(rows, requests, search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, workspace: Workspace, *, scale: int = 256,
                        positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95) -> DataFrame:
    """The best negatives of every anchor and positive: both ids and scores, and ``rank`` from 1.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` names
    ``vec_id`` of some of them. Components count as ``floor(scale * x)``, so
    inner products are whole numbers, exact below 2^53. An anchor's positives
    are the highest-scoring others of its label. Its negatives have another
    label and score from ``least_percent`` to ``most_percent`` of the positive.
    Ties go to the smaller id.

    Rows with a NULL id or label, or a vector that is NULL or holds a NULL or
    non-finite component, take no part; shorter vectors count as filled up with
    zeros, and a repeated row counts once. Without positives or fitting
    negatives an anchor has fewer rows or none.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = staged(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        whole.alias("vector")).distinct(), workspace, "vectors")
    chosen = staged(rows.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi"),
                    workspace, "anchors")
    none, unbounded = F.lit(0).cast("long"), float("inf")
    wanted = chosen.select(F.col("vec_id").alias("anchor_id"), "label", "vector", none.alias("positive_id"),
                           none.alias("positive_score"), F.lit(-unbounded).alias("low"), F.lit(unbounded).alias("high"))
    found = staged(best_in_window(rows, wanted, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), workspace, "positives")
    percent = F.col("positive_score").cast("decimal(38,0)")
    windows = found.join(chosen.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "anchor_id", "label", "vector", "positive_id", "positive_score",
        F.ceil(percent * least_percent / 100).cast("double").alias("low"),
        F.floor(percent * most_percent / 100).cast("double").alias("high")).where("low <= high")
    return best_in_window(rows, staged(windows, workspace, "windows"), negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
