"""Approximate nearest neighbours by a forest of sorted hash strings.

Each tree gives every vector a long string of bits, the sides of random
hyperplanes that it lies on, and keeps the strings sorted. Vectors that share a
prefix with a query are then neighbours in the array. A query descends every
tree to its longest match, then ascends all trees together, one bit at a time,
which brings in more candidates at each step.

It stops as soon as a vector nearer than the worst result so far would have
shown up in some tree with the wanted probability. So near copies cost a few
candidates, and vectors without near neighbours cost many, at any table size.
Queries with a common prefix meet the same rows, so they are compared together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.common import staged
from tablesync.llm.neighbours import finite, leading, matrix, same_width, search_all
from tablesync.sinks.workspace import Workspace

TREES, BITS = 40, 32
#: Chance that a vector as near as the last result is among the candidates.
CERTAINTY = 0.9
#: Chance at which a query skips the other trees, as among almost equal vectors.
SURE = 0.9999
#: Rows that a query meets in each tree, on average, before its first comparison.
FIRST_ROWS = 256
#: Components of the vectors that one task holds, cosines and pairs held at once, and the error of a rough cosine.
COMPONENTS, COSINES, MANY_PAIRS, ROUNDING = 1 << 21, 1_000_000, 50_000, 1e-5
FOUND = "query_id long, vec_id long, score double"


class Forest:
    """Sorted hash strings of the ``stored`` vectors in every tree."""

    def __init__(self, stored: np.ndarray, trees: int, bits: int, seed: int):
        self.stored, self.trees, self.bits = stored, trees, bits
        self.norm = np.sqrt((stored * stored).sum(axis=1))
        self.rough = (stored / self.norm[:, None]).astype(np.float32)
        self.planes = np.random.default_rng(seed).standard_normal((stored.shape[1], trees * bits))
        strings = self.strings(stored / self.norm[:, None])
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, unit: np.ndarray) -> np.ndarray:
        """One string per tree and row, its first bit the highest."""
        out = np.empty((self.trees, len(unit)), np.int64)
        for at in range(0, len(unit), 1024):
            sides = (unit[at:at + 1024] @ self.planes > 0).reshape(-1, self.trees, self.bits)
            out[:, at:at + 1024] = (sides @ 2.0 ** np.arange(self.bits - 1, -1, -1)).T  # exact for up to 53 bits
        return out

    def ranges(self, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query: from where to where the sorted strings share the query's first ``length`` bits."""
        rest = (1 << (self.bits - length)) - 1
        return tuple(np.array([np.searchsorted(own, asked, side) for own, asked in zip(self.sorted, ends)])
                     for ends, side in ((strings & ~rest, "left"), (strings | rest, "right")))

    def search(self, wanted: np.ndarray, k: int, certainty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and cosine of the ``k`` nearest rows that each of the ``wanted`` vectors meets on its way up.

        Ties go to the earlier row. Queries that share a prefix meet the same rows and are compared with them together.
        """
        norm = np.sqrt((wanted * wanted).sum(axis=1))
        unit = wanted / norm[:, None]
        strings, rough = self.strings(unit), unit.astype(np.float32)

        def best(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            query, row = np.divmod(pairs, len(self.stored))
            score = np.empty(len(pairs))
            for at in range(0, len(pairs), 10_000):
                q, r = query[at:at + 10_000], row[at:at + 10_000]
                # Summed row by row, so that equal vectors get equal scores.
                score[at:at + 10_000] = (self.stored[r] * wanted[q]).sum(axis=1) / (self.norm[r] * norm[q])
            top = leading(query, score, row, k)
            return query[top], row[top], score[top]

        def met(order: np.ndarray, low: np.ndarray, high: np.ndarray, queries: np.ndarray) -> np.ndarray:
            """Pairs of a query and a row in its range of one tree, as one number, without rows that ``k`` others surpass."""
            by_range = np.argsort(low, kind="stable")
            by_range = by_range[high[by_range] > low[by_range]]
            pairs = [np.empty(0, np.int64)]
            for same in np.split(by_range, np.flatnonzero(np.diff(low[by_range])) + 1) if len(by_range) else []:
                rows = order[low[same[0]]:high[same[0]]]
                near, step = self.rough[rows].T, max(1, COSINES // len(rows))
                for first in range(0, len(same), step):
                    some = queries[same[first:first + step]]
                    cosine = rough[some] @ near
                    if len(rows) >= k:
                        worst[some] = np.maximum(worst[some], np.partition(cosine, -k, axis=1)[:, -k])
                    i, j = np.nonzero(cosine >= worst[some, None] - ROUNDING)
                    new = some[i] * len(self.stored) + rows[j]
                    if len(new) > MANY_PAIRS:  # almost equal rows
                        query, row, _ = best(new)
                        new = query * len(self.stored) + row
                    pairs.append(new)
            return np.concatenate(pairs)

        def chance(length: int, trees: int) -> np.ndarray:
            """How likely a row as near as the k-th best so far shares ``length`` bits with the query in one of the trees."""
            return 1 - (1 - (1 - np.arccos(np.clip(worst, -1, 1)) / np.pi) ** length) ** trees

        worst = np.full(len(wanted), -2.0)  # the k-th best cosine that each query has met
        climbing, results = np.arange(len(wanted)), []
        for length in range(self.bits, -1, -1):
            low, high = self.ranges(strings[:, climbing], length)
            # Ranges of shorter prefixes hold those of longer ones, so small ones are passed over.
            enough = (high - low).sum(axis=0) >= FIRST_ROWS * self.trees if length else np.ones(len(climbing), bool)
            here, low, high = climbing[enough], low[:, enough], high[:, enough]
            if not len(here):
                continue
            pairs = np.empty(0, np.int64)
            for tree in range(self.trees if length else 1):  # without a prefix, any tree holds all rows
                some = chance(length, tree)[here] < SURE
                pairs = np.union1d(pairs, met(self.order[tree], low[tree, some], high[tree, some], here[some]))
            query, row, score = best(pairs)
            count = np.bincount(query, minlength=len(wanted))
            full = count == k
            worst[full] = score[np.cumsum(count)[full] - 1]
            done = np.full(len(wanted), length == 0) | (full & (chance(length, self.trees) >= certainty))
            results.append([x[done[query]] for x in (query, row, score)])
            climbing = climbing[~done[climbing]]
            if not len(climbing):
                break
        return tuple(np.concatenate(x) for x in zip(*results))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that have a direction: no NULL or non-finite component, not all zero."""
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, workspace: Workspace, *, k: int = 5, trees: int = TREES,
            bits: int = BITS, certainty: float = CERTAINTY, seed: int = 11) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries`` by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; a query's own id is never a
    result. Vectors that are NULL, all zero, or hold a NULL or non-finite
    component take no part; shorter vectors count as filled up with zeros. Ties
    go to the smaller id, a repeated row counts once, and a query gets fewer
    rows if fewer vectors exist. Scores are exact; which vectors are found is not.
    """
    # Of equal vectors only the first few by id can be among the results, whatever their number.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = staged(usable(vectors).distinct().withColumn("copy", F.row_number().over(copies)).where(
        F.col("copy") <= k + 1).drop("copy"), workspace, "vectors")
    asked = staged(usable(queries).dropDuplicates(["vec_id"]), workspace, "queries")

    def search(part: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(part) and len(block):
            part = part.sort_by("vec_id")  # so that ties go to the smaller id
            ids, query_ids = part["vec_id"].to_numpy(), block["vec_id"].to_numpy()
            own = np.unique(ids, return_counts=True)[1].max()  # rows that may be the query itself
            stored, wanted = same_width(matrix(part["embedding"]), matrix(block["embedding"]))
            # Scaled by a power of two first, so that squares neither overflow nor vanish.
            stored, wanted = (np.ldexp(m, -np.frexp(abs(m).max(axis=1, keepdims=True))[1]) for m in (stored, wanted))
            query, row, score = Forest(stored, trees, bits, seed).search(wanted, k + own, certainty)
            other = ids[row] != query_ids[query]
            query, row, score = query[other], row[other], score[other]
            best = leading(query, score, ids[row], k)
            found = [query_ids[query[best]], ids[row[best]], score[best]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return search_all(rows, asked, search, FOUND, rows_per_task=max(1, COMPONENTS // width)).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
