"""Comparing a stated set of query vectors with all vectors of a table, block by block."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors and queries that one task holds at a time.
ROWS, QUERIES = 8192, 2048


def finite(vector: str) -> Column:
    """True for an array whose components are all finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Arrays of numbers as the rows of a matrix; shorter ones are filled up with zeros."""
    flat = vectors.combine_chunks()
    size = np.diff(flat.offsets.to_numpy())
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(size) and (size == size[0]).all():
        return values.reshape(len(size), size[0])
    out = np.zeros((len(size), size.max(initial=0)))
    out[np.arange(out.shape[1]) < size[:, None]] = values
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def leading(query: np.ndarray, score: np.ndarray, ident: np.ndarray, k: int) -> np.ndarray:
    """Indexes of each query's ``k`` highest scores, best first, ties by smaller ``ident``."""
    order = np.lexsort((ident, -score, query))
    new = np.flatnonzero(np.append(True, query[order][1:] != query[order][:-1])) if len(order) else order
    place = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    return order[place < k]


def search_all(rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str, *,
               rows_per_task: int = ROWS, queries_per_task: int = QUERIES) -> DataFrame:
    """``search(rows, queries)`` for every part of stored ``rows`` and every block of stored ``queries``.

    Rows are dealt to parts at random, whatever they hold, so copies of one
    vector are spread like any others and no task gets more than its share.
    """
    parts = max(1, math.ceil(rows.count() / rows_per_task))
    blocks = max(1, math.ceil(queries.count() / queries_per_task))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        mine = F.pmod(F.xxhash64(*df.columns), F.lit(n)).cast("int")
        return df.withColumn(own, mine).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    left = dealt(rows, "part", parts, "block", blocks).groupBy("part", "block")
    return left.cogroup(dealt(queries, "block", blocks, "part", parts).groupBy("part", "block")).applyInArrow(search, schema)
