"""Surrogate ids for tables matched by content.

New rows are numbered ``after + 1 … after + n`` with no gap or repeat, in the
ascending order of chosen columns (NULLs first, strings by code point), so a
rerun gives the same ids.

A global ``row_number`` would pull every row into one task, and
``monotonically_increasing_id`` leaves gaps. Instead the rows are
range-partitioned on the order columns and sorted within each partition; each
row then carries its partition number and its position inside the partition.
That is written once, because range bounds come from a sample and must not be
drawn again. The per-partition row counts (one small row per partition) give
each partition's offset, and ``id = after + offset + position + 1``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.compare import comparable, quote
from tablesync.sinks.workspace import Workspace

_MONO = "__ts_mono"
_PID = "__ts_pid"
_POS = "__ts_pos"
_OFF = "__ts_offset"
_LOW_BITS = (1 << 33) - 1

# Rows per range partition when numbering; one partition holds at most this many.
ROWS_PER_PARTITION = 1_000_000


def max_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row, ``max_id``: the highest id, NULLs ignored, or 0 for no id."""
    dtype = df.schema[id_col].dataType
    return df.agg(F.coalesce(F.max(F.col(quote(id_col))), F.lit(0).cast(dtype)).alias("max_id"))


def max_id_value(df: DataFrame, id_col: str) -> int:
    """The highest id as a Python int (0 when there is none)."""
    return int(max_id(df, id_col).first()["max_id"])


def _order_cols(df: DataFrame, order_by: list[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [comparable(F.col(quote(c)), types[c], c).asc_nulls_first() for c in order_by]


def assign_ids(df: DataFrame, id_col: str, after: int, order_by: list[str], workspace: Workspace, *,
               rows: int | None = None, id_type: T.DataType = T.LongType(),
               rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` with ``id_col`` numbered ``after + 1 …`` in ``order_by`` order.

    ``rows`` (the row count, if known) sizes the range partitions. The result
    reads the numbered rows back from the workspace, so it is stable across
    actions. The id is placed first.
    """
    spark = df.sparkSession
    if rows is None:
        rows = df.count()
    parts = max(1, math.ceil(rows / rows_per_partition))
    order = _order_cols(df, order_by)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    path = workspace.path("numbered")
    ranged.withColumn(_MONO, F.monotonically_increasing_id()).write.parquet(path)
    staged = spark.read.parquet(path)
    staged = staged.withColumn(_PID, F.shiftright(F.col(_MONO), 33)).withColumn(
        _POS, F.col(_MONO).bitwiseAND(F.lit(_LOW_BITS)))
    counts = staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("n"))
    # One row per range partition: its offset is the sum of the earlier partitions' counts.
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("n").over(w), F.lit(0)).alias(_OFF))
    numbered = staged.join(F.broadcast(offsets), on=_PID, how="inner")
    ident = (F.lit(after).cast("long") + F.col(_OFF) + F.col(_POS) + F.lit(1)).cast(id_type).alias(id_col)
    return numbered.select(ident, *[F.col(quote(c)) for c in df.columns])


def id_gaps(df: DataFrame, id_col: str, workspace: Workspace) -> DataFrame:
    """Ranges of ids from 1 up to the highest id that no row uses: ``gap_start``, ``gap_end``, ``missing``.

    A gap starts one above a used id whose successor is unused, and ends one
    below a used id whose predecessor is unused; anti joins on ``id + 1`` and
    ``id - 1`` find both without a global window. The k-th start belongs to the
    k-th end, so both lists are numbered in ascending order (gaplessly, as new
    ids are) and joined on that number.
    """
    ids = df.select(F.col(quote(id_col)).cast("long").alias("i")).where(F.col("i") >= 1).distinct()
    top = ids.agg(F.max("i").alias("top")).first()["top"]
    empty = df.sparkSession.createDataFrame([], "gap_start bigint, gap_end bigint, missing bigint")
    if top is None:
        return empty
    starts = (ids.select((F.col("i") + 1).alias("i")).join(ids, on="i", how="left_anti")
                 .where(F.col("i") <= F.lit(top)))
    first_free = ids.where(F.col("i") == 1).isEmpty()
    if first_free:
        starts = starts.unionByName(df.sparkSession.range(1, 2).select(F.col("id").alias("i")))
    ends = ids.select((F.col("i") - 1).alias("i")).join(ids, on="i", how="left_anti").where(F.col("i") >= 1)
    ranked_starts = assign_ids(starts, "rank", 0, ["i"], workspace).withColumnRenamed("i", "gap_start")
    ranked_ends = assign_ids(ends, "rank", 0, ["i"], workspace).withColumnRenamed("i", "gap_end")
    gaps = ranked_starts.join(ranked_ends, on="rank", how="inner")
    return gaps.select("gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))
