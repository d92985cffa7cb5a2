"""Safety checks that run before a sync changes anything.

* :func:`key_violations` tests a claimed key against the data: NULL parts,
  repeated keys, and whether the repeats are copies or conflicting rows.
* :func:`duplicate_rows` and :func:`distinct_rows` find or collapse repeated
  rows, which a content (keyless) sync cannot tell apart.
* :func:`guard_nonempty` and :func:`guard_deletes` refuse a run whose source
  is empty or that would delete more rows than the caller allows.

Every check is a grouped aggregation with partial (map-side) aggregation, so a
key or payload held by a large share of rows is combined before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions import messages as M
from tablesync.functions.compare import any_null, comparable, quote


def _comparable_cols(df: DataFrame, cols: list[str]) -> list:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [comparable(F.col(quote(c)), types[c], c).alias(c) for c in cols]


def key_violations(df: DataFrame, keys: list[str], payload: list[str] | None = None) -> DataFrame:
    """Groups of ``keys`` that break a primary key.

    Output columns: the keys, ``row_count`` (rows in the group, repeats
    included), ``distinct_rows`` (different rows over keys and ``payload``,
    omitted when ``payload`` is None) and ``reason``: ``null_key`` when a key
    part is NULL, ``conflict`` when the group holds different rows, else
    ``repeat`` (identical copies, which a sync may collapse).

    Keys group NULL-safely and strings compare exactly.
    """
    key_cols = [F.col(quote(k)) for k in keys]
    if payload is None:
        g = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("row_count"))
        reason = F.when(any_null([F.col(quote(k)) for k in keys]), F.lit("null_key")).otherwise(F.lit("repeat"))
        return (g.where(any_null([F.col(quote(k)) for k in keys]) | (F.col("row_count") > 1))
                 .withColumn("reason", reason))
    rows = df.select(*_comparable_cols(df, keys + payload))
    copies = rows.groupBy(*[F.col(quote(c)) for c in keys + payload]).agg(F.count(F.lit(1)).alias("_copies"))
    g = copies.groupBy(*key_cols).agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    null_key = any_null([F.col(quote(k)) for k in keys])
    reason = (F.when(null_key, F.lit("null_key"))
               .when(F.col("distinct_rows") > 1, F.lit("conflict"))
               .otherwise(F.lit("repeat")))
    return g.where(null_key | (F.col("row_count") > 1)).withColumn("reason", reason)


def duplicate_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each combination of ``cols`` found on two or more rows, with ``copies``."""
    g = df.groupBy(*[F.col(quote(c)) for c in cols]).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1)


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """``df`` projected to ``cols`` with repeated rows collapsed (NULL equals NULL)."""
    return df.select(*[F.col(quote(c)) for c in cols]).distinct()


@dataclass
class GuardResult:
    """Outcome of a guard: whether the run may go on, its code and what was measured."""

    ok: bool
    rc: int
    reason: str
    measured: int

    def to_df(self, spark) -> DataFrame:
        schema = T.StructType([
            T.StructField("ok", T.BooleanType()),
            T.StructField("rc", T.IntegerType()),
            T.StructField("reason", T.StringType()),
            T.StructField("measured", T.LongType()),
        ])
        return spark.createDataFrame([(self.ok, self.rc, self.reason, self.measured)], schema)


def guard_nonempty(src: DataFrame, count_rows: bool = False) -> GuardResult:
    """Refuse an empty source (-4), so a failed extract cannot wipe the destination.

    With ``count_rows`` the measured value is the row count; otherwise the check
    stops at the first row and measures 0 or 1.
    """
    if count_rows:
        n = src.count()
    else:
        n = 0 if src.isEmpty() else 1
    if n >= 1:
        return GuardResult(True, M.OK[0], M.OK[1], n)
    return GuardResult(False, M.EMPTY_SOURCE[0], M.EMPTY_SOURCE[1], n)


def guard_deletes(deletes: int, max_deletes: int | None = None, *,
                  destination_rows: int | None = None, max_delete_share: float | None = None) -> GuardResult:
    """Refuse (-2) when planned deletes are strictly more than the limit.

    ``max_deletes`` None means no limit and 0 forbids any delete.
    ``max_delete_share`` limits deletes to a share of ``destination_rows``.
    """
    over = False
    if max_deletes is not None and deletes > max_deletes:
        over = True
    if max_delete_share is not None and destination_rows is not None and deletes > max_delete_share * destination_rows:
        over = True
    if over:
        return GuardResult(False, M.TOO_MANY_DELETES[0], M.TOO_MANY_DELETES[1], deletes)
    return GuardResult(True, M.OK[0], M.OK[1], deletes)
