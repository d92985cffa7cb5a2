"""Quick estimates used to size and schedule a sync before running it.

The exact comparison shuffles whole rows. These estimates shuffle a key and an
8-byte hash of the payload, or only a HyperLogLog sketch, so they cost a small
fraction of a full run. Hash collisions can only make an estimate slightly low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.compare import any_null, comparable, null_marks, quote
from tablesync.operators.schema import Alignment, project_source


def payload_hash(df: DataFrame, cols: list[str]):
    """A 64-bit hash of ``cols`` that also tells apart where NULLs are."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [comparable(F.col(quote(c)), types[c], c) for c in cols]
    marks = [m for part, c in zip(parts, cols) for m in null_marks(part, types[c])]
    return F.xxhash64(*parts, *marks)


def approx_change_counts(src: DataFrame, dst: DataFrame, alignment: Alignment) -> DataFrame:
    """One row with estimated insert, update and delete counts of a keyed sync.

    Follows the sync's rules (copies collapse, NULL or ambiguous source keys are
    skipped and never cause deletes) on ``(key, hash)`` pairs instead of rows.
    """
    keys, payload = alignment.keys, alignment.payload
    s = project_source(src, alignment)
    sh = s.select(*[F.col(quote(k)) for k in keys], payload_hash(s, payload).alias("h"))
    g = sh.groupBy(*[F.col(quote(k)) for k in keys]).agg(F.min("h").alias("hmin"), F.max("h").alias("hmax"))
    good = ~any_null([F.col(quote(k)) for k in keys]) & (F.col("hmin") == F.col("hmax"))
    g = g.withColumn("good", good)
    dh = dst.select(*[F.col(quote(k)) for k in keys], payload_hash(dst, payload).alias("hd"), F.lit(True).alias("in_dst"))
    j = g.join(dh, on=keys, how="full")
    in_src = F.col("hmin").isNotNull() | F.col("good").isNotNull()
    in_dst = F.col("in_dst").isNotNull()
    return j.agg(
        F.count_if(in_src & F.col("good") & ~in_dst).cast("double").alias("inserts_est"),
        F.count_if(in_src & F.col("good") & in_dst & (F.col("hmin") != F.col("hd"))).cast("double").alias("updates_est"),
        F.count_if(~in_src & in_dst).cast("double").alias("deletes_est"),
    )


def approx_distinct_rows(df: DataFrame, cols: list[str], rsd: float = 0.005) -> DataFrame:
    """One row, ``distinct_est``: estimated number of distinct rows over ``cols``."""
    return df.agg(F.approx_count_distinct(payload_hash(df, cols), rsd).cast("double").alias("distinct_est"))


def approx_distinct_by(df: DataFrame, group: list[str], col: str, rsd: float = 0.01,
                       out: str = "distinct_est") -> DataFrame:
    """Per group, the estimated number of distinct values of ``col``."""
    return df.groupBy(*[F.col(quote(g)) for g in group]).agg(
        F.approx_count_distinct(F.col(quote(col)), rsd).cast("double").alias(out))


def sample_rows(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
