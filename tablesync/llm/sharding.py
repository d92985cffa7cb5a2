"""Reproducible shuffle into shards by a keyed permutation of global row numbers.

Rows are numbered 0 … n-1 in the order of chosen columns. A Feistel network
over a rectangle of about n cells permutes the numbers, and a number that
leaves 0 … n-1 is permuted again until it returns (cycle walking). The
permuted number gives the shard (remainder) and the slot in it (quotient), so
shard sizes differ by one row at most and anybody who knows a row's number, n
and the seed can compute its place without looking at other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import staged
from tablesync.operators.ids import assign_ids
from tablesync.sinks.workspace import Workspace

ROUNDS = 6
#: Longest walk outside 0 … n-1 that is followed. One step leaves with probability below 1/sqrt(n).
MAX_WALK = 64


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of ``number`` in a pseudo-random permutation of 0 … n-1 that ``seed`` selects."""
    high = max(1, math.isqrt(max(0, n - 1)) + 1)
    low = max(1, -(-n // high))

    def mixed(half: Column, step: int, size: int) -> Column:
        return F.pmod(F.xxhash64(half, F.lit(step), F.lit(seed)), F.lit(size).cast("long"))

    def once(x: Column) -> Column:
        left, right = F.floor(x / F.lit(low)).cast("long"), F.pmod(x, F.lit(low).cast("long"))
        left = F.expr("0L") if high == 1 else left
        for step in range(ROUNDS):
            if step % 2:
                right = F.pmod(right + mixed(left, step, low), F.lit(low).cast("long"))
            else:
                left = F.pmod(left + mixed(right, step, high), F.lit(high).cast("long"))
        return left * F.lit(low).cast("long") + right

    first = once(number)
    walks = min(MAX_WALK, high * low - n)
    if walks <= 0:
        return first
    back = F.aggregate(F.sequence(F.lit(1), F.lit(walks)), first,
                       lambda at, _: F.when(at < n, at).otherwise(once(at)))
    back = F.when(back < n, back).otherwise(F.raise_error(F.lit("a row number walked too long")).cast("long"))
    return F.when(first < n, first).otherwise(back)


def shuffle_into_shards(df: DataFrame, shards: int, order_by: list[str], workspace: Workspace, *,
                        seed: int = 0, rows_per_partition: int = 50_000) -> DataFrame:
    """``df`` with ``shard`` (int, 0 … shards-1) and ``slot`` (long, gapless from 0 in each shard).

    ``order_by`` fixes the row numbers; rows equal in it are numbered in any
    order. NULLs come first, and an empty table gives an empty result. Carry
    narrow rows: every column of ``df`` is shuffled once.
    """
    rows = staged(df, workspace, "rows")
    n = rows.count()
    numbered = assign_ids(rows, "row_number", -1, order_by, workspace, rows=n, rows_per_partition=rows_per_partition)
    place = numbered.withColumn("place", permuted(F.col("row_number"), n, seed))
    return place.select(*df.columns, F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                        F.expr(f"place div {int(shards)}").alias("slot"))


def shard_documents(documents: DataFrame, shards: int, workspace: Workspace, seed: int = 0) -> DataFrame:
    """Each document's size, checksum, shard and slot; the text itself is never shuffled.

    ``size`` is the text's UTF-8 bytes plus eight; a NULL text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"))
    placed = shuffle_into_shards(narrow, shards, ["doc_id"], workspace, seed=seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
