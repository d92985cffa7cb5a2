"""Packing tokenised documents into fixed-length training sequences with little waste.

Only how many pieces have each length matters for a plan, so the plan is made
on that histogram, whose size is the sequence length however many documents
there are. First the Martello-Toth reduction fixes sets of pieces that
dominate every other way to fill their sequence: a longest piece nothing fits
beside, two pieces that fill a sequence exactly, or a piece and its largest
partner where no third piece fits. What is left is packed best-fit, longest
pieces first. The plan says, for each length, which ranks go to which
sequences at which offset; a join applies it to all pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.byte_level import ByteLevel
from tablesync.llm.common import mapped, staged
from tablesync.sinks.workspace import Workspace

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> ByteLevel:
    return ByteLevel(vocabulary, special=True)


def tokenized_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` of which the first may be shorter.

    Returns one row per piece with the checksum of its little-endian 32-bit
    ids. A NULL or empty text is one piece that holds ``end_id`` alone.
    ``vocabulary`` is a ``tokenizers`` file that every executor can read.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*code.encode(text.as_py() or ""), end_id], "<u4")
                at = 0
                for piece, stop in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    rows.append((doc, piece, at, stop - at, zlib.crc32(ids[at:stop])))
                    at = stop
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return mapped(documents.select("doc_id", "text"), pieces, PIECES)


class Plan:
    """Assigns ranks of each length to sequences: rows (length, first rank, end rank, first sequence, offset)."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, {k: n for k, n in counts.items() if n > 0}
        self.rank = dict.fromkeys(self.left, 0)
        self.sequences, self.rows = 0, []
        self.lengths = sorted(self.left)
        self.reduce()
        self.best_fit()

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        at = self.rank[length]
        self.rows.append((length, at, at + count, sequence, offset))
        self.rank[length] += count
        self.left[length] -= count
        if not self.left[length]:
            self.lengths.pop(bisect_left(self.lengths, length))

    def fix(self, count: int, *lengths: int) -> None:
        """``count`` sequences that hold just these lengths."""
        offset = 0
        for length in lengths:
            self.place(length, count, self.sequences, offset)
            offset += length
        self.sequences += count

    def partner(self, length: int) -> int:
        """The largest other length left that fits beside ``length``; 0 if none does."""
        room = self.capacity - length
        at = bisect_left(self.lengths, room + 1) - 1
        if at >= 0 and self.lengths[at] == length and self.left[length] < 2:
            at -= 1
        return self.lengths[at] if at >= 0 else 0

    def two_smallest(self, besides: int) -> int:
        """The least that two more pieces take, one piece of length ``besides`` being used; over capacity if none."""
        least = []
        for length in self.lengths[:3]:
            least += [length] * min(2, self.left[length] - (length == besides))
        return sum(least[:2]) if len(least) > 1 else self.capacity + 1

    def reduce(self) -> None:
        """Fix dominating sets, longest pieces first, until no piece has one."""
        changed = True
        while changed:
            changed = False
            for length in self.lengths[::-1]:
                while self.left[length]:
                    other, room = self.partner(length), self.capacity - length
                    if not other:
                        self.fix(self.left[length], length)
                    elif other == room or self.two_smallest(length) > room:
                        count = self.left[length] // 2 if other == length else min(self.left[length], self.left[other])
                        self.fix(count, length, other)
                    else:
                        break
                    changed = True

    def best_fit(self) -> None:
        """Put each remaining piece where it leaves least room; runs of alike sequences are filled together."""
        runs: list[tuple[int, int, int]] = []  # room left, first sequence, sequences
        while self.lengths:
            length = self.lengths[-1]
            at = bisect_left(runs, (length, -1, -1))
            if at < len(runs):
                room, first, size = runs.pop(at)
                count = min(size, self.left[length])
                if count < size:
                    insort(runs, (room, first + count, size - count))
            else:
                room, first = self.capacity, self.sequences
                count = -(-self.left[length] // (self.capacity // length))
                self.sequences += count
            self.place(length, count, first, self.capacity - room)
            if room > length:
                insort(runs, (room - length, first, count))


def pack(pieces: DataFrame, capacity: int, *, rows_per_group: int = 50_000) -> DataFrame:
    """Stored ``pieces`` with ``sequence_id`` and ``offset`` (gapless from 0 in each sequence).

    Pieces of one length are interchangeable. They are ranked in groups that a
    hash deals out, so a length that most pieces have is spread over many tasks.
    """
    spark = pieces.sparkSession
    groups = max(1, pieces.count() // rows_per_group)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = dealt.groupBy("length", "group").count()
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(Plan(counts, capacity).rows or [(0, 0, 0, 0, 0)],
                                 "length long, from_rank long, to_rank long, first_sequence long, offset long")
    in_group = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("rank", F.row_number().over(in_group) - 1).join(starts, ["length", "group"])
    rank = F.col("rank") + F.col("first_rank")
    # The plan has a few rows for each possible length, whatever the corpus holds.
    return ranked.withColumn("rank", rank).join(F.broadcast(plan), "length").where(
        "rank >= from_rank and rank < to_rank").select(
        *pieces.columns, F.expr("first_sequence + rank - from_rank").alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, vocabulary: str, workspace: Workspace, *, capacity: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most ``capacity`` ids; one row per piece."""
    return pack(staged(tokenized_pieces(documents, vocabulary, capacity, end_id), workspace, "pieces"), capacity)
