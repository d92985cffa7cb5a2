"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

Fingerprints at most three bits apart agree on at least one of four 16-bit
blocks, so each distinct fingerprint is dealt out under its four block values.
Within a block value a Gray-order hierarchical index finds the links:
fingerprints are sorted by Gray rank, runs of neighbours share an upper node
that holds the bit pattern common to them, and a pair of nodes is dropped with
everything below it once the bits known so far differ too often. Links are
joined to components by alternating star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tablesync.llm.common import mapped, small_or_shuffled, staged
from tablesync.sinks.workspace import Workspace

BLOCKS = 4
FANOUT = 8
#: Fingerprints of one block value that one task compares; a larger group is split into pairs of such chunks.
CHUNK = 20_000
#: Node pairs that are expanded at once, to bound memory.
PAIRS = 200_000


def fingerprint(text: bytes, shingle: int) -> bytes:
    """Eight bytes: a bit is set if over half of the word shingles' XXH64 (seed 42) have it; zero without words."""
    words = text.lower().split()  # on bytes, these two know only A-Z and ASCII white space
    if not words:
        return bytes(8)
    flat = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_digest(flat, 42)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    hashes = b"".join([xxh64_digest(flat[a:b - 1], 42) for a, b in zip(starts, starts[shingle:])])
    count, ones = len(hashes) // 8, np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 19):
        bits = np.unpackbits(np.frombuffer(hashes[at:at + (1 << 19)], np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.uint32)
    return np.packbits(2 * ones > count).tobytes()


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed long, of every whole text (NULL: no words)."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(fingerprint(t.as_py() or b"", shingle) for t in batch["text"].cast(pa.binary()))
            code = np.frombuffer(found, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(code)], names=["doc_id", "code"])

    return mapped(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), codes, "doc_id long, code long")


def gray_rank(code: np.ndarray) -> np.ndarray:
    rank = code.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``a`` and ``b`` pairwise; ``root`` points straight to each tree's lowest member after."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the items repeated ``sizes`` times: its index, and the number of the repeat."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def linked_roots(group: np.ndarray, code: np.ndarray, reach: int) -> np.ndarray:
    """For codes sorted by group and Gray rank: the lowest index that links within the group lead to."""
    # Level by level, a node covers up to FANOUT nodes below: their first index, shared bits and where bits vary.
    first, owner = np.arange(len(code)), group
    levels = [(first, np.append(first[1:], len(code)), code, np.zeros_like(code), first)]
    while True:
        new = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        if len(new) == len(owner):
            break
        place = np.arange(len(owner)) - np.repeat(new, np.diff(np.append(new, len(owner))))
        cut = np.flatnonzero(place % FANOUT == 0)
        start, stop, bits, varied, _ = levels[-1]
        ones, some = np.bitwise_and.reduceat(bits, cut), np.bitwise_or.reduceat(bits, cut)
        levels.append((start[cut], np.append(start[cut][1:], len(code)), ones,
                       np.bitwise_or.reduceat(varied, cut) | (ones ^ some), np.append(cut, len(owner))))
        owner = owner[cut]
    root = np.arange(len(code))
    top = np.arange(len(owner))
    work = [(len(levels) - 1, top, top, np.zeros(len(top), np.uint64), np.zeros(len(top), np.uint8))]
    while work:
        level, a, b, known, apart = work.pop()
        if len(a) > PAIRS:
            work += [(level, a[i:i + PAIRS], b[i:i + PAIRS], known[i:i + PAIRS], apart[i:i + PAIRS])
                     for i in range(0, len(a), PAIRS)]
            continue
        start, stop, bits, varied, below = levels[level]
        shared = ~(varied[a] | varied[b])
        apart = apart + np.bitwise_count((bits[a] ^ bits[b]) & shared & ~known)  # upper nodes counted the rest
        near = apart <= reach
        a, b, shared, apart = a[near], b[near], shared[near], apart[near]
        # If even the bits that vary can't take a pair too far apart, all below both nodes is linked.
        sure = apart + np.bitwise_count(~shared) <= reach
        for x, y in ((a[sure], b[sure]), (b[sure], a[sure])):
            own, nth = spread(stop[x] - start[x])
            merge(root, start[x][own] + nth, start[y][own])
        more = ~sure & (level > 0)
        more &= (stop[a] - start[a] > 1) | (root[start[a]] != root[start[b]])
        a, b, shared, apart = a[more], b[more], shared[more], apart[more]
        if len(a):
            wide = below[b + 1] - below[b]
            own, nth = spread((below[a + 1] - below[a]) * wide)
            left, right = below[a][own] + nth // wide[own], below[b][own] + nth % wide[own]
            once = left <= right
            work.append((level - 1, left[once], right[once], shared[own][once], apart[own][once]))
    return root


def near_links(codes: DataFrame, reach: int) -> DataFrame:
    """``a``, ``b``: ids whose distinct ``code`` differ in at most ``reach`` bits, enough of them to join each group."""
    if not 0 <= reach < BLOCKS:
        raise ValueError(f"at most {BLOCKS - 1} differing bits can be found, not {reach}")
    width = 64 // BLOCKS
    blocks = F.array(*(F.shiftrightunsigned("code", width * i).bitwiseAND((1 << width) - 1) + (i << width)
                       for i in range(BLOCKS)))
    dealt = codes.select("id", "code", F.explode(blocks).alias("block"))
    # There are few block values in all, and fewer that are crowded.
    crowded = dealt.groupBy("block").count().where(F.col("count") > CHUNK).select(
        "block", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    dealt = dealt.join(F.broadcast(crowded), "block", "left")
    mine = F.pmod(F.xxhash64("code"), F.col("chunks")).cast("int")
    dealt = dealt.withColumn("mine", F.coalesce(mine, F.lit(0))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)))
    low, high = F.least("mine", "other"), F.greatest("mine", "other")
    dealt = dealt.select("id", "code", F.xxhash64("block", low, high).alias("group"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        ids, group = table["id"].to_numpy(), table["group"].to_numpy()
        code = table["code"].to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(code), group))
        ids = ids[order]
        root = linked_roots(group[order], code[order], reach)
        found = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[root[found]])], names=["a", "b"])

    return dealt.repartition("group").mapInArrow(linked, "a long, b long").distinct()


def components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every id that a link names.

    Each step points all neighbours of an id to the smallest of them, first the
    larger ones, then the others. The links are stored after each step, so a
    lost executor costs one step at most.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a > b").distinct(), workspace, "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        edges = staged(small.select("a", F.col("low").alias("b")).unionByName(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))).where("a > b").distinct(), workspace, "links")


def near_duplicates(documents: DataFrame, workspace: Workspace, *, shingle: int = 3, reach: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (smallest linked doc_id) of every document.

    Documents without words have fingerprint zero and are linked like any
    other. Copies share a fingerprint and are compared once, however many.
    """
    coded = staged(fingerprints(documents, shingle), workspace, "fingerprints")
    distinct = staged(coded.groupBy("code").agg(F.min("doc_id").alias("id")), workspace, "codes")
    joined = components(near_links(distinct, reach), workspace)
    labels = staged(distinct.join(joined, "id", "left").select(
        "code", F.coalesce("component", "id").alias("component_id")), workspace, "labels")
    return coded.join(small_or_shuffled(labels), "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, workspace: Workspace, *, shingle: int = 3, reach: int = 3) -> DataFrame:
    """``documents`` with only the document of smallest ``doc_id`` of each group; a repeated id stays once."""
    groups = staged(near_duplicates(documents, workspace, shingle=shingle, reach=reach), workspace, "groups")
    if groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = documents
    else:
        kept = documents.dropDuplicates(["doc_id"])
    later = staged(groups.where("doc_id <> component_id").select("doc_id").distinct(), workspace, "later")
    return kept.join(small_or_shuffled(later), "doc_id", "left_anti").select(*documents.columns)
