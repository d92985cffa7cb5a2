"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers encode a text with a leading space. Byte offsets at which a
token of each ends cut the text into groups: the ends of one side go into a
dictionary from end to index, those of the other are looked up there in order,
and the common ones slice both id lists.
Every token of a group is linked to every token of its group on the other side.

Corpus-wide counts of id pairs need one shuffle of pairs. A task therefore
numbers the distinct pairs of some megabytes of text and shuffles each once,
with the documents that hold it, instead of once per document. The totals come
back the same way and are added up over the stored pair numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.byte_level import ByteLevel
from tablesync.llm.common import slices_by_size, staged
from tablesync.sinks.workspace import Workspace

#: Text whose pairs are numbered together.
BLOCK_BYTES = 4_000_000
#: Groups with more links than this are counted from their distinct ids, not link by link.
WIDE_GROUP = 4096
#: One row per block: its documents, its distinct pairs, and as packed numbers which pairs each document holds how often.
BLOCKS = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, n_pairs array<int>, key array<long>, documents array<long>, pair binary, times binary")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


class Pieces:
    """A piece model with byte fallback, which puts a space before each text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.size)]
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def written(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


@lru_cache(maxsize=1)
def tokenizers(byte_level: str, pieces: str) -> tuple[ByteLevel, Pieces, np.ndarray]:
    """Both tokenizers, and the written ids of a followed by ``,``, by ``|``, then those of b followed by ``,``, by ``;``."""
    a, b = ByteLevel(byte_level), Pieces(pieces)
    written = [b"%d%c" % (i, mark) for side, marks in ((a, b",|"), (b, b",;")) for mark in marks for i in range(side.size)]
    return a, b, np.array(written).view(np.uint8).reshape(len(written), -1)  # one row each, filled up with zeros


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side end at or before each byte offset where tokens of both end, in order."""
    index = dict(zip(a.tolist(), range(1, len(a) + 1)))
    found = np.fromiter(map(index.get, b.tolist(), repeat(0)), np.int64, len(b))
    common = np.flatnonzero(found)
    return found[common], common + 1


def crossed(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Keys of all links within the chosen ``groups``, of which each has ``n_a`` and ``n_b`` tokens."""
    start_a, start_b, n_b = (np.cumsum(n_a) - n_a)[groups], (np.cumsum(n_b) - n_b)[groups], n_b[groups]
    links = n_a[groups] * n_b
    nth = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    in_a, in_b = np.divmod(nth, np.repeat(n_b, links))
    return (a[np.repeat(start_a, links) + in_a] << 32) | b[np.repeat(start_b, links) + in_b]


def linked_pairs(a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys (a id in the upper half, b id in the lower) of a document's linked pairs, and how often each is linked."""
    n_a, n_b = np.diff(end_a, prepend=0), np.diff(end_b, prepend=0)
    links = n_a * n_b
    one, some = links == 1, np.flatnonzero((links > 1) & (links <= WIDE_GROUP))
    keys = [(a[end_a[one] - 1] << 32) | b[end_b[one] - 1], crossed(a, b, n_a, n_b, some)]
    wide = np.flatnonzero(links > WIDE_GROUP)
    if not len(wide):
        return np.unique(np.concatenate(keys), return_counts=True)
    times = [np.ones(len(k), np.int64) for k in keys]
    for g in wide:
        x, of_x = np.unique(a[end_a[g] - n_a[g]:end_a[g]], return_counts=True)
        y, of_y = np.unique(b[end_b[g] - n_b[g]:end_b[g]], return_counts=True)
        keys.append(((x[:, None] << 32) | y).ravel())
        times.append((of_x[:, None] * of_y).ravel())
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(key), np.int64)
    np.add.at(total, at, np.concatenate(times))
    return key, total


def written_groups(a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, first: ByteLevel,
                   second: Pieces, written: np.ndarray) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2,b3``, put together from the ``written`` ids."""
    n_a, n_b = np.diff(end_a, prepend=0), np.diff(end_b, prepend=0)
    a, b, both = a.copy(), b + 2 * first.size, np.empty(len(a) + len(b), np.int64)
    a[end_a - 1] += first.size
    b[end_b - 1] += second.size
    both[np.arange(len(a)) + np.repeat(end_b - n_b, n_a)] = a
    both[np.arange(len(b)) + np.repeat(end_a, n_b)] = b
    signs = written[both]
    return signs[signs != 0].tobytes()[:-1]


def aligned_blocks(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The ``BLOCKS`` of all documents; a text that either side doesn't write back whole has no tokens."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            if first is None:
                first, second, written = tokenizers(byte_level, pieces)
            for start, texts in slices_by_size(batch["text"], BLOCK_BYTES):
                sums, digests, keys, times = [], [], [], []
                texts = [text or "" for text in texts.to_pylist()]
                for text, b in zip(texts, second.encode(texts)):
                    if text and second.written(b) == (" " + text).encode():
                        a, b = np.array(first.encode(" " + text), np.int64), np.array(b, np.int64)
                    else:
                        a = b = np.empty(0, np.int64)
                    end_a, end_b = common_ends(first.lengths[a].cumsum(), second.lengths[b].cumsum())
                    key, linked = linked_pairs(a, b, end_a, end_b)
                    keys.append(key)
                    times.append(linked)
                    sums.append((len(a), len(b), len(end_a), int(linked.sum()), len(key)))
                    groups = written_groups(a, b, end_a, end_b, first, second, written)
                    digests.append(hashlib.sha256(groups).hexdigest() if groups else "")
                key, pair, held = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
                sums = np.array(sums, np.int64).T
                times = np.concatenate(times)
                row = [batch["doc_id"].slice(start, len(texts)), *map(pa.array, sums[:4]), pa.array(digests, pa.string()),
                       pa.array(sums[4].astype(np.int32)), pa.array(key), pa.array(held.astype(np.int64))]
                packed = (pair.astype(np.int32), times.astype(np.min_scalar_type(times.max(initial=0))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), *(pa.ListArray.from_arrays([0, len(c)], c) for c in row),
                     *(pa.array([p.tobytes()]) for p in packed)], names=[field.split()[0] for field in BLOCKS.split(", ")])
                number += 1

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(blocks, BLOCKS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Every linked pair's ``key``, how many ``documents`` hold it, and whether its a id has no pair that more hold."""
    held = blocks.select(F.explode(F.arrays_zip("key", "documents")).alias("p")).select("p.*")
    counts = held.groupBy("key").agg(F.sum("documents").alias("documents"))
    a = F.shiftright("key", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))
    # One row per id of the first vocabulary at most.
    return counts.join(F.broadcast(most), a == F.col("a")).select(
        "key", "documents", (F.col("documents") == F.col("most")).alias("best"))


def align_tokens(documents: DataFrame, byte_level: str, pieces: str, workspace: Workspace) -> DataFrame:
    """One row per document that says how the tokens of its text line up between two tokenizers.

    ``byte_level`` (side a) and ``pieces`` (side b) are files that every
    executor can read. ``n_links`` counts linked token pairs, ``n_best`` those
    whose id pair is in as many documents as any pair of its a id, and
    ``count_sum`` adds up those document counts over all links.
    ``groups_sha256`` is the hash of the groups, written ``a1,a2|b1;a3|b2,b3``.

    A NULL or empty text, and one that a tokenizer doesn't write back byte for
    byte, has zeros and an empty hash. Repeated documents count each.
    """
    blocks = staged(aligned_blocks(documents, byte_level, pieces), workspace, "aligned")
    counts = staged(pair_counts(blocks), workspace, "pair-counts")
    numbered = blocks.select("block", F.posexplode("key").alias("pair", "key"))
    totals = numbered.join(counts, "key").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pair", "documents", "best"))).alias("total"))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                held = {name: batch[name][row] for name in batch.schema.names}
                out = [held[n].values for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
                size = held["n_pairs"].values.to_numpy()
                owner, sums = np.repeat(np.arange(len(size)), size), np.zeros((2, len(size)), np.int64)
                if len(owner):  # else no document of this block has tokens
                    pair, times = np.frombuffer(held["pair"].as_py(), np.int32), held["times"].as_py()
                    times = np.frombuffer(times, f"u{len(times) // len(pair)}").astype(np.int64)
                    best = pc.struct_field(held["total"].values, 2).to_numpy(zero_copy_only=False)
                    np.add.at(sums[0], owner, times * best[pair])
                    np.add.at(sums[1], owner, times * pc.struct_field(held["total"].values, 1).to_numpy()[pair])
                yield pa.RecordBatch.from_arrays([*out, *map(pa.array, sums), held["groups_sha256"].values],
                                                 names=[field.split()[0] for field in RESULT.split(", ")])

    kept = blocks.select("block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs", "pair",
                         "times")
    return kept.join(totals, "block", "left").mapInArrow(added, RESULT)
