"""Finding benchmark passages in documents, copied or paraphrased, by latent semantic retrieval.

Texts are cut into overlapping passages and weighted by TF-IDF over the
benchmark's words. Executors add up how strongly each two words go together in
all passages of all texts. A randomised singular value decomposition, made from
these sums, gives a latent space in which a paraphrase stays near its source.
Passages close to a benchmark passage are candidates. A candidate counts if its longest common subsequence with the
item covers most of the item, or covers half of it and also holds the item's
answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import in_a_row, mapped, slices_by_size, small_or_shuffled, staged
from tablesync.sinks.workspace import Workspace

#: Words in a passage, and between the starts of two passages of a document or of a benchmark item.
PASSAGE, STRIDE, ITEM_STRIDE = 16, 8, 4
RANK, OVERSAMPLING, POWER_STEPS = 96, 16, 2
#: Least cosine of a candidate.
COSINE = 0.6
#: Share of the item in the common subsequence that suffices alone, and with the answer.
COPIED, PARAPHRASED = 0.8, 0.5
ANSWER_WORDS = 4
#: Benchmark items searched at once; a larger benchmark is searched in blocks of this size.
BLOCK_ITEMS = 5_000
#: Bytes handled at once, cosines held at once, and groups in which words are counted before a comparison.
SLICE_BYTES, COSINES, GROUPS = 1 << 20, 1_000_000, 128
#: Word pairs that a task holds before it adds them up.
PAIRS = 2_000_000

_PLAIN = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates like white space."""
    return (text or "").lower().encode().translate(_PLAIN).split()


class Lexicon:
    """The benchmark's words by number; 0 stands for every other word."""

    def __init__(self, items: list[list[bytes]]):
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for item in items for w in item}))}

    def __len__(self) -> int:
        return len(self.number) + 1

    def ids(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.number.get, words, repeat(0)), np.int32, len(words))


def starts(words: int, stride: int) -> np.ndarray:
    """Where passages begin; the last one ends with the text."""
    last = max(0, words - PASSAGE)
    return np.unique(np.append(np.arange(0, last + 1, stride), last))


def vectors(ids: np.ndarray, begin: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """A row per passage with the TF-IDF weight of each word, other words left out, scaled to length one."""
    x = np.zeros((len(begin), len(idf)), np.float32)
    for k in range(PASSAGE):
        at = begin + k
        inside = at < len(ids)
        np.add.at(x, (np.flatnonzero(inside), ids[at[inside]]), 1)
    x[:, 0] = 0
    x *= idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def numbered(documents: DataFrame, lexicon: Lexicon, workspace: Workspace) -> DataFrame:
    """``doc_id`` and ``words``, the numbers of all words of the text, four bytes each in one binary value."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices_by_size(batch["text"], SLICE_BYTES):
                ids = [lexicon.ids(words_of(t)).tobytes() for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(ids)), pa.array(ids, pa.binary())],
                                                 names=["doc_id", "words"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return staged(mapped(texts, number, "doc_id long, words binary"), workspace, "numbers")


def passages(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of each passage, for texts of ``sizes`` words that stand in one row."""
    edge = np.append(0, np.cumsum(sizes))
    last = np.maximum(0, sizes - PASSAGE)
    count = np.where(sizes > 0, -(-last // STRIDE) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = edge[text] + np.minimum(place * STRIDE, last[text])
    return text, at, np.minimum(at + PASSAGE, edge[text + 1])


def word_weights(numbers: DataFrame, size: int) -> np.ndarray:
    """Each benchmark word's inverse frequency over all texts; the value at 0, for other words, is never used."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, texts in slices_by_size(batch["words"], SLICE_BYTES):
                total += np.bincount(in_a_row(texts)[0], minlength=size)
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], names=["word", "n"])

    found = mapped(numbers.select("words"), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    n = np.zeros(size)
    for r in found.collect():  # one row for each word of the benchmark
        n[r["word"]] = r["n"]
    idf = np.log((n.sum() / PASSAGE + 1) / (n / PASSAGE + 1)) + 1e-3
    idf[0] = 0
    return idf.astype(np.float32)


def paired(ids: np.ndarray, sizes: np.ndarray, idf: np.ndarray) -> pa.Table:
    """``pair`` and ``weight`` of all words that share a passage, for texts of ``sizes`` words that stand in one row.

    A pair is its smaller number times the number of words, plus the larger one.
    A passage adds one over its squared length in TF-IDF weights, and half of
    that for a word with itself, since other pairs count from both sides.
    """
    _, at, ends = passages(sizes)
    place = np.flatnonzero(idf[ids])
    word, text = ids[place].astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)[place]
    # The passages that hold two places of a text run from the later one's first to the earlier one's last.
    begin = np.maximum(place - PASSAGE + 1, np.append(0, np.cumsum(sizes))[text])
    first, last = np.searchsorted(at, begin), np.searchsorted(at, place, "right")
    weight = idf.astype(np.float64) ** 2
    total = np.append(0, np.cumsum(weight[ids]))
    square, repeats = total[ends] - total[at], np.zeros(len(at) + 1)
    near = []
    for k in range(1, PASSAGE):
        a = np.flatnonzero((first[k:] < last[:-k]) & (text[k:] == text[:-k]))
        near.append((a, a + k))
        a = a[word[a] == word[a + k]]
        np.add.at(repeats, first[a + k], 2 * weight[word[a]])
        np.add.at(repeats, last[a], -2 * weight[word[a]])
    share = np.append(0, np.cumsum(1 / np.maximum(square + np.cumsum(repeats)[:-1], 1e-18)))
    pairs, shares = [word * (len(idf) + 1)], [(share[last] - share[first]) / 2]
    for a, b in near:
        pairs.append(np.minimum(word[a], word[b]) * len(idf) + np.maximum(word[a], word[b]))
        shares.append(share[last[a]] - share[first[b]])
    return added_up([pa.table({"pair": np.concatenate(pairs), "weight": np.concatenate(shares)})])


def added_up(tables: list[pa.Table]) -> pa.Table:
    """One row for each ``pair`` of the ``tables``, with the sum of its ``weight``."""
    return pa.concat_tables(tables).group_by("pair", use_threads=False).aggregate([("weight", "sum")]).rename_columns(
        ["pair", "weight"])


def pair_sums(batches: Iterator[pa.RecordBatch], idf: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The pairs of all ``words``, added up as far as ``PAIRS`` of them can be held."""
    held: list[pa.Table] = []
    for batch in batches:
        for _, texts in slices_by_size(batch["words"], SLICE_BYTES):
            held.append(paired(*in_a_row(texts), idf))
            if sum(map(len, held)) > PAIRS:
                held = [added_up(held)]
                if len(held[0]) > PAIRS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from added_up(held).to_batches()


def word_pairs(numbers: DataFrame, idf: np.ndarray) -> DataFrame:
    """``word``, ``other`` and ``weight`` of all words that share a passage, in both orders, added up over all texts."""
    total = mapped(numbers.select("words"), lambda batches: pair_sums(batches, idf), "pair long, weight double").groupBy(
        "pair").agg(F.sum("weight").alias("weight"))
    a, b = F.expr(f"int(pair div {len(idf)})"), F.expr(f"int(pair % {len(idf)})")
    return total.select(F.inline(F.array(*(
        F.struct(x.alias("word"), y.alias("other"), F.col("weight")) for x, y in ((a, b), (b, a))))))


def latent_space(numbers: DataFrame, items: list[np.ndarray], idf: np.ndarray, workspace: Workspace) -> np.ndarray:
    """Right singular vectors (words by rank) of the TF-IDF matrix of all passages, by subspace iteration.

    The texts' and the benchmark's passages are read once, for the sums of their
    word pairs. Each step multiplies these with the current basis on the executors.
    """
    own = numbers.sparkSession.createDataFrame([(x.tobytes(),) for x in items], "words binary")
    pairs = staged(word_pairs(numbers.select("words").union(own), idf).repartition("word").sortWithinPartitions("word"),
                   workspace, "pairs")

    def multiplied(basis: np.ndarray) -> np.ndarray:
        weighted = idf[:, None] * basis

        def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word, other, weight = (c.to_numpy() for c in batch.columns)
                weight = weight.astype(np.float32)
                edge = np.append(np.flatnonzero(np.diff(word, prepend=-1)), len(word))
                rows = [(weight[a:b] @ weighted[other[a:b]]).tobytes() for a, b in zip(edge, edge[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(word[edge[:-1]]), pa.array(rows, pa.binary())],
                                                 names=["word", "part"])

        total = np.zeros_like(weighted)
        for r in mapped(pairs, product, "word int, part binary").collect():  # one row for each word, few have more
            total[r["word"]] += np.frombuffer(r["part"], np.float32)
        return idf[:, None] * total

    rank = min(RANK + OVERSAMPLING, len(idf))
    basis = np.random.default_rng(7).standard_normal((len(idf), rank)).astype(np.float32)
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(multiplied(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ multiplied(basis))
    return (basis @ turn[:, np.argsort(-values)[:RANK]]).astype(np.float32)


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit of an integer for each word of ``a``."""
    places: dict = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    row, full = (1 << len(a)) - 1, (1 << len(a)) - 1
    for w in b:
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def count_type(longest: int) -> type:
    """The smallest type that can count ``longest`` words."""
    return np.uint8 if longest < 1 << 8 else np.uint16 if longest < 1 << 16 else np.uint64


def running_totals(ids: np.ndarray, longest: int) -> np.ndarray:
    """A row per place: how often each group of words has occurred before it. Words count in groups by their number.

    Totals may start again from zero, but not within ``longest`` words.
    """
    size = math.isqrt(len(ids)) + 1  # the places stand in as many blocks as each block has places
    totals = np.zeros((size, size, GROUPS), count_type(longest))
    places, ours = totals.reshape(-1, GROUPS), np.flatnonzero(ids)
    places[ours + 1, ids[ours] % GROUPS] = 1
    for i in range(1, size):  # in all blocks at once
        totals[:, i] += totals[:, i - 1]
    totals[1:] += np.cumsum(totals[:-1, -1], axis=0, dtype=totals.dtype)[:, None]
    return places[:len(ids) + 1]


def shared_at_most(totals: np.ndarray, low: np.ndarray, high: np.ndarray, held: np.ndarray) -> np.ndarray:
    """No less than the longest common subsequence of each region ``low`` to ``high`` and its item.

    ``held`` has a row for each region, with its item's words by group.
    """
    return np.minimum(totals[np.maximum(low, high)] - totals[low], held).sum(1, dtype=totals.dtype)


def may_hold(totals: np.ndarray, low: np.ndarray, high: np.ndarray, held: np.ndarray) -> np.ndarray:
    """False for each region ``low`` to ``high`` that lacks one of the words that its row of ``held`` counts by group."""
    return (totals[np.maximum(low, high)] - totals[low] >= held).all(1)


def firsts(keys: np.ndarray) -> np.ndarray:
    """Where each of the ``keys`` occurs first, in the keys' order."""
    bits = len(keys).bit_length()
    ranked = np.sort((keys << bits) | np.arange(len(keys)))  # much faster than sorting places by key
    new = np.ones(len(keys), bool)
    new[1:] = np.diff(ranked >> bits) != 0
    return ranked[new] & ((1 << bits) - 1)


def judged(item: list[int], region: list[int], answer: list[int], most: int) -> tuple[float, bool]:
    """The share of ``item`` found in ``region`` in order, and whether that makes it a leak.

    At most ``most`` words of the item can be found. If those don't suffice
    alone, a region that lacks a word of the answer needs no comparison.
    """
    if most < COPIED * len(item) and not set(answer) <= set(region):
        return 0.0, False
    share = common_words(item, region) / len(item)
    return share, share >= COPIED or (share >= PARAPHRASED and common_words(answer, region) == len(answer))


def find_leaks(documents: DataFrame, benchmark: DataFrame, workspace: Workspace, answer: str | None = None) -> DataFrame:
    """``doc_id``, ``item_id``, ``cosine``, ``common`` (share of the item found) of every leaked benchmark item.

    ``answer`` names a column with the items' answers; without one, an item's
    last words are taken for its answer. Items and texts without words match
    nothing. Repeated documents are reported once.
    """
    rows = benchmark.where("text is not null").select(
        F.col("item_id").cast("long"), "text", (F.col(answer) if answer else F.lit(None)).cast("string")).distinct()
    found, block = None, []
    for row in rows.toLocalIterator():
        block.append(tuple(row))
        if len(block) == BLOCK_ITEMS:
            part, block = _search(documents, block, workspace), []
            found = part if found is None else found.unionByName(part)
    if block or found is None:
        part = _search(documents, block, workspace)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))


def _search(documents: DataFrame, block: list[tuple], workspace: Workspace) -> DataFrame:
    schema = "doc_id long, item_id long, cosine double, common double"
    block = sorted((i, w, words_of(a) or w[-ANSWER_WORDS:]) for i, t, a in block if (w := words_of(t)))
    if not block:
        return documents.sparkSession.createDataFrame([], schema)
    lexicon = Lexicon([w for _, *both in block for w in both])
    items, answers = ([lexicon.ids(x[k]) for x in block] for k in (1, 2))
    numbers = numbered(documents, lexicon, workspace)
    idf = word_weights(numbers, len(lexicon))
    idf[np.setdiff1d(np.arange(len(idf)), np.concatenate(items))] = 0  # words of answers alone
    space = latent_space(numbers, items, idf, workspace)
    owner, begin = (np.concatenate(x) for x in zip(*(
        (np.full(len(s), i), s) for i, s in enumerate(starts(len(x), ITEM_STRIDE) for x in items))))
    index = np.vstack([vectors(x, starts(len(x), ITEM_STRIDE), idf) @ space for x in items])
    index /= np.maximum(np.linalg.norm(index, axis=1, keepdims=True), 1e-9)
    meaning = idf[:, None] * space  # a passage's place is the sum over its words; other words add nothing
    meaning[0] = 0
    lengths = np.array([len(x) for x in items])
    reach = int(2 * lengths.max() + 2 * PASSAGE)  # no region has more words
    held, asked = (np.vstack([np.bincount(x % GROUPS, minlength=GROUPS) for x in texts]).clip(max=reach).astype(
        count_type(reach)) for texts in (items, answers))
    wanted = [(i, x.tolist(), a.tolist()) for (i, _, _), x, a in zip(block, items, answers)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch["doc_id"].to_pylist()
            for first, texts in slices_by_size(batch["words"], SLICE_BYTES):
                leaks = [(docs[first + text], *leak) for text, *leak in leaked(*in_a_row(texts))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*leaks) if leaks else [[]] * 4, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                    names=["doc_id", "item_id", "cosine", "common"])

    def leaked(ids: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """The texts' words stand in one row; a passage or region never leaves its own text."""
        edge = np.append(0, np.cumsum(sizes))
        text, at, ends = passages(sizes)
        known = np.append(0, np.cumsum(ids > 0))
        totals = running_totals(ids[ids > 0], reach)
        chosen = np.flatnonzero(known[ends] > known[at])  # without a word of the benchmark, a passage has no place
        step = max(1, COSINES // len(index))
        # Filled again for each part, since fresh memory takes longer than the product itself.
        cosines, close = (np.empty((min(step, len(chosen)), len(index)), t) for t in (np.float32, bool))
        word = np.empty((len(cosines), meaning.shape[1]), np.float32)
        for part in range(0, len(chosen), step):
            k = chosen[part:part + step]
            x = np.zeros((len(k), meaning.shape[1]), np.float32)
            for inside in at[k] + np.arange(PASSAGE)[:, None]:
                x += meaning.take(np.where(inside < ends[k], ids[np.minimum(inside, len(ids) - 1)], 0), axis=0,
                                  out=word[:len(k)], mode="clip")
            x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
            cosine = np.matmul(x, index.T, out=cosines[:len(k)])
            i, j = np.divmod(np.flatnonzero(np.greater_equal(cosine, COSINE, out=close[:len(k)])), len(index))
            begins = at[k[i]] - begin[j]  # where the item would start
            once = firsts(owner[j] * (len(ids) + BLOCK_ITEMS) + begins // STRIDE)
            for some in np.array_split(once, len(once) // 2_000 + 1):
                number, start, source = owner[j[some]], begins[some], text[k[i[some]]]
                slack = PASSAGE // 2 + lengths[number] // 8
                low = np.maximum(edge[source], start - slack)
                high = np.minimum(edge[source + 1], start + lengths[number] + slack)
                begun, done = known[low], known[np.maximum(low, high)]
                most = shared_at_most(totals, begun, done, held[number])
                near = np.flatnonzero(most >= PARAPHRASED * lengths[number])
                # Words that can't suffice alone need the whole answer beside them.
                whole = may_hold(totals, begun[near], done[near], asked[number[near]])
                for c in near[whole | (most[near] >= COPIED * lengths[number[near]])]:
                    item_id, item, answer = wanted[number[c]]
                    common, leak = judged(item, ids[low[c]:high[c]].tolist(), answer, most[c])
                    if leak:
                        yield int(source[c]), item_id, float(cosine[i[some[c]], j[some[c]]]), common

    return mapped(numbers, search, schema)


def drop_leaked(documents: DataFrame, benchmark: DataFrame, workspace: Workspace) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    leaks = staged(find_leaks(documents, benchmark, workspace).select("doc_id").distinct(), workspace, "leaks")
    return documents.join(small_or_shuffled(leaks), "doc_id", "left_anti").select(*documents.columns)
