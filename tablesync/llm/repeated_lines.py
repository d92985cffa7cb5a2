"""Removal of long passages that occurred earlier in the corpus, found by winnowing line hashes.

Copied passages often start and end inside a written line. So a line here is
any ``LINE`` consecutive words, one starting at every word. Of each ``WINDOW``
consecutive line hashes the smallest is kept as a fingerprint; two texts that
share ``LINE + WINDOW - 1`` words therefore share one for certain. Joining
equal fingerprints gives each later place its earliest one. From there the match
is extended word by word both ways. The earliest place may share only the line,
while a place in between has the whole passage; so the words around later places
that no match explains are compared with each other as well, by the hashes of all
runs of ``min_words`` words. Later runs are deleted, and the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.common import fresh_name, in_a_row, mapped, slices_by_size, small_or_shuffled, staged
from tablesync.sinks.workspace import Workspace

LINE = 8
WINDOW = 43
MIN_WORDS = LINE + WINDOW - 1
#: Every run of ``MIN_WORDS`` words around a line also holds this many words before the line, or after it.
HALF = WINDOW // 2
SLICE_BYTES = 1 << 18
#: For the end of a range that reaches to the end of its text.
NO_END = (1 << 31) - 1

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_rng = np.random.default_rng(20240501)
#: Random odd factors, one for each byte's place in its word and for each doubling of a line.
_FACTORS = _rng.integers(0, 1 << 63, 1 << 12, np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word in ``texts``: its hash, the index of its text and its first byte within the text."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    letter = ~_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = letter[firsts]
    start = np.flatnonzero(begins)
    if not len(start):
        return np.zeros(0, np.uint64), start, start
    place = np.arange(start[0], len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
    # Bytes before the first word are white space; white space after a word adds nothing.
    value = (data[start[0]:].astype(np.uint64) + np.uint64(1)) * _FACTORS[place & 4095] * letter[start[0]:]
    value = np.add.reduceat(value, start - start[0])
    value ^= value >> np.uint64(31)
    text = np.searchsorted(offsets, start, "right") - 1
    return value * _FACTORS[0], text, start - offsets[text]


def _ahead(values: np.ndarray, by: int, fill: int) -> np.ndarray:
    return np.append(values[by:], np.full(min(by, len(values)), fill, values.dtype))


def _joined(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on; ``length`` is a power of two."""
    size = 1
    while size < length:
        words = words + _ahead(words, size, 0) * _FACTORS[size % len(_FACTORS)]
        size *= 2
    return words


def winnowed(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the words that start a selected line, and the hashes of all lines."""
    line = _joined(words, LINE)
    line = line ^ (line >> np.uint64(29))
    line = line * _FACTORS[99]
    line ^= line >> np.uint64(32)
    whole = _ahead(text, LINE - 1, -1) == text
    # The low bits hold the place, so that of equal hashes in a window the first one wins.
    bits = np.uint64(max(1, int(len(words)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    ranked = np.where(whole, (line & ~low) | np.arange(len(words), dtype=np.uint64), top)
    size = 1
    while size * 2 <= WINDOW:
        ranked = np.minimum(ranked, _ahead(ranked, size, top))
        size *= 2
    ranked = np.minimum(ranked, _ahead(ranked, WINDOW - size, top))
    chosen = np.unique(ranked[ranked != top] & low).astype(np.int64)
    return chosen, line


def _stretch(line: np.ndarray, at: np.ndarray) -> pa.Array:
    """32 bits that stand for the ``HALF + LINE`` words from each place on; arbitrary if the text ends before."""
    value = sum(line.take(at + k, mode="clip") * _FACTORS[k + 1] for k in (*range(0, HALF, LINE), HALF))
    return pa.array((value >> np.uint64(32)).astype(np.uint32).view(np.int32))


def line_fingerprints(documents: DataFrame) -> DataFrame:
    """``hash``, ``doc_id`` and ``at`` (the number of its first word) of every selected line.

    ``before`` and ``after`` stand for the line with the ``HALF`` words on that side.
    """
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, texts in slices_by_size(batch["text"], SLICE_BYTES):
                words, text, _ = word_hashes(texts)
                chosen, line = winnowed(words, text)
                begin = np.searchsorted(text, text[chosen])
                yield pa.RecordBatch.from_arrays([
                    pa.array(line[chosen].view(np.int64)), pa.array(ids[first + text[chosen]]),
                    pa.array((chosen - begin).astype(np.int32)), _stretch(line, chosen - HALF), _stretch(line, chosen)],
                    names=["hash", "doc_id", "at", "before", "after"])

    return mapped(documents.select("doc_id", "text").where("doc_id is not null"),
                  select, "hash long, doc_id long, at int, before int, after int")


def first_places(marks: DataFrame, keys: list[str], workspace: Workspace, name: str) -> DataFrame:
    """Of all ``keys`` with several rows: the places ``first`` and ``last``, by doc_id and then by word, and their number ``n``.

    A very common key costs each task one row here. The result is stored, so
    that Spark can split the rows of such a key when it joins them.
    """
    place = F.struct("doc_id", "at")
    places = marks.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
    return staged(places.where("n > 1"), workspace, name)


def later_places(marks: DataFrame, first: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``marks`` that ``first`` has an earlier place for."""
    return marks.join(small_or_shuffled(first.select(*keys, "first")), keys).where("struct(doc_id, at) > first")


def repeated_places(marks: DataFrame, first: DataFrame, keys: list[str]) -> DataFrame:
    """``doc_id`` and ``at`` of every place that has an earlier one, and the earliest as ``first``.

    Most keys that repeat have two places, which ``first`` holds already; only the others need a join.
    """
    twice = first.where("n = 2 and last > first").select("last.doc_id", "last.at", "first")
    return twice.union(later_places(marks, first.where("n > 2"), keys).select("doc_id", "at", "first"))


def matched_runs(marks: DataFrame, first: DataFrame) -> DataFrame:
    """``doc_id``, ``other``, ``shift`` and the words ``low`` to ``high`` whose lines occur ``shift`` words back in ``other``.

    ``other`` has the earliest place of a line.
    """
    later = repeated_places(marks, first, ["hash"])
    return later.groupBy("doc_id", F.col("first.doc_id").alias("other"), (F.col("at") - F.col("first.at")).alias(
        "shift")).agg(F.min("at").alias("low"), (F.max("at") + LINE).alias("high"))


def _word_table(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """For the documents in ``wanted``: 32-bit word hashes, four bytes each in one binary value."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for first, texts in slices_by_size(batch["text"], SLICE_BYTES):
                words, text, _ = word_hashes(texts)
                parts = np.split((words >> np.uint64(32)).astype("<u4"), np.searchsorted(text, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays([ids.slice(first, len(texts)), pa.array(
                    [p.tobytes() for p in parts], pa.binary())], names=["doc_id", "words"])

    held = documents.select("doc_id", "text").join(small_or_shuffled(wanted), "doc_id", "left_semi")
    return mapped(held, cut, "doc_id long, words binary")


def equal_stretches(here: pa.Array, there: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, begin and end of each stretch of at least ``min_words`` words that a row's two aligned word lists have in common."""
    (a, in_a), (b, in_b) = in_a_row(here), in_a_row(there)
    size = np.minimum(in_a, in_b)
    end = np.cumsum(size + 1)  # after each row's words comes a place that counts as different
    inside = np.ones(end[-1] if len(end) else 0, bool)
    inside[end - 1] = False
    place = np.arange(size.sum())
    first = np.cumsum(size) - size
    a, b = (x[place + np.repeat(np.cumsum(n) - n - first, size)] for x, n in ((a, in_a), (b, in_b)))
    inside[inside] = a == b
    stop = np.flatnonzero(~inside)
    start = np.append(0, stop + 1)[:-1]
    long = stop - start >= min_words
    start, stop = start[long], stop[long]
    row = np.searchsorted(end, start, "right")
    begin = (end - size - 1)[row]
    return row, start - begin, stop - begin


def without_overlaps(doc: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray) -> list[np.ndarray]:
    """The same ranges with those of a document made one whose parts from ``a`` to ``known`` touch or overlap."""
    if not len(doc):
        return [doc, a, b, known]
    order = np.lexsort((a, doc))
    doc, a, b, known = (x[order] for x in (doc, a, b, known))
    # Later documents count from further on, so that no range reaches into the next document's.
    ahead = np.cumsum(np.diff(doc, prepend=doc[0]) != 0) << 32
    reach = np.maximum.accumulate(ahead + known)
    begin = np.flatnonzero(np.append(True, (ahead + a)[1:] > reach[:-1]))
    return [doc[begin], a[begin], np.maximum.reduceat(b, begin), np.maximum.reduceat(known, begin)]


def merged(found: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, its ranges ``a`` to ``b`` with those that touch or overlap made one."""
    # A text that repeats itself has one for nearly every line.
    found = found.groupBy("doc_id", "a").agg(F.max("b").alias("b"))
    in_order = Window.partitionBy("doc_id").orderBy("a")
    reach = F.max("b").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begun = found.withColumn("new", F.when(F.col("a") <= reach, 0).otherwise(1))
    spans = begun.withColumn("span", F.sum("new").over(in_order)).groupBy("doc_id", "span").agg(
        F.min("a").alias("a"), F.max("b").alias("b"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))


def compared_runs(runs: DataFrame, words: DataFrame, min_words: int) -> DataFrame:
    """``doc_id`` and the words ``a`` to ``b`` of all runs that equal the place that ``runs`` names for them.

    Runs of ``min_words`` words that start from ``a`` to before ``known`` are thereby known to be repeated.
    """
    # Every run of min_words words that holds one of the lines lies within.
    part = lambda start: F.expr(f"substring(words, int(4 * ({start}) + 1), int(4 * (high + {min_words} - begin)))")
    there = runs.withColumn("begin", F.greatest(F.lit(0), F.col("shift"), F.col("low") - min_words))
    there = there.join(words.withColumnRenamed("doc_id", "other"), "other").select(
        "doc_id", "begin", "high", part("begin - shift").alias("there"))
    both = there.join(words, "doc_id").select("doc_id", "begin", part("begin").alias("here"), "there", F.expr(
        f"if(length(words) <= 4 * (high + {min_words}), int(length(words) / 4), -1)").alias("end"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, here in slices_by_size(batch["here"], SLICE_BYTES):
                part = batch.slice(first, len(here))
                row, a, b = equal_stretches(here, part["there"], min_words)
                doc, begin, end = (part[c].to_numpy()[row] for c in ("doc_id", "begin", "end"))
                a, b = begin + a, begin + b
                known = np.where(b == end, NO_END, b - min_words + 1)
                doc, *ranges = without_overlaps(doc, a, b, known)
                yield pa.RecordBatch.from_arrays([pa.array(doc), *(pa.array(x.astype(np.int32)) for x in ranges)],
                                                 names=["doc_id", "a", "b", "known"])

    found = mapped(both, compare, "doc_id long, a int, b int, known int")
    return found.groupBy("doc_id", "a").agg(F.max("b").alias("b"), F.max("known").alias("known"))


def _inside(ranges: pa.Array, low: str, high: str, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether each place lies in one of its text's ``ranges``; a text's ``size`` places count from ``first``."""
    text = np.repeat(np.arange(len(ranges)), pc.list_value_length(ranges).fill_null(0).to_numpy())
    ranges = ranges.flatten()
    begin = np.clip(ranges.field(low).to_numpy(), 0, size[text])
    end = np.clip(ranges.field(high).to_numpy(), begin, size[text])
    places = int(size.sum()) + 1
    return np.cumsum(np.bincount(first[text] + begin, minlength=places) - np.bincount(first[text] + end, minlength=places))[:-1] > 0


def _run_hashes(words: DataFrame, min_words: int) -> DataFrame:
    """Two hashes, ``head`` and ``tail``, of the run of ``min_words`` words at each place in ``starts`` but not in ``known``."""
    length = 1 << (min_words.bit_length() - 1)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices_by_size(batch["words"], SLICE_BYTES):
                part = batch.slice(start, len(texts))
                own, size = in_a_row(texts)
                runs = np.maximum(0, size - min_words + 1)
                first = np.cumsum(runs) - runs
                run = np.flatnonzero(_inside(part["starts"], "low", "high", first, runs)
                                     & ~_inside(part["known"], "a", "b", first, runs))
                text = np.searchsorted(first + runs, run, "right")
                at = run - first[text]
                place = at + (np.cumsum(size) - size)[text]
                line = _joined(own.view(np.uint32).astype(np.uint64), length).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(line[place]), pa.array(line[place + min_words - length]),
                    pa.array(part["doc_id"].to_numpy()[text]), pa.array(at.astype(np.int32))],
                    names=["head", "tail", "doc_id", "at"])

    return mapped(words, hashed, "head long, tail long, doc_id long, at int")


def remaining_runs(marks: DataFrame, first: DataFrame, found: DataFrame, words: DataFrame, workspace: Workspace,
                   min_words: int) -> DataFrame:
    """``doc_id`` and the words ``a`` to ``b`` of repeated runs that the earliest places of their lines don't have.

    Such a run and its first occurrence both lie at later places of one line,
    and have the words before or after that line in common too.
    """
    known = staged(merged(found.select("doc_id", "a", F.col("known").alias("b"))), workspace, "known").withColumnRenamed(
        "spans", "known")
    later = later_places(marks, first.where("n > 2"), ["hash"])
    unexplained = later.join(small_or_shuffled(known), "doc_id", "left").where(
        f"known is null or not exists(known, x -> x.a <= greatest(0, at - {WINDOW - 1}) and x.b > at)")
    sides = staged(unexplained.select("doc_id", F.expr(f"""inline(array(
        struct(xxhash64(hash, before, 0) as side, at - {WINDOW - 1} as low, at - {HALF} as high),
        struct(xxhash64(hash, after, 1) as side, at - {HALF} as low, at + 1 as high)))""")), workspace, "sides")
    shared = staged(sides.groupBy("side").count().where("count > 1").select("side"), workspace, "shared")
    starts = sides.join(small_or_shuffled(shared), "side", "left_semi").groupBy("doc_id").agg(
        F.collect_list(F.struct("low", "high")).alias("starts"))
    starts = staged(starts.join(known, "doc_id", "left"), workspace, "starts")
    runs = staged(_run_hashes(words.join(small_or_shuffled(starts), "doc_id"), min_words), workspace, "hashes")
    keys = ["head", "tail"]
    later = repeated_places(runs, first_places(runs, keys, workspace, "first_runs"), keys)
    return later.select("doc_id", F.col("at").alias("a"), (F.col("at") + min_words).alias("b"))


def repeated_spans(documents: DataFrame, workspace: Workspace, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id`` and ``spans`` (pairs of first word and end) of all words in runs that occurred earlier."""
    if min_words < MIN_WORDS:
        raise ValueError(f"runs under {MIN_WORDS} words can't be found for certain")
    marks = staged(line_fingerprints(documents), workspace, "fingerprints")
    first = first_places(marks, ["hash"], workspace, "first")
    runs = staged(matched_runs(marks, first), workspace, "runs")
    wanted = staged(runs.select("doc_id").union(runs.select("other")).distinct(), workspace, "wanted")
    words = staged(_word_table(documents, wanted), workspace, "words")
    found = staged(compared_runs(runs, words, min_words), workspace, "found")
    more = remaining_runs(marks, first, found, words, workspace, min_words)
    return merged(found.select("doc_id", "a", "b").union(more))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words from each span's first to its end, and without the white space after them."""
    data = text.encode()
    letter = np.append(False, ~_SPACE[np.frombuffer(data, np.uint8)])
    start = [*np.flatnonzero(letter[1:] & ~letter[:-1]).tolist(), len(data)]
    kept, at = [], 0
    for first, end in sorted(spans):
        kept.append(data[at:max(at, start[first])])
        at = max(at, start[end])
    return b"".join([*kept, data[at:]]).decode()


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([t if t is None or s is None else without_spans(t, [(x["a"], x["b"]) for x in s])
                      for t, s in zip(texts, spans)], dtype=object)


def drop_repeated_lines(documents: DataFrame, workspace: Workspace, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` whose texts lack every run of ``min_words`` words or more that occurred earlier.

    Earlier means in a document of smaller ``doc_id``, or further up in the
    same one. A copy of a whole document keeps its row and loses its text. White
    space after a deleted word goes with it. NULL texts stay NULL.
    """
    spans = staged(repeated_spans(documents, workspace, min_words), workspace, "spans")
    gone = fresh_name(documents, "spans")
    joined = documents.join(small_or_shuffled(spans.withColumnRenamed("spans", gone)), "doc_id", "left")
    # Only texts that lose something go through Python.
    cut = F.when(F.col(gone).isNull(), F.col("text")).otherwise(
        F.pandas_udf(_cut, "string")(F.when(F.col(gone).isNotNull(), F.col("text")), F.col(gone)))
    return joined.withColumn("text", cut).select(*documents.columns)
