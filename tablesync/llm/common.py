"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.sinks.workspace import Workspace

#: A table of at most this many narrow rows may be broadcast; a larger one is joined by shuffling.
BROADCAST_ROWS = 200_000
#: Spark's limit for the bytes that a Python worker gets at once, and the value for texts.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Python workers get a few megabytes at once, not 10,000 texts of any length, unless the session has its own limit."""
    if spark.conf.get(BATCH_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_LIMIT)


def staged(df: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """``df`` written to the shared workspace and read back, so later steps never compute it again."""
    path = workspace.path(name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mapped(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow``, after which workers give memory back instead of keeping it for the next task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()  # Arrow's batches
        pa.system_memory_pool().release_unused()  # what numpy and other libraries had

    return df.mapInArrow(run, schema)


def small_or_shuffled(stored: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``stored`` marked for a broadcast join if its counted rows are few, else left to a shuffle join."""
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` doesn't have."""
    name = f"__{stem}"
    while name.lower() in {c.lower() for c in df.columns}:
        name = f"__{stem}_{uuid.uuid4().hex[:6]}"
    return name


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of ``texts`` with their first index, each of about ``max_bytes`` or one longer text."""
    sizes = pc.binary_length(texts).fill_null(0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield start, texts.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, texts.slice(start)


def in_a_row(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of all ``texts``, held as four bytes for each word, and how many words each text has."""
    return np.frombuffer(b"".join(texts.to_pylist()), np.int32), pc.binary_length(texts).to_numpy() // 4
