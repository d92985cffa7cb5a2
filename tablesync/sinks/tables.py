"""Writing rows once so that later steps read the same stored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def stage_frame(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                counts: dict[str, Column] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Write ``df`` once and read it back with its declared schema.

    Later steps (guards, the apply) all read the same stored rows, and the
    lineage back to the inputs is cut. ``counts`` are aggregates taken while
    writing, so that no job reads the rows again to count them.
    """
    watch, rows = Observation(), df
    if counts:
        rows = df.observe(watch, *[column.alias(name) for name, column in counts.items()])
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])
    return stored, {name: int(watch.get[name] or 0) for name in counts or {}}


def write_changes(changes: DataFrame, path: str, op_col: str = "op") -> DataFrame:
    """Save a change set once, split by ``op``, and read it back: a dry run that later steps reuse."""
    return stage_frame(changes, path, partition_by=[op_col])[0]
