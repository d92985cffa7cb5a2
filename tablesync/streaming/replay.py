"""Snapshot replay fed by Structured Streaming.

Snapshot files land in a folder, in any grouping: a file may hold several
snapshots, and a snapshot may be spread over files that land apart. A file
stream copies new rows to the workspace, split by snapshot and each exactly
once. Snapshots that are complete are then applied in step order, each as one
guarded sync (see :mod:`tablesync.plans.replay`).

Restarts are safe twice over: the stream's checkpoint records which files were
copied, and the notes of the destination's versions say which steps were published.
One report row per step is kept in ``<workspace>/step-reports``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.plans.replay import STEP_REPORT_SCHEMA, StepReport, replay_snapshots
from tablesync.sinks.catalog import CatalogTable
from tablesync.sinks.workspace import Workspace


def stream_replay(spark: SparkSession, source: str, schema: T.StructType, step_col: str, keys: list[str],
                  columns: list[str], target: CatalogTable, workspace: Workspace, checkpoint: str, *,
                  max_delete_share: float | None = 0.2, files_per_batch: int | None = None,
                  complete: Iterable[int] | None = None) -> list[StepReport]:
    """Take in all files that have landed, apply the complete snapshots, and return one report per step.

    ``complete`` names the steps whose producer says that all rows have landed;
    the others wait for a later call with the same ``workspace`` and
    ``checkpoint``. None means that everything has landed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arrived = f"{workspace.root}/arrived"
    taken = reader.parquet(source).where(F.col(step_col).isNotNull()).writeStream.format("parquet").partitionBy(step_col)
    taken.option("checkpointLocation", checkpoint).option("path", arrived).trigger(availableNow=True).start(
        ).awaitTermination()
    snapshots = spark.read.schema(schema).parquet(arrived)
    if complete is not None:
        snapshots = snapshots.where(F.col(step_col).isin(list(complete)))
    return replay_snapshots(snapshots, step_col, keys, columns, target, workspace, max_delete_share=max_delete_share,
                            reports_path=f"{workspace.root}/step-reports")


def stream_step_reports(spark: SparkSession, workspace: Workspace, step_col: str = "snap_no") -> DataFrame:
    """The report rows the streaming replay has written so far."""
    schema = T.StructType([T.StructField(step_col if f.name == "step" else f.name, f.dataType)
                           for f in STEP_REPORT_SCHEMA.fields])
    return spark.read.schema(schema).parquet(f"{workspace.root}/step-reports")
