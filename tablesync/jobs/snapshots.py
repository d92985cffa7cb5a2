"""Jobs that replay the quarterly staff snapshots (roster_snapshots) into a destination.

Each snapshot is a full extract of a staff population, keyed within the
snapshot by (org_code, person_no). Replaying them in snap_no order, each as a
guarded keyed sync, builds the destination a reporting copy would hold; a step
that would delete more than 20% of the destination's rows is refused, because
whole organisations can be missing from one quarter's extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.jobs.tables import SCHEMAS, SNAPSHOT_COLUMNS, SNAPSHOT_KEY, load, new_table
from tablesync.plans.replay import change_log, published_steps, replay_snapshots, step_reports_df
from tablesync.sinks.catalog import CatalogTable
from tablesync.sinks.workspace import Workspace
from tablesync.streaming.replay import stream_replay

MAX_DELETE_SHARE = 0.2
STEP = "snap_no"

_SNAP = {f.name: f for f in SCHEMAS["roster_snapshots"].fields}
# The replay destination: the snapshot key and the six synced columns.
DESTINATION_SCHEMA = T.StructType([T.StructField(c, _SNAP[c].dataType) for c in SNAPSHOT_KEY + SNAPSHOT_COLUMNS])
CHANGE_SCHEMA = T.StructType([T.StructField("op", T.StringType())] + list(DESTINATION_SCHEMA.fields))


def replay_target(spark: SparkSession, workspace: Workspace) -> CatalogTable:
    """An empty destination for the replay, kept in the workspace."""
    return new_table(workspace, "staff", DESTINATION_SCHEMA, keys=SNAPSHOT_KEY)


def _replay(spark: SparkSession, data_dir: str):
    ws = Workspace(spark)
    snapshots = load(spark, data_dir, "roster_snapshots")
    target = replay_target(spark, ws)
    reports = replay_snapshots(snapshots, STEP, SNAPSHOT_KEY, SNAPSHOT_COLUMNS, target, ws,
                               max_delete_share=MAX_DELETE_SHARE, reports_path=f"{ws.root}/step-reports")
    return snapshots, target, reports


def snapshot_series_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per snapshot: the step's outcome and the destination's rows after it."""
    _, _, reports = _replay(spark, data_dir)
    return step_reports_df(spark, reports, STEP)


def snapshot_series_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination after replaying every snapshot."""
    _, target, _ = _replay(spark, data_dir)
    return target.read()


def snapshot_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change the accepted steps applied: snap_no, op, key and new values."""
    _, _, reports = _replay(spark, data_dir)
    return change_log(spark, reports, CHANGE_SCHEMA, STEP)


def validity_history(changes: DataFrame, step_times: DataFrame, keys: list[str], columns: list[str],
                     step: str = STEP, time_col: str = "snap_ts") -> DataFrame:
    """Versions of each key from a change log, as a system-versioned table keeps them.

    An insert or update opens a version at its step's time; the key's next
    change (an update or a delete) closes it. Each key has at most one change
    per step, so the window per key stays small.
    """
    timed = changes.join(F.broadcast(step_times), on=step, how="inner")  # one row per step
    w = Window.partitionBy(*keys).orderBy(step)
    closed = timed.withColumn("valid_to", F.lead(time_col).over(w))
    return closed.where(F.col("op").isin("insert", "update")).select(
        *keys, *columns, F.col(time_col).alias("valid_from"), "valid_to")


def snapshot_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's value sets with the quarter they became valid and the quarter they ended."""
    snapshots, _, reports = _replay(spark, data_dir)
    log = change_log(spark, reports, CHANGE_SCHEMA, STEP)
    times = snapshots.groupBy(STEP).agg(F.max("snap_ts").alias("snap_ts"))
    return validity_history(log, times, SNAPSHOT_KEY, SNAPSHOT_COLUMNS)


def snapshot_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: rows, distinct keys, and how many keys of the previous snapshot are missing."""
    snapshots = load(spark, data_dir, "roster_snapshots")
    key_ok = F.col("org_code").isNotNull() & F.col("person_no").isNotNull()
    sizes = snapshots.groupBy(STEP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(key_ok, F.struct("org_code", "person_no"))).alias("distinct_keys"))
    # One row per snapshot: which snapshot follows it.
    order = Window.orderBy(STEP)
    follows = sizes.select(STEP, F.lead(STEP).over(order).alias("next_snap"),
                           F.col("distinct_keys").alias("prev_keys"))
    keys = snapshots.where(key_ok).select(STEP, "org_code", "person_no").distinct()
    carried = keys.join(F.broadcast(follows.select(STEP, "next_snap")), on=STEP).where(F.col("next_snap").isNotNull())
    missing = (carried.join(keys.withColumnRenamed(STEP, "next_snap"), on=["next_snap", "org_code", "person_no"],
                            how="left_anti")
               .groupBy("next_snap").agg(F.count(F.lit(1)).alias("missing")))
    prev = follows.where(F.col("next_snap").isNotNull()).select(F.col("next_snap").alias(STEP), "prev_keys")
    out = (sizes.join(prev, on=STEP, how="left")
                .join(missing.withColumnRenamed("next_snap", STEP), on=STEP, how="left"))
    first = F.col("prev_keys").isNull()
    missing_col = F.when(first, F.lit(None)).otherwise(F.coalesce(F.col("missing"), F.lit(0))).cast("long")
    share = F.when(first, F.lit(None)).otherwise(F.try_divide(missing_col, F.col("prev_keys"))).cast("double")
    return out.select(
        F.col(STEP).cast("int").alias(STEP), F.col("rows").cast("long").alias("rows"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
        missing_col.alias("missing_from_previous"), share.alias("missing_share"),
        F.coalesce(share > F.lit(MAX_DELETE_SHARE), F.lit(False)).alias("partial"))


def snapshot_stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay fed by Structured Streaming over the snapshot files; returns the final destination."""
    ws = Workspace(spark)
    target = replay_target(spark, ws)
    stream_replay(spark, f"{data_dir.rstrip('/')}/roster_snapshots*.parquet", SCHEMAS["roster_snapshots"], STEP,
                  SNAPSHOT_KEY, SNAPSHOT_COLUMNS, target, ws, f"{ws.root}/stream-checkpoint",
                  max_delete_share=MAX_DELETE_SHARE)
    return target.read()


def snapshot_replay_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay stopped after its middle step, then resumed on the same destination.

    Columns: ``run`` (1 for the stopped run, 2 for the resumed one), the step
    report columns, and ``from_history``: true where the resumed run took the
    step's report from the notes of the destination's versions instead of applying it
    again. Run 2 must equal an uninterrupted replay, so no step is applied twice
    or skipped.
    """
    ws = Workspace(spark)
    snapshots = load(spark, data_dir, "roster_snapshots")
    steps = [int(r[0]) for r in snapshots.select(STEP).where(F.col(STEP).isNotNull()).distinct()
             .orderBy(STEP).collect()]
    if not steps:
        return step_reports_df(spark, [], STEP).select(
            F.lit(1).alias("run"), "*", F.lit(False).alias("from_history")).where(F.lit(False))
    stop = steps[(len(steps) + 1) // 2 - 1]
    target = replay_target(spark, ws)
    options = dict(max_delete_share=MAX_DELETE_SHARE)
    first = replay_snapshots(snapshots.where(F.col(STEP) <= stop), STEP, SNAPSHOT_KEY, SNAPSHOT_COLUMNS, target, ws,
                             **options)
    history = set(published_steps(target))
    second = replay_snapshots(snapshots, STEP, SNAPSHOT_KEY, SNAPSHOT_COLUMNS, target, ws, **options)
    runs = [step_reports_df(spark, first, STEP).select(F.lit(1).alias("run"), "*", F.lit(False).alias("from_history"))]
    resumed = step_reports_df(spark, second, STEP)
    runs.append(resumed.select(F.lit(2).alias("run"), "*",
                               F.col(STEP).isin(sorted(history)).alias("from_history")))
    return runs[0].unionByName(runs[1])
