"""Replay a series of full snapshots into one destination, one guarded sync per snapshot.

Snapshots are applied strictly in step order. Each step is a keyed sync of the
destination from that snapshot, with bad keys skipped, and a guard that refuses
the step when it would delete more than a share of the destination's rows: an
incomplete extract is refused instead of deleting people, and the next step
compares against the unchanged destination.

Every accepted step that changes something is published as one new version of
the destination. The version's note, a table property, carries the step number,
the counts and the staged change set's location, and the reports of the refused
or unchanged steps since the version before. So the table itself says how every
step up to the last published one ended. A restart resumes after that one; later steps are
evaluated again against the same destination, which gives the same outcome.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.plans.keyed import plan_keyed
from tablesync.sinks.catalog import CatalogTable
from tablesync.sinks.workspace import Workspace

STEP_REPORT_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("rc", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("inserts", T.LongType()),
    T.StructField("updates", T.LongType()),
    T.StructField("deletes", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])

#: Code and reason of a step that came too late.
LATE_STEP = -2, "late_step"


@dataclass
class StepReport:
    """Outcome of one replay step."""

    step: int
    rc: int
    reason: str
    inserts: int
    updates: int
    deletes: int
    rows_after: int
    changes_path: str | None = None

    def as_tuple(self) -> tuple:
        return (self.step, self.rc, self.reason, self.inserts, self.updates, self.deletes, self.rows_after)


_STEP_FIELDS = set(StepReport.__dataclass_fields__)


def published_steps(target: CatalogTable) -> dict[int, StepReport]:
    """Steps up to the last one published to ``target``, refused ones included, read from its versions' notes."""
    return {int(step["step"]): StepReport(**{k: step[k] for k in _STEP_FIELDS if k in step})
            for note in target.notes() if "step" in note for step in [*note["earlier"], note]}


def replay_step(snapshot: DataFrame, step: int, keys: list[str], target: CatalogTable, workspace: Workspace, *,
                max_delete_share: float | None = 0.2, on_bad_key: str = "skip",
                earlier: Sequence[StepReport] = ()) -> StepReport:
    """Sync ``target`` from one complete snapshot and publish the step if it is accepted.

    ``earlier`` steps, which published nothing, are noted with the version.
    """
    plan = plan_keyed(snapshot, target, keys, workspace, on_bad_key=on_bad_key, max_delete_share=max_delete_share)
    rep, before = plan.report, plan.base.rows
    if before is None:
        before = plan.destination.count()
    info = StepReport(step, rep.rc, rep.reason, rep.inserts, rep.updates, rep.deletes, before + rep.inserts - rep.deletes,
                      plan.changes_path if rep.ok else None)
    if plan.has_changes:
        target.publish(plan.new_table, plan.base, {**plan.note, **asdict(info), "earlier": [asdict(r) for r in earlier]})
    return info


def replay_snapshots(snapshots: DataFrame, step_col: str, keys: list[str], columns: list[str],
                     target: CatalogTable, workspace: Workspace, *, max_delete_share: float | None = 0.2,
                     on_bad_key: str = "skip", reports_path: str | None = None) -> list[StepReport]:
    """Apply every snapshot of ``snapshots`` in ``step_col`` order; one report per step.

    Only the step numbers reach the Spark driver; each step's rows are selected
    with a filter that Spark pushes into the scan. With ``reports_path`` the
    report rows that aren't there yet are appended, so that a restart leaves one
    row per step. A step that arrives after a later one was published is refused
    as ``late_step``: it would take the destination back in time.
    """
    steps = [int(r[0]) for r in snapshots.select(step_col).where(F.col(step_col).isNotNull())
             .distinct().orderBy(step_col).collect()]
    done = published_steps(target)
    last = max(done, default=None)
    reports, unpublished = [], []
    for k in steps:
        if k in done:
            reports.append(done[k])
            continue
        if last is not None and k < last:
            reports.append(StepReport(k, *LATE_STEP, 0, 0, 0, target.read().count()))
            continue
        snap = snapshots.where(F.col(step_col) == k).select(*keys, *columns)
        report = replay_step(snap, k, keys, target, workspace, max_delete_share=max_delete_share,
                             on_bad_key=on_bad_key, earlier=unpublished)
        published = report.rc == 0 and report.inserts + report.updates + report.deletes > 0
        unpublished = [] if published else [*unpublished, report]
        reports.append(report)
    if reports_path is not None:
        spark = snapshots.sparkSession
        try:
            known = {r[0] for r in spark.read.parquet(reports_path).select(step_col).collect()}
        except AnalysisException:  # nothing has been reported there yet
            known = set()
        new = [r for r in reports if r.step not in known]
        if new:
            step_reports_df(spark, new, step_col).coalesce(1).write.mode("append").parquet(reports_path)
    return reports


def step_reports_df(spark: SparkSession, reports: list[StepReport], step_name: str = "step") -> DataFrame:
    df = spark.createDataFrame([r.as_tuple() for r in reports], STEP_REPORT_SCHEMA)
    return df.withColumnRenamed("step", step_name)


def change_log(spark: SparkSession, reports: list[StepReport], change_schema: T.StructType,
               step_name: str = "step") -> DataFrame:
    """Every change of the accepted steps, read back from their staged change sets."""
    parts = []
    for r in reports:
        if r.rc == 0 and r.changes_path and (r.inserts + r.updates + r.deletes) > 0:
            staged = spark.read.schema(change_schema).parquet(r.changes_path).where(F.col("op") != "skip")
            parts.append(staged.select(F.lit(r.step).cast("int").alias(step_name),
                                       *[F.col(f"`{c}`") for c in change_schema.names]))
    if not parts:
        empty = T.StructType([T.StructField(step_name, T.IntegerType())] + list(change_schema.fields))
        return spark.createDataFrame([], empty)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
