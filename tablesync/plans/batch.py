"""Several syncs run as one batch: validate and stage everything, then publish by group.

Every sync is checked and its change set staged before anything is written.
Then each group publishes all of its tables or none: a group is published
only when every sync in it passed, and a failure while switching reverts the
tables already switched (see :func:`tablesync.sinks.catalog.publish_group`).
Spark has no cross-table transaction, so readers may briefly see a mix of old
and new tables of one group while it switches.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesync.functions import messages as M
from tablesync.plans.keyed import SyncPlan, plan_keyed
from tablesync.plans.keyless import plan_keyless
from tablesync.plans.report import SyncReport
from tablesync.sinks.catalog import CatalogTable, publish_group
from tablesync.sinks.workspace import Workspace


@dataclass
class SyncSpec:
    """One requested sync."""

    name: str
    group: str
    source: DataFrame
    target: CatalogTable
    mode: str = "keyed"
    keys: list[str] | None = None
    id_column: str | None = None
    max_deletes: int | None = None
    on_bad_key: str = "error"
    on_duplicates: str = "error"
    defaults: dict | None = None
    options: dict = field(default_factory=dict)


@dataclass
class SyncOutcome:
    spec: SyncSpec
    plan: SyncPlan
    published: bool = False

    @property
    def report(self) -> SyncReport:
        return self.plan.report


def plan_spec(spec: SyncSpec, workspace: Workspace) -> SyncPlan:
    """Check and stage one requested sync."""
    if spec.mode == "keyed":
        return plan_keyed(spec.source, spec.target, spec.keys, workspace, max_deletes=spec.max_deletes,
                          on_bad_key=spec.on_bad_key, defaults=spec.defaults, **spec.options)
    if spec.mode == "keyless":
        return plan_keyless(spec.source, spec.target, spec.id_column, workspace, max_deletes=spec.max_deletes,
                            on_duplicates=spec.on_duplicates, defaults=spec.defaults, **spec.options)
    return SyncPlan(SyncReport.failure(M.COMPARE_FAILED, f"unknown sync mode {spec.mode!r}"), spec.source)


def _plan_or_fail(spec: SyncSpec, workspace: Workspace) -> SyncOutcome:
    try:
        plan = plan_spec(spec, workspace)
    except Exception as exc:
        plan = SyncPlan(SyncReport.failure(M.COMPARE_FAILED, f"planning failed: {exc}"), spec.source)
    return SyncOutcome(spec, plan)


def publish_plans(plans: list[SyncPlan]) -> bool:
    """Publish several plans made from catalog tables as one: all tables change, or none.

    Refuses if any plan failed, or if another writer has changed one of the
    tables since it was compared, unchanged tables included. Then every plan's
    report says so.
    """
    if not all(p.report.ok for p in plans):
        return False
    if not any(p.has_changes for p in plans):
        return True
    items = [(p.target, p.new_table if p.has_changes else None, p.base, p.note) for p in plans]
    if publish_group(items):
        return True
    for p in plans:
        p.report = SyncReport.failure(M.APPLY_FAILED, "publishing the group failed; no table changed")
    return False


def _publish(members: list[SyncOutcome]) -> None:
    done = publish_plans([o.plan for o in members])
    for o in members:
        o.published = done


def sync_many(specs: list[SyncSpec], workspace: Workspace, *, parallel: int = 4) -> list[SyncOutcome]:
    """Plan every sync, then publish each group all or nothing; one outcome per spec, in order.

    Independent syncs are planned, and independent groups published, from up to
    ``parallel`` driver threads, so their Spark jobs share the cluster instead
    of queueing one batch after another. Every plan finishes before any group
    publishes. Two requests must not target the same table.
    """
    if len({s.target.name for s in specs}) != len(specs):
        raise ValueError("two syncs of one batch target the same table")
    workers = max(1, min(parallel, len(specs)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        outcomes = list(pool.map(lambda spec: _plan_or_fail(spec, workspace), specs))
    groups: dict[str, list[SyncOutcome]] = {}
    for o in outcomes:
        groups.setdefault(o.spec.group, []).append(o)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(groups)))) as pool:
        list(pool.map(_publish, groups.values()))
    return outcomes


BATCH_REPORT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("rc", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("inserts", T.LongType()),
    T.StructField("updates", T.LongType()),
    T.StructField("deletes", T.LongType()),
    T.StructField("published", T.BooleanType()),
])


def outcomes_df(spark: SparkSession, outcomes: list[SyncOutcome]) -> DataFrame:
    """One report row per sync of the batch."""
    rows = [(o.spec.name, o.spec.group, o.report.rc, o.report.reason, o.report.inserts, o.report.updates,
             o.report.deletes, o.published) for o in outcomes]
    return spark.createDataFrame(rows, BATCH_REPORT_SCHEMA)
