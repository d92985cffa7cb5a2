"""Publishing syncs of different slices of one table that ran at the same time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions import messages as M
from tablesync.operators.apply import delete_by_id
from tablesync.operators.diff import DELETE, INSERT, tagged_diff
from tablesync.plans.keyed import SyncPlan, SyncResult
from tablesync.plans.keyless import insert_with_ids
from tablesync.plans.report import SyncReport
from tablesync.sinks.catalog import TableMoved
from tablesync.sinks.workspace import Workspace


def publish_slice(plan: SyncPlan, scope: Column, id_column: str, workspace: Workspace, *, attempts: int = 20,
                  defaults: dict | None = None) -> SyncResult:
    """Publish a content sync of the rows within ``scope`` on top of what others have published since it was planned.

    The staged deletes and inserts are applied to the table as it is now, and
    new rows are numbered after its highest id, so ids stay unique. If another
    writer has changed rows within the scope, the plan no longer holds and
    publishing fails.
    """
    if not plan.has_changes:
        return SyncResult(plan.report, plan.changes, plan.target.read(), False)
    target, payload = plan.target, plan.alignment.payload
    deletes, inserts = (plan.changes.where(F.col("op") == op) for op in (DELETE, INSERT))
    try:
        for _ in range(attempts):
            base, now = target.current(), target.read()
            if base != plan.base and not tagged_diff(
                    now.where(scope), plan.destination.where(scope), now.columns).isEmpty():
                raise TableMoved(f"another writer has changed rows of table {target.name} within the scope")
            rows = insert_with_ids(delete_by_id(now, deletes, id_column), inserts, id_column, payload, workspace,
                                   defaults=defaults)
            staged = target.stage(rows)
            try:
                target.commit(staged, base, plan.note)
                return SyncResult(plan.report, plan.changes, target.read(), True)
            except TableMoved:
                continue  # another slice was published first; apply the changes on top of it
        raise TableMoved(f"table {target.name} kept changing")
    except Exception as exc:
        report = SyncReport.failure(M.APPLY_FAILED, f"publishing failed, nothing was changed: {exc}")
        return SyncResult(report, plan.changes, target.read(), False)
