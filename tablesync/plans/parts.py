"""Publishing a keyed sync by writing only the partitions that it changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions import messages as M
from tablesync.functions.compare import quote
from tablesync.plans.keyed import SyncPlan, SyncResult
from tablesync.plans.report import SyncReport


def part_of(keys: list[str], parts: int) -> Column:
    """The partition, from 0, that a key belongs to."""
    return F.pmod(F.xxhash64(*[F.col(quote(k)) for k in keys]), F.lit(parts)).cast("int")


def changed_parts(plan: SyncPlan) -> set[int]:
    """Numbers of the partitions with a row that the plan inserts, updates or deletes."""
    keys, column = plan.alignment.keys, quote(plan.target.column)
    acting = plan.changes.where("op <> 'skip'").select(*[F.col(quote(k)) for k in keys])
    both = plan.destination.select(*keys, column).unionByName(plan.new_table.select(*keys, column))
    # One row per partition at most reaches the driver.
    return {r[0] for r in both.join(acting, keys, "left_semi").select(column).distinct().collect()}


def publish_changed_parts(plan: SyncPlan) -> SyncResult:
    """Publish a plan made from a :class:`PartitionedTable`; partitions without changes keep their files.

    The plan's ``defaults`` must give inserted rows their partition, as :func:`part_of` does.
    """
    if not plan.has_changes:
        return SyncResult(plan.report, plan.changes, plan.destination, False)
    try:
        plan.target.replace(plan.new_table, changed_parts(plan), plan.base)
    except Exception as exc:
        report = SyncReport.failure(M.APPLY_FAILED, f"publishing failed, old rows kept: {exc}")
        return SyncResult(report, plan.changes, plan.target.read(), False)
    return SyncResult(plan.report, plan.changes, plan.target.read(), True)
