"""Keyed sync: make a destination match a source snapshot, key by key.

The checks run in a fixed order and the first failure wins; the destination is
untouched on every failure:

1. empty source: -4 ``empty_source`` (also for an empty scoped source);
2. no key: -1 ``no_key``;
3. key or shared column missing or typed differently: -2 ``compare_failed``;
4. repeated or NULL destination keys: -3 ``bad_key``;
5. the comparison is staged once, partitioned by ``op``; guards, counts and the
   apply all read those stored rows;
6. bad source keys with ``on_bad_key="error"``: -3 ``bad_key``. With ``"skip"``
   they are left out and their destination rows stay;
7. planned deletes over the limit: -2 ``too_many_deletes``;
8. the new destination is written to a new location and switched to; a
   failure there gives -3 ``apply_failed`` and leaves the old version current.

A run that finds no change writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions import messages as M
from tablesync.functions.compare import quote
from tablesync.operators.apply import apply_keyed
from tablesync.operators.checks import guard_deletes, key_violations
from tablesync.operators.diff import (BAD, DELETE, INSERT, N_ROWS, OP, SKIP, UPDATE, change_set,
                                      compare_keyed)
from tablesync.operators.schema import Alignment, align
from tablesync.plans.describe import described
from tablesync.plans.report import SyncReport
from tablesync.sinks.catalog import CatalogTable, Version
from tablesync.sinks.tables import stage_frame
from tablesync.sinks.workspace import Workspace


@dataclass
class SyncPlan:
    """A checked and staged sync, ready to publish.

    ``changes`` is the staged change set (``op``, keys, payload; bad source keys
    as ``skip`` rows holding only the key). ``new_table`` is the destination
    after the change, computed from the staged rows; it is None when the plan
    failed or changes nothing. ``target`` and ``base`` are the catalog table that
    was compared and its version then; a plan made from a DataFrame has neither.
    """

    report: SyncReport
    destination: DataFrame
    changes: DataFrame | None = None
    new_table: DataFrame | None = None
    alignment: Alignment | None = None
    counts: dict = field(default_factory=dict)
    quarantine: DataFrame | None = None
    inserted: DataFrame | None = None
    changes_path: str | None = None
    note: dict = field(default_factory=dict)
    target: CatalogTable | None = None
    base: Version | None = None

    @property
    def has_changes(self) -> bool:
        return self.report.ok and (self.report.inserts + self.report.updates + self.report.deletes) > 0

    @property
    def result(self) -> DataFrame:
        """The destination as it will be: the new rows, or the old ones if the plan failed or changes nothing."""
        return self.new_table if self.new_table is not None else self.destination

    def publish(self, note: dict | None = None) -> "SyncResult":
        """Make the compared table hold the new rows, unless there is nothing to write.

        The version's note says which key or id the sync kept unique, so the next
        sync can skip checking it. A plan made from a DataFrame writes nothing;
        its result holds the new rows.
        """
        if self.target is None or not self.has_changes:
            return SyncResult(self.report, self.changes, self.result, False)
        try:
            with described(self.target.spark, "write and switch to the new destination version"):
                self.target.publish(self.new_table, self.base, {**self.note, **(note or {})})
        except Exception as exc:
            rep = SyncReport.failure(M.APPLY_FAILED, f"publishing failed, old version kept: {exc}")
            return SyncResult(rep, self.changes, self.destination, False)
        return SyncResult(self.report, self.changes, self.target.read(), True)


@dataclass
class SyncResult:
    """A finished sync: its report, the change set, the destination after it and whether that was written."""

    report: SyncReport
    changes: DataFrame | None
    table: DataFrame
    published: bool


def compared_version(dst: DataFrame | CatalogTable) -> tuple[DataFrame, dict]:
    """The rows to compare, and what a plan must remember about them."""
    if not isinstance(dst, CatalogTable):
        return dst, {}
    base = dst.current()
    return dst.read(), {"target": dst, "base": base}


def _fail(code, msg, dst, alignment=None, **seen) -> SyncPlan:
    return SyncPlan(SyncReport.failure(code, msg), dst, alignment=alignment, **seen)


def _is_streaming(df: DataFrame) -> bool:
    try:
        return bool(df.isStreaming)
    except Exception:
        return False


def plan_keyed(src: DataFrame, dst: DataFrame | CatalogTable, keys: list[str] | None, workspace: Workspace, *,
               max_deletes: int | None = None, max_delete_share: float | None = None,
               on_bad_key: str = "error", defaults: dict | None = None, scope: Column | None = None,
               check_destination_keys: bool = True) -> SyncPlan:
    """Check, compare and stage a keyed sync without touching the destination.

    ``dst`` is the catalog table to publish to, or a DataFrame for a dry run.
    ``scope`` limits the sync to destination rows and source rows that satisfy
    it; rows outside stay as they are. ``max_delete_share`` refuses a run that
    deletes more than that share of the destination's rows. Source rows of bad
    keys that are skipped are set aside as the plan's ``quarantine``, with a
    ``reason`` column. The destination key
    is not checked if the table's version was published by a sync on the same
    key, or with ``check_destination_keys=False``.
    """
    if on_bad_key not in ("error", "skip"):
        raise ValueError("on_bad_key must be 'error' or 'skip'")
    if _is_streaming(src) or _is_streaming(dst):
        raise ValueError("a sync needs complete snapshots; use the streaming replay for streams")

    spark = src.sparkSession
    dst, seen = compared_version(dst)
    known = seen["base"].note if seen else {}
    scoped_src = src.where(scope) if scope is not None else src
    with described(spark, "check the source is not empty"):
        empty = scoped_src.isEmpty()
    if empty:
        return _fail(M.EMPTY_SOURCE, "the source has no rows; nothing was changed", dst, **seen)
    if not keys:
        return _fail(M.NO_KEY, "no key columns were given for the destination", dst, **seen)
    alignment = align(src, dst, list(keys))
    if not alignment.ok:
        return _fail(M.COMPARE_FAILED, "; ".join(alignment.problems), dst, alignment, **seen)
    keys = alignment.keys

    if check_destination_keys and known.get("keys") != keys:
        bad_dst = key_violations(dst.select(*[F.col(quote(k)) for k in keys]), keys)
        with described(spark, "check the destination key"):
            dst_bad = not bad_dst.isEmpty()
        if dst_bad:
            return _fail(M.BAD_KEY, "the destination repeats a key or has a NULL key part", dst, alignment, **seen)

    cmp = compare_keyed(src, dst, alignment, scope=scope)
    changes_path = workspace.path("changes")
    with described(spark, "compare and stage the change set"):
        changes, counts = stage_frame(
            change_set(cmp, alignment, include_skipped=True), changes_path, partition_by=["op"],
            counts={op: F.count_if(F.col("op") == op) for op in (INSERT, UPDATE, DELETE, SKIP)})
    ins, upd, dele, skipped = (counts[op] for op in (INSERT, UPDATE, DELETE, SKIP))

    quarantined = None
    if on_bad_key == "skip" and skipped > 0:
        with described(spark, "set aside rows of bad source keys"):
            quarantined = stage_frame(bad_key_rows(scoped_src, changes.where(F.col("op") == SKIP), keys),
                                      workspace.path("quarantine"))[0]
    seen |= {"alignment": alignment, "counts": counts, "quarantine": quarantined, "changes_path": changes_path,
             "note": {"keys": keys}}

    if on_bad_key == "error" and skipped > 0:
        return SyncPlan(SyncReport.failure(M.BAD_KEY, f"{skipped} source keys are NULL or ambiguous"),
                        dst, changes, **seen)

    dst_rows = None
    if max_delete_share is not None:
        dst_rows = known.get("rows")
        if dst_rows is None or scope is not None:
            with described(spark, "count destination rows for the delete guard"):
                dst_rows = (dst.where(scope) if scope is not None else dst).count()
    guard = guard_deletes(dele, max_deletes, destination_rows=dst_rows, max_delete_share=max_delete_share)
    if not guard.ok:
        limit = max_deletes if max_deletes is not None else f"{max_delete_share:.0%} of {dst_rows} rows"
        return SyncPlan(SyncReport.failure(M.TOO_MANY_DELETES, f"{dele} deletes planned, limit {limit}"),
                        dst, changes, **seen)

    report = SyncReport.success(ins, upd, dele)
    new_table = None
    if ins + upd + dele > 0:
        new_table = apply_keyed(dst, changes, keys, alignment.payload, defaults=defaults)
    return SyncPlan(report, dst, changes, new_table, **seen)


def bad_key_rows(src: DataFrame, bad_keys: DataFrame, keys: list[str], *, salt_buckets: int = 32) -> DataFrame:
    """Every stored source row of a bad key, with ``reason`` ``null_key`` or ``conflict``.

    Rows with a NULL key part are found by a filter. The other bad keys are
    matched with a semi join salted into ``salt_buckets`` buckets: each source
    row takes a random bucket and each bad key is repeated once per bucket, so
    one ambiguous key holding a large share of the extract is spread over many
    tasks instead of one. The repeated side stays small (bad keys times buckets).
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(quote(k)).isNull()
    nulls = src.where(null_key).withColumn("reason", F.lit("null_key"))
    salt = "__ts_salt"
    conflict_keys = (bad_keys.where(~null_key).select(*[F.col(quote(k)) for k in keys])
                     .withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))))
    salted = src.where(~null_key).withColumn(salt, (F.rand() * salt_buckets).cast("int"))
    conflicts = (salted.join(conflict_keys, on=keys + [salt], how="left_semi").drop(salt)
                 .withColumn("reason", F.lit("conflict")))
    return nulls.unionByName(conflicts)


def sync_keyed(src: DataFrame, dst: DataFrame | CatalogTable, keys: list[str] | None, workspace: Workspace,
               **options) -> SyncResult:
    """Plan a keyed sync and publish it (see :func:`plan_keyed`)."""
    return plan_keyed(src, dst, keys, workspace, **options).publish()


def publish(plan: SyncPlan) -> SyncResult:
    """Publish a checked plan all or nothing (see :meth:`SyncPlan.publish`)."""
    return plan.publish()


__all__ = ["SyncPlan", "SyncResult", "bad_key_rows", "plan_keyed", "publish", "sync_keyed", "BAD", "N_ROWS", "OP"]
