"""Keyless sync: match rows by their whole content, keeping surrogate ids.

The destination carries one integer id column; every other shared column is
payload. A source payload with no equal destination row is inserted; a
destination row whose payload occurs once there and never in the source is
deleted. A changed row is therefore a delete plus an insert, and there are no
updates. Payloads present on both sides are left alone whatever the copy
counts, so a payload repeated in the destination is never deleted.

Checks, in order: empty source (-4); no or composite id (-1); id missing,
payload empty or typed differently (-2); repeated or NULL destination ids
(-3 ``bad_key``); source repeats with ``on_duplicates="error"``
(-3 ``duplicate_rows``); deletes over ``max_deletes`` (-2).

Unchanged rows keep their ids. New rows are numbered from the highest id left
after the deletes, so freed top ids are reused, in ascending payload order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions import messages as M
from tablesync.functions.compare import quote
from tablesync.operators.apply import append_rows, delete_by_id
from tablesync.operators.checks import guard_deletes, key_violations
from tablesync.operators.diff import DELETE, DST_COPIES, INSERT, SRC_COPIES, content_groups, content_op
from tablesync.operators.ids import assign_ids, max_id_value
from tablesync.operators.schema import align
from tablesync.plans.describe import described
from tablesync.plans.keyed import SyncPlan, SyncResult, compared_version
from tablesync.plans.report import SyncReport
from tablesync.sinks.catalog import CatalogTable
from tablesync.sinks.tables import stage_frame
from tablesync.sinks.workspace import Workspace

NONE_OP = "none"


def _fail(code, msg, dst, **seen) -> SyncPlan:
    return SyncPlan(SyncReport.failure(code, msg), dst, **seen)


def plan_keyless(src: DataFrame, dst: DataFrame | CatalogTable, id_col: str | list[str] | None, workspace: Workspace, *,
                 on_duplicates: str = "error", max_deletes: int | None = None, defaults: dict | None = None,
                 scope: Column | None = None, check_destination_ids: bool = True) -> SyncPlan:
    """Check, compare and stage a keyless sync without touching the destination.

    ``dst`` is the catalog table to publish to, or a DataFrame for a dry run.
    Its ids are not checked if a sync on the same id column published them.
    ``scope`` limits which rows take part; new ids still follow the highest id
    of the whole destination, so they stay unique across it.
    """
    if on_duplicates not in ("error", "distinct"):
        raise ValueError("on_duplicates must be 'error' or 'distinct'")
    spark = src.sparkSession
    dst, seen = compared_version(dst)
    scoped_src = src.where(scope) if scope is not None else src
    with described(spark, "check the source is not empty"):
        empty = scoped_src.isEmpty()
    if empty:
        return _fail(M.EMPTY_SOURCE, "the source has no rows; nothing was changed", dst, **seen)
    if isinstance(id_col, (list, tuple)):
        if len(id_col) == 0:
            return _fail(M.NO_KEY, "no id column was given for the destination", dst, **seen)
        if len(id_col) > 1:
            return _fail(M.COMPOSITE_ID, "a keyless destination needs exactly one id column", dst, **seen)
        id_col = id_col[0]
    if not id_col:
        return _fail(M.NO_KEY, "no id column was given for the destination", dst, **seen)
    if id_col not in dst.columns:
        return _fail(M.COMPARE_FAILED, f"id column {id_col!r} is missing from the destination", dst, **seen)
    id_type = dst.schema[id_col].dataType
    if not isinstance(id_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return _fail(M.COMPARE_FAILED, f"id column {id_col!r} is {id_type.simpleString()}, not an integer", dst, **seen)
    alignment = align(src, dst, [], exclude=[id_col])
    if not alignment.ok:
        return _fail(M.COMPARE_FAILED, "; ".join(alignment.problems), dst, **seen)
    payload = alignment.payload
    if not payload:
        return _fail(M.COMPARE_FAILED, "the tables share no column besides the id", dst, **seen)

    if check_destination_ids and not (seen and seen["base"].note.get("id") == id_col):
        bad = key_violations(dst.select(F.col(quote(id_col))), [id_col])
        with described(spark, "check the destination ids"):
            dst_bad = not bad.isEmpty()
        if dst_bad:
            return _fail(M.BAD_KEY, f"the destination repeats an id or has a NULL id in {id_col!r}", dst, **seen)

    groups = content_groups(src, dst, payload, id_col, id_type, scope=scope)
    op = F.coalesce(content_op(collapse_source=True), F.lit(NONE_OP))
    # Repeated payloads that stay are only counted, in one row per task, not stored.
    watch, insert, delete = Observation(), F.col("op") == INSERT, F.col("op") == DELETE
    acting = groups.withColumn("op", op).observe(
        watch, F.count_if(F.col(SRC_COPIES) > 1).alias("source_repeats"),
        F.count_if(F.col(DST_COPIES) > 1).alias("destination_repeats")).where(insert | delete)
    with described(spark, "compare by content and stage the change set"):
        changes, counts = stage_frame(
            acting.select("op", id_col, *[F.col(quote(c)) for c in payload], SRC_COPIES, DST_COPIES),
            workspace.path("changes"), partition_by=["op"],
            counts={INSERT: F.count_if(insert), DELETE: F.count_if(delete)})
    counts |= {k: int(v or 0) for k, v in watch.get.items()}
    ins, dele, src_rep, dst_rep = (counts[k] for k in (INSERT, DELETE, "source_repeats", "destination_repeats"))
    seen |= {"alignment": alignment, "counts": counts, "note": {"id": id_col}}

    if on_duplicates == "error" and src_rep > 0:
        return SyncPlan(SyncReport.failure(M.DUPLICATE_ROWS, f"{src_rep} payloads occur more than once in the source"),
                        dst, changes, **seen)
    guard = guard_deletes(dele, max_deletes)
    if not guard.ok:
        return SyncPlan(SyncReport.failure(M.TOO_MANY_DELETES, f"{dele} deletes planned, limit {max_deletes}"),
                        dst, changes, **seen)

    note = M.repeat_note(dst_rep) if dst_rep else ""
    report = SyncReport.success(ins, 0, dele, note)
    new_table = numbered = None
    if ins + dele > 0:
        survivors = delete_by_id(dst, changes.where(delete), id_col)
        with described(spark, "number the new rows"):
            numbered = number_inserts(changes.where(insert).select(
                *[F.col(quote(c)) for c in payload]), survivors, id_col, payload, workspace, rows=ins)
        new_table = append_rows(survivors, numbered, defaults)
    return SyncPlan(report, dst, changes, new_table, inserted=numbered, **seen)


def number_inserts(inserts: DataFrame, survivors: DataFrame, id_col: str, payload: list[str],
                   workspace: Workspace, *, rows: int | None = None) -> DataFrame:
    """New rows with ids after the highest id among ``survivors``, in payload order."""
    id_type = survivors.schema[id_col].dataType
    top = max_id_value(survivors, id_col)
    return assign_ids(inserts, id_col, top, payload, workspace, rows=rows, id_type=id_type)


def sync_keyless(src: DataFrame, dst: DataFrame | CatalogTable, id_col, workspace: Workspace, **options) -> SyncResult:
    """Plan a keyless sync and publish it (see :func:`plan_keyless`)."""
    return plan_keyless(src, dst, id_col, workspace, **options).publish()


def insert_with_ids(kept: DataFrame, inserts: DataFrame, id_col: str, payload: list[str], workspace: Workspace, *,
                    defaults: dict | None = None) -> DataFrame:
    """``kept`` (the destination after its deletes) plus ``inserts`` numbered after its highest id.

    Ids are taken after the deletes, so freed top ids are reused; new rows are
    numbered in ascending payload order and destination-only columns defaulted.
    """
    numbered = number_inserts(inserts.select(*[F.col(quote(c)) for c in payload]), kept, id_col, payload, workspace)
    return append_rows(kept, numbered, defaults)
