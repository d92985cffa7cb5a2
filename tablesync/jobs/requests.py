"""Batch jobs: every sync requested in the control table, and a grouped nightly publish.

``sync_requests`` lists one requested sync per row: source and target table
names, keyed or keyless mode, key columns or id column, an optional delete
limit and the bad-key and duplicate policies (NULL means the strict default).
Requests of one group publish together or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions import messages as M
from tablesync.functions.compare import quote
from tablesync.jobs.tables import LEDGER_ID, MEMBERSHIP_KEY, ROSTER_KEY, destination, load
from tablesync.plans.batch import SyncSpec, outcomes_df, sync_many
from tablesync.plans.keyed import SyncPlan, plan_keyed
from tablesync.plans.keyless import plan_keyless
from tablesync.plans.report import SyncReport
from tablesync.sinks.catalog import CatalogTable
from tablesync.sinks.reports import write_report
from tablesync.sinks.workspace import Workspace


def read_requests(spark: SparkSession, data_dir: str) -> list:
    """The requested syncs, in request_id order (a small control table)."""
    return load(spark, data_dir, "sync_requests").orderBy("request_id").collect()


def request_specs(spark: SparkSession, data_dir: str, workspace: Workspace) -> list[SyncSpec]:
    """One sync spec per request; each target is a publishable copy of the named table."""
    specs = []
    for r in read_requests(spark, data_dir):
        specs.append(SyncSpec(
            name=str(r["request_id"]), group=r["group_name"],
            source=load(spark, data_dir, r["source_table"]),
            target=destination(spark, data_dir, r["target_table"], workspace.child(f"request-{r['request_id']}")),
            mode=r["mode"], keys=list(r["key_columns"]) if r["key_columns"] is not None else None,
            id_column=r["id_column"],
            max_deletes=int(r["max_deletes"]) if r["max_deletes"] is not None else None,
            on_bad_key=r["on_bad_key"] or "error", on_duplicates=r["on_duplicates"] or "error"))
    return specs


def sync_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every requested sync as one batch; one report row per request."""
    ws = Workspace(spark)
    outcomes = sync_many(request_specs(spark, data_dir, ws), ws)
    report = outcomes_df(spark, outcomes).select(
        F.col("name").cast("long").alias("request_id"), "group_name", "rc", "reason",
        "inserts", "updates", "deletes", "published")
    report.coalesce(1).write.mode("append").parquet(f"{ws.root}/batch-reports")
    return report


def publish_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the staff, ledger and membership copies as one group and publish all or none.

    One row per table: the outcome, whether it was published, and how many
    versions syncs had published and how many rows readers saw, before and after.
    """
    ws = Workspace(spark)
    specs = [
        SyncSpec("roster_dst", "nightly", load(spark, data_dir, "roster_src"),
                 destination(spark, data_dir, "roster_dst", ws), keys=ROSTER_KEY, on_bad_key="skip"),
        SyncSpec("ledger_dst", "nightly", load(spark, data_dir, "ledger_src"),
                 destination(spark, data_dir, "ledger_dst", ws), mode="keyless", id_column=LEDGER_ID,
                 on_duplicates="distinct"),
        SyncSpec("memberships_dst", "nightly", load(spark, data_dir, "memberships_src"),
                 destination(spark, data_dir, "memberships_dst", ws), keys=MEMBERSHIP_KEY, on_bad_key="skip"),
    ]
    before = {s.name: (len(s.target.notes()), s.target.read().count()) for s in specs}
    outcomes = sync_many(specs, ws)
    rows = []
    for o in outcomes:
        rows.append((o.spec.name, o.report.rc, o.report.reason, o.report.inserts, o.report.updates,
                     o.report.deletes, o.published, before[o.spec.name][0], len(o.spec.target.notes()),
                     before[o.spec.name][1], o.spec.target.read().count()))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("rc", T.IntegerType()),
        T.StructField("reason", T.StringType()), T.StructField("inserts", T.LongType()),
        T.StructField("updates", T.LongType()), T.StructField("deletes", T.LongType()),
        T.StructField("published", T.BooleanType()), T.StructField("version_before", T.LongType()),
        T.StructField("version_after", T.LongType()), T.StructField("rows_before", T.LongType()),
        T.StructField("rows_after", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


def plan_slice(request: Row, source: DataFrame, target: CatalogTable, workspace: Workspace) -> SyncPlan:
    """Check and stage a sync of the rows whose scope column holds one of the request's values."""
    scope, keys, held = request["scope_column"], request["key_columns"], target.read()

    def refused(code: tuple[int, str], message: str) -> SyncPlan:
        return SyncPlan(SyncReport.failure(code, message), held)

    for side, table in (("source", source), ("target", held)):
        if dict(table.dtypes).get(scope) != "string":
            return refused(M.COMPARE_FAILED, f"the {side} has no text column {scope!r} to limit the sync by")
    within = F.col(quote(scope)).isin(*request["scope_values"])
    limit = request["max_deletes"]
    if source.where(within).isEmpty():
        return refused(M.EMPTY_SOURCE, "the source has no rows within the scope; nothing was changed")
    if request["mode"] == "keyless":
        if not request["id_column"]:
            return refused(M.COMPARE_FAILED, "no id column was given for the destination")
        return plan_keyless(source, target, request["id_column"], workspace, on_duplicates="distinct", max_deletes=limit, scope=within)
    if keys and scope not in keys:
        # A key could then have rows on both sides of the scope's border.
        return refused(M.COMPARE_FAILED, f"the scope column {scope!r} is not part of the key")
    return plan_keyed(source, target, keys, workspace, on_bad_key="skip", max_deletes=limit, scope=within)


def scoped_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run syncs that each cover a slice of a table, in order, each on what the one before left; one report row each.

    A refused request changes nothing, and the next ones still run.
    """
    workspace, rows = Workspace(spark), []
    for request in load(spark, data_dir, "scoped_requests").orderBy("request_id").collect():
        target = destination(spark, data_dir, request["target_table"], workspace)
        report = plan_slice(request, load(spark, data_dir, request["source_table"]), target, workspace).publish().report
        write_report(spark, report, f"{workspace.root}/reports", name=str(request["request_id"]))
        rows.append((request["request_id"], report.rc, report.reason, report.inserts, report.updates, report.deletes))
    return spark.createDataFrame(rows, "request_id long, rc int, reason string, inserts long, updates long, deletes long")
