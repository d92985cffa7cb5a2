"""Jobs that keep the stale ledger copy (ledger_dst) in step with the ledger extract (ledger_src).

Postings have no natural key, so rows match by their whole content: the eight
columns other than the surrogate entry_id (and the destination-only
import_batch). The extract overlaps, so repeated postings collapse; the copy
keeps ids of unchanged postings and numbers new ones after the highest id left
after the deletes, in ascending payload order.

Each function takes the session and the folder holding the tables and
returns a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.jobs.tables import LEDGER_ID, SCHEMAS, destination, load, new_table, partitioned_table
from tablesync.operators.apply import delete_by_id
from tablesync.operators.approx import approx_distinct_rows
from tablesync.operators.checks import distinct_rows, duplicate_rows
from tablesync.operators.diff import (DELETE, DST_COPIES, INSERT, SRC_COPIES, content_diff, content_groups,
                                      content_op)
from tablesync.operators.id_map import id_map
from tablesync.operators.ids import id_gaps, max_id
from tablesync.operators.schema import align
from tablesync.plans.keyless import plan_keyless
from tablesync.plans.rebase import publish_slice
from tablesync.sinks.reports import write_report
from tablesync.sinks.tables import stage_frame
from tablesync.sinks.workspace import Workspace
from tablesync.streaming.load import stream_load

HOT_ACCOUNT = "1100"


def _inputs(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "ledger_src"), load(spark, data_dir, "ledger_dst")


def _payload(src: DataFrame, dst: DataFrame) -> list[str]:
    a = align(src, dst, [], exclude=[LEDGER_ID])
    a.raise_for_problems()
    return a.payload


def _run(spark, data_dir, **options):
    """Plan the ledger sync, publish it to a copy of ledger_dst and record the report."""
    ws = Workspace(spark)
    src, _ = _inputs(spark, data_dir)
    target = destination(spark, data_dir, "ledger_dst", ws)
    plan = plan_keyless(src, target, LEDGER_ID, ws, **options)
    result = plan.publish()
    write_report(spark, result.report, f"{ws.root}/reports", name="ledger")
    return ws, target, plan, result


# Whole syncs -----------------------------------------------------------------

def ledger_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """ledger_dst after the content sync, repeated postings collapsed."""
    return _run(spark, data_dir, on_duplicates="distinct")[3].table


def ledger_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row report of the ledger sync."""
    return _run(spark, data_dir, on_duplicates="distinct")[3].report.to_df(spark)


def ledger_sync_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger sync with the default policy: a posting delivered twice refuses the run."""
    return _run(spark, data_dir, on_duplicates="error")[3].report.to_df(spark)


def ledger_sync_delete_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger sync with a delete limit of zero."""
    return _run(spark, data_dir, on_duplicates="distinct", max_deletes=0)[3].report.to_df(spark)


def ledger_resync_noop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of a second sync from the same extract into the synced copy."""
    ws, target, _, _ = _run(spark, data_dir, on_duplicates="distinct")
    src = load(spark, data_dir, "ledger_src")
    again = plan_keyless(src, target, LEDGER_ID, ws, on_duplicates="distinct").publish()
    return again.report.to_df(spark)


def ledger_hot_account_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """ledger_dst after syncing account 1100 only; new ids follow the whole copy's highest id."""
    return _run(spark, data_dir, on_duplicates="distinct", scope=F.col("account_code") == HOT_ACCOUNT)[3].table


def ledger_initial_load_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load into an empty copy: distinct postings numbered 1 to n in payload order."""
    ws = Workspace(spark)
    src = load(spark, data_dir, "ledger_src")
    target = new_table(ws, "ledger_new", SCHEMAS["ledger_dst"], id_column=LEDGER_ID)
    result = plan_keyless(src, target, LEDGER_ID, ws, on_duplicates="distinct").publish()
    result.report.raise_for_status()
    return result.table.drop("import_batch")


# Stages --------------------------------------------------------------------------

def ledger_delete_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """ledger_dst without postings whose content left the source; survivors keep their ids."""
    src, dst = _inputs(spark, data_dir)
    payload = _payload(src, dst)
    id_type = dst.schema[LEDGER_ID].dataType
    groups = content_groups(src, dst, payload, LEDGER_ID, id_type)
    deletes = groups.where(content_op(collapse_source=True) == DELETE).select(LEDGER_ID)
    return delete_by_id(dst, deletes, LEDGER_ID)


def ledger_insert_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new postings of the sync with their fresh ids."""
    src, dst = _inputs(spark, data_dir)
    plan = plan_keyless(src, dst, LEDGER_ID, Workspace(spark), on_duplicates="distinct")
    plan.report.raise_for_status()
    if plan.inserted is None:
        empty = dst.select(LEDGER_ID, *_payload(src, dst)).schema
        return spark.createDataFrame([], empty)
    return plan.inserted


def ledger_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads found exactly once across both tables, tagged insert or delete."""
    src, dst = _inputs(spark, data_dir)
    payload = _payload(src, dst)
    return content_diff(src, dst, payload, LEDGER_ID, dst.schema[LEDGER_ID].dataType, collapse_source=False)


# Checks and reconciliation -------------------------------------------------------

def ledger_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings the extract delivered more than once, with their number of copies."""
    src, dst = _inputs(spark, data_dir)
    return duplicate_rows(src, _payload(src, dst))


def ledger_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract with repeated postings collapsed."""
    src, dst = _inputs(spark, data_dir)
    return distinct_rows(src, _payload(src, dst))


def ledger_max_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest entry_id of the copy, or 0."""
    return max_id(load(spark, data_dir, "ledger_dst"), LEDGER_ID)


def ledger_changes_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account_code, the postings the sync inserts and deletes."""
    src, dst = _inputs(spark, data_dir)
    payload = _payload(src, dst)
    groups = content_groups(src, dst, payload, LEDGER_ID, dst.schema[LEDGER_ID].dataType)
    acted = groups.withColumn("op", content_op(collapse_source=True)).where(F.col("op").isNotNull())
    return acted.groupBy("account_code").agg(
        F.count_if(F.col("op") == INSERT).alias("inserts"),
        F.count_if(F.col("op") == DELETE).alias("deletes"),
    )


def ledger_copy_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads whose copy counts differ between the tables, other than a plain insert or delete."""
    src, dst = _inputs(spark, data_dir)
    payload = _payload(src, dst)
    groups = content_groups(src, dst, payload, LEDGER_ID, dst.schema[LEDGER_ID].dataType)
    sc, dc = F.col(SRC_COPIES), F.col(DST_COPIES)
    plain = ((sc == 1) & (dc == 0)) | ((sc == 0) & (dc == 1))
    return groups.where((sc != dc) & ~plain).select(*payload, SRC_COPIES, DST_COPIES)


def ledger_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (account_code, currency): row counts and exact amount totals on each side."""
    src, dst = _inputs(spark, data_dir)
    amount_type = "decimal(28,2)"
    zero = F.lit(0).cast(amount_type)
    s = src.select("account_code", "currency", F.lit(1).alias("s"), F.col("amount").cast(amount_type).alias("sa"),
                   F.lit(0).alias("d"), F.lit(None).cast(amount_type).alias("da"))
    d = dst.select("account_code", "currency", F.lit(0).alias("s"), F.lit(None).cast(amount_type).alias("sa"),
                   F.lit(1).alias("d"), F.col("amount").cast(amount_type).alias("da"))
    g = s.unionByName(d).groupBy("account_code", "currency").agg(
        F.sum("s").cast("long").alias("source_rows"),
        F.sum("d").cast("long").alias("destination_rows"),
        F.coalesce(F.sum("sa"), zero).cast(amount_type).alias("source_amount"),
        F.coalesce(F.sum("da"), zero).cast(amount_type).alias("destination_amount"),
    )
    return g.withColumn("difference", (F.col("source_amount") - F.col("destination_amount")).cast(amount_type))


def ledger_approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct postings in the extract (HyperLogLog++)."""
    src, dst = _inputs(spark, data_dir)
    return approx_distinct_rows(src, _payload(src, dst), rsd=0.005)


def ledger_id_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of entry_id below the highest id that the synced copy leaves unused.

    New ids reuse only freed top ids, so deletes lower down leave holes; this
    lists them, for teams that must explain missing ledger numbers.
    """
    ws, _, _, result = _run(spark, data_dir, on_duplicates="distinct")
    return id_gaps(result.table, LEDGER_ID, ws)


def ledger_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the sync made of each deleted entry_id: its row with one column altered, if just one fits, and whether the id is reused.

    Tables that refer to postings by entry_id can follow it. The deleted
    postings are kept whole in the run's workspace.
    """
    ws = Workspace(spark)
    dst = load(spark, data_dir, "ledger_dst")
    plan = plan_keyless(load(spark, data_dir, "ledger_src"), dst, LEDGER_ID, ws, on_duplicates="distinct")
    empty = dst.limit(0)
    deleted = plan.changes.where(F.col("op") == DELETE) if plan.has_changes else empty
    stage_frame(dst.join(deleted.select(LEDGER_ID), LEDGER_ID, "left_semi"), ws.path("deleted-postings"))
    inserted = plan.inserted if plan.inserted is not None else empty
    payload = [c for c in dst.columns if c not in (LEDGER_ID, "import_batch")]
    found = id_map(deleted, inserted, LEDGER_ID, payload)
    return found.withColumnsRenamed({"old_id": "old_entry_id", "new_id": "new_entry_id"})


def ledger_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger copy after taking in the extract's files as a stream of new postings; nothing is deleted."""
    ws = Workspace(spark)
    schema = SCHEMAS["ledger_dst"]
    target = partitioned_table(ws, "ledger_loads", schema, "load_no", id_column=LEDGER_ID)
    target.add(load(spark, data_dir, "ledger_dst"), 0)
    arrivals = spark.readStream.schema(SCHEMAS["ledger_src"]).parquet(f"{data_dir.rstrip('/')}/ledger_src*.parquet")
    payload = [c for c in schema.names if c not in (LEDGER_ID, "import_batch")]
    stream_load(arrivals, target, LEDGER_ID, payload, ws, f"{ws.root}/load-checkpoint")
    return target.read().select(*schema.names)


def currency_slices() -> list[Column]:
    """Which postings each of the teams looks after: euros, dollars, and all others."""
    own = [F.coalesce(F.col("currency") == code, F.lit(False)) for code in ("EUR", "USD")]
    return [*own, ~own[0] & ~own[1]]


def ledger_concurrent_syncs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger copy after three teams have synced their own currencies at the same time."""
    ws = Workspace(spark)
    src, target = load(spark, data_dir, "ledger_src"), destination(spark, data_dir, "ledger_dst", ws)
    slices = currency_slices()
    with ThreadPoolExecutor(max_workers=len(slices)) as pool:
        plans = list(pool.map(lambda own: plan_keyless(src, target, LEDGER_ID, ws, on_duplicates="distinct", scope=own), slices))
        results = list(pool.map(lambda plan, own: publish_slice(plan, own, LEDGER_ID, ws), plans, slices))
    for number, result in enumerate(results, 1):
        write_report(spark, result.report, f"{ws.root}/reports", name=f"ledger slice {number}")
        if result.report.reason != "empty_source":
            result.report.raise_for_status()
    return target.read()


def month_end_balances(postings: DataFrame) -> DataFrame:
    """The sum of all amounts up to each month's end, per account, currency and month that has postings."""
    monthly = postings.where(F.col("posting_date").isNotNull()).groupBy(
        "account_code", "currency", F.trunc("posting_date", "month").alias("month")).agg(
        F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))).alias("moved"))
    so_far = Window.partitionBy("account_code", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("account_code", "currency", "month", F.sum("moved").over(so_far).cast("decimal(28,2)").alias("balance"))


def ledger_month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances that the ledger sync adds, removes or shifts; the table of all balances is corrected as well."""
    ws, _, _, result = _run(spark, data_dir, on_duplicates="distinct")
    old, new = month_end_balances(load(spark, data_dir, "ledger_dst")), month_end_balances(result.table)
    table = new_table(ws, "month_end_balances", old.schema)
    table.publish(old, table.current())
    before = table.read()
    table.publish(new, table.current())
    tagged = before.withColumn("old_balance", F.col("balance")).withColumn("new_balance", F.lit(None).cast("decimal(28,2)")).unionByName(
        table.read().withColumn("old_balance", F.lit(None).cast("decimal(28,2)")).withColumn("new_balance", F.col("balance")))
    # Grouping, unlike a join, takes NULL accounts and currencies as equal.
    both = tagged.groupBy("account_code", "currency", "month").agg(F.max("old_balance").alias("old_balance"),
                                                                    F.max("new_balance").alias("new_balance"))
    return both.where(~F.col("old_balance").eqNullSafe(F.col("new_balance")))
