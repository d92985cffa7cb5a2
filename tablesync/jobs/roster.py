"""Jobs that keep the stale staff copy (roster_dst) in step with the staff extract (roster_src).

The key is (org_code, person_no); the 14 columns both tables share are
compared and copied; source_system and extract_ts are source-only and
cost_center and loaded_at destination-only. The extract is dirty: copies of a
row collapse, while keys with a NULL part or with two different rows are
skipped (or refuse the run in strict mode) and set aside for their owners.

Each function takes the session and the folder holding the tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.compare import fold_case_rtrim
from tablesync.jobs.tables import ROSTER_KEY, SCHEMAS, destination, load, new_table, partitioned_table
from tablesync.operators.apply import apply_deletes, apply_inserts, apply_updates
from tablesync.operators.approx import approx_change_counts, approx_distinct_by, sample_rows
from tablesync.operators.checks import guard_deletes, guard_nonempty, key_violations
from tablesync.operators.cosmetic import cosmetic_updates
from tablesync.operators.diff import (BAD, DELETE, INSERT, N_ROWS, NEW, OLD, OP, UPDATE, change_set, changed_columns,
                                      classify_changes, compare_keyed, deleted_keys, rows_not_in, tagged_diff)
from tablesync.operators.schema import align, alignment_report
from tablesync.plans.keyed import bad_key_rows, plan_keyed
from tablesync.plans.parts import part_of, publish_changed_parts
from tablesync.sinks.reports import write_report
from tablesync.sinks.tables import stage_frame, write_changes
from tablesync.sinks.workspace import Workspace

HEAD_OFFICE = "ORG-HQ"
DEFAULT_COST_CENTER = "UNASSIGNED"
GUARD_MAX_DELETES = 1000
REVIEW_SAMPLE_SEED = 17
#: Parts of the copy that is published in parts; each is written whole if one of its rows changes.
ROSTER_PARTS = 64


def _inputs(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "roster_src"), load(spark, data_dir, "roster_dst")


def _alignment(src, dst):
    a = align(src, dst, ROSTER_KEY)
    a.raise_for_problems()
    return a


def _run(spark, data_dir, **options):
    """Plan the roster sync, publish it to a copy of roster_dst and record the report."""
    ws = Workspace(spark)
    src = load(spark, data_dir, "roster_src")
    target = destination(spark, data_dir, "roster_dst", ws)
    plan = plan_keyed(src, target, ROSTER_KEY, ws, **options)
    result = plan.publish()
    write_report(spark, result.report, f"{ws.root}/reports", name="roster")
    return ws, target, plan, result


# Whole syncs -----------------------------------------------------------------

def roster_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """roster_dst after the sync, skipping bad source keys (which are quarantined)."""
    _, _, _, result = _run(spark, data_dir, on_bad_key="skip")
    return result.table


def roster_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row report of the roster sync (bad keys skipped, no delete limit)."""
    _, _, _, result = _run(spark, data_dir, on_bad_key="skip")
    return result.report.to_df(spark)


def roster_sync_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster sync with the default policy: any NULL or ambiguous source key refuses the run."""
    _, _, _, result = _run(spark, data_dir, on_bad_key="error")
    return result.report.to_df(spark)


def roster_sync_delete_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster sync with a delete limit of zero: refused as soon as one delete is planned."""
    _, _, _, result = _run(spark, data_dir, on_bad_key="skip", max_deletes=0)
    return result.report.to_df(spark)


def roster_sync_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """roster_dst after a sync that gives new persons cost_center 'UNASSIGNED'."""
    _, _, _, result = _run(spark, data_dir, on_bad_key="skip", defaults={"cost_center": DEFAULT_COST_CENTER})
    return result.table


def roster_resync_noop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of a second sync from the same extract into the synced copy: nothing changes or is written."""
    ws, target, _, _ = _run(spark, data_dir, on_bad_key="skip")
    src = load(spark, data_dir, "roster_src")
    again = plan_keyed(src, target, ROSTER_KEY, ws, on_bad_key="skip").publish()
    return again.report.to_df(spark)


def roster_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of loading every good source key into a new, empty table with roster_dst's schema."""
    ws = Workspace(spark)
    src = load(spark, data_dir, "roster_src")
    target = new_table(ws, "roster_new", SCHEMAS["roster_dst"], keys=ROSTER_KEY)
    result = plan_keyed(src, target, ROSTER_KEY, ws, on_bad_key="skip").publish()
    return result.report.to_df(spark)


def roster_scoped_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """roster_dst after syncing only the head office (org_code exactly 'ORG-HQ')."""
    _, _, _, result = _run(spark, data_dir, on_bad_key="skip", scope=F.col("org_code") == HEAD_OFFICE)
    return result.table


# Dry runs and stages -----------------------------------------------------------

def roster_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged change set (op, key, new values), leaving roster_dst untouched."""
    return _staged_changes(spark, data_dir)[1]


def _staged_changes(spark, data_dir):
    """roster_dst, the stored change set and the compared columns. An empty extract isn't refused here, as in a sync."""
    src, dst, a = _compared(spark, data_dir)
    return dst, write_changes(change_set(compare_keyed(src, dst, a), a), Workspace(spark).path("changes")), a.payload


def roster_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """roster_dst without the rows whose key left the source."""
    src, dst, a = _compared(spark, data_dir)
    return apply_deletes(dst, deleted_keys(src, dst, a).withColumn("op", F.lit(DELETE)), ROSTER_KEY)


def roster_apply_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """roster_dst plus one row per new good source key."""
    dst, changes, payload = _staged_changes(spark, data_dir)
    return apply_inserts(dst, changes, ROSTER_KEY, payload)


def roster_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """roster_dst with changed rows overwritten from the source."""
    dst, changes, payload = _staged_changes(spark, data_dir)
    return apply_updates(dst, changes, ROSTER_KEY, payload)


def roster_bad_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored extract row of a key the sync skips, with reason 'null_key' or 'conflict'."""
    src, _, a = _compared(spark, data_dir)
    bad = key_violations(src, ROSTER_KEY, a.payload).where(F.col("reason") != "repeat")
    return stage_frame(bad_key_rows(src, bad, ROSTER_KEY), Workspace(spark).path("quarantine"))[0]


# Checks and guards -------------------------------------------------------------

def roster_schema_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of either table with its role and types."""
    src, dst = _inputs(spark, data_dir)
    return alignment_report(spark, src, dst, ROSTER_KEY)


def roster_read_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract read with its declared columns and types, rows exactly as stored."""
    return load(spark, data_dir, "roster_src")


def roster_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source keys with a NULL part or more than one row."""
    src, dst = _inputs(spark, data_dir)
    return key_violations(src, ROSTER_KEY, _alignment(src, dst).payload)


def roster_destination_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination keys with a NULL part or more than one row; normally empty."""
    src, dst = _inputs(spark, data_dir)
    return key_violations(dst, ROSTER_KEY, _alignment(src, dst).payload)


def roster_guard_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empty-source guard on the extract."""
    return guard_nonempty(load(spark, data_dir, "roster_src"), count_rows=True).to_df(spark)


def roster_guard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delete guard with a limit of 1,000 planned deletes."""
    src, dst = _inputs(spark, data_dir)
    deletes = deleted_keys(src, dst, _alignment(src, dst)).count()
    return guard_deletes(deletes, GUARD_MAX_DELETES).to_df(spark)


# Differences -------------------------------------------------------------------

def _compared(spark, data_dir):
    src, dst = _inputs(spark, data_dir)
    a = _alignment(src, dst)
    return src, dst, a


def roster_rows_not_in_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct projected source rows with no equal destination row."""
    src, dst, a = _compared(spark, data_dir)
    return rows_not_in(src, dst, a.compared)


def roster_rows_not_in_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct projected destination rows with no equal source row."""
    src, dst, a = _compared(spark, data_dir)
    return rows_not_in(dst, src, a.compared)


def roster_tagged_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both one-sided differences with a side tag."""
    src, dst, a = _compared(spark, data_dir)
    return tagged_diff(src, dst, a.compared)


def roster_classified_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key to insert, update or delete."""
    src, dst, a = _compared(spark, data_dir)
    return classify_changes(src, dst, a)


def _comparison(spark, data_dir):
    src, dst, a = _compared(spark, data_dir)
    return compare_keyed(src, dst, a), a


def roster_changes_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per org_code, the keys the sync inserts, updates and deletes."""
    cmp, _ = _comparison(spark, data_dir)
    changed = cmp.where(F.col(OP).isin(INSERT, UPDATE, DELETE))
    return changed.groupBy("org_code").agg(
        F.count_if(F.col(OP) == INSERT).alias("inserts"),
        F.count_if(F.col(OP) == UPDATE).alias("updates"),
        F.count_if(F.col(OP) == DELETE).alias("deletes"),
    )


def roster_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each update key, the shared columns whose values differ."""
    cmp, a = _comparison(spark, data_dir)
    return cmp.where(F.col(OP) == UPDATE).select(*ROSTER_KEY, changed_columns(cmp, a).alias("changed_columns"))


def roster_column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared column: how often updates change it, null it, or fill it."""
    cmp, a = _comparison(spark, data_dir)
    upd = cmp.where(F.col(OP) == UPDATE)
    aggs = []
    for c in a.payload:
        new, old = F.col(NEW).getField(c), F.col(OLD).getField(c)
        aggs += [F.count_if(~new.eqNullSafe(old)).alias(f"{c}__changed"),
                 F.count_if(new.isNull() & old.isNotNull()).alias(f"{c}__to_null"),
                 F.count_if(new.isNotNull() & old.isNull()).alias(f"{c}__from_null")]
    wide = upd.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__changed`, `{c}__to_null`, `{c}__from_null`" for c in a.payload)
    return wide.selectExpr(f"stack({len(a.payload)}, {stack}) AS (column_name, changed, to_null, from_null)")


def roster_cosmetic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates whose every difference is case, surrounding white space or Unicode form."""
    cmp, a = _comparison(spark, data_dir)
    return cosmetic_updates(cmp, a)


def roster_collated_sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change counts when top-level strings compare ignoring case and trailing spaces."""
    src, dst, a = _compared(spark, data_dir)
    cmp = compare_keyed(src, dst, a, text_transform=fold_case_rtrim)
    return cmp.agg(
        F.count_if(F.col(OP) == INSERT).alias("inserts"),
        F.count_if(F.col(OP) == UPDATE).alias("updates"),
        F.count_if(F.col(OP) == DELETE).alias("deletes"),
    )


def roster_key_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose old key is deleted while a new key with the same person_no is inserted."""
    cmp, _ = _comparison(spark, data_dir)
    gone = cmp.where(F.col(OP) == DELETE).select("person_no", F.col("org_code").alias("from_org_code"))
    new = cmp.where(F.col(OP) == INSERT).select("person_no", F.col("org_code").alias("to_org_code"))
    return gone.join(new, on="person_no", how="inner").select("person_no", "from_org_code", "to_org_code").distinct()


def roster_late_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates whose source updated_at is older than the destination's."""
    cmp, _ = _comparison(spark, data_dir)
    s_ts, d_ts = F.col(NEW).getField("updated_at"), F.col(OLD).getField("updated_at")
    return cmp.where((F.col(OP) == UPDATE) & (s_ts < d_ts)).select(
        *ROSTER_KEY, s_ts.alias("source_updated_at"), d_ts.alias("destination_updated_at"))


def roster_manager_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons of the synced staff copy whose manager_no names no person_no in that copy.

    Run after the roster sync, so a manager deleted by the sync shows up here
    before reports that walk the reporting line break.
    """
    synced = roster_sync(spark, data_dir)
    # Missing managers are few, so a manager of very many people costs the last join no shuffle.
    missing = rows_not_in(synced.select("manager_no"), synced.select(F.col("person_no").alias("manager_no")), ["manager_no"])
    return synced.select(*ROSTER_KEY, "manager_no").join(
        missing.where(F.col("manager_no").isNotNull()), on="manager_no", how="left_semi").select(*ROSTER_KEY, "manager_no")


# Estimates and samples -----------------------------------------------------------

def roster_approx_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated insert, update and delete counts, from keys and payload hashes."""
    src, dst, a = _compared(spark, data_dir)
    return approx_change_counts(src, dst, a)


def roster_approx_persons_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct persons per org_code in the extract."""
    src = load(spark, data_dir, "roster_src")
    usable = src.where(F.col("org_code").isNotNull() & F.col("person_no").isNotNull())
    return approx_distinct_by(usable, ["org_code"], "person_no", rsd=0.01, out="persons_est")


def roster_change_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of the staged change set, for review before approval.

    The seed is fixed so that a reviewer who reruns the job sees the same rows.
    """
    changes = roster_change_set(spark, data_dir)
    return sample_rows(changes, 0.01, seed=REVIEW_SAMPLE_SEED)




def roster_stale_copy_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per org_code, how far the copy's loaded_at lags the source's updated_at.

    Covers persons on both sides with a clean source key, unchanged or
    updated. A person is stale when the source changed after the copy was
    loaded; the lag is that difference in whole seconds. The counts help decide
    how often each organisation's copy must be synced.
    """
    cmp, _ = _comparison(spark, data_dir)
    matched = cmp.where(F.col(BAD).isNull() & F.col(N_ROWS).isNotNull()
                        & (F.col(OP).isNull() | (F.col(OP) == UPDATE)))
    loads = load(spark, data_dir, "roster_dst").select(*ROSTER_KEY, "loaded_at")
    j = matched.select(*ROSTER_KEY, F.col(OP), F.col(NEW).getField("updated_at").alias("u")).join(
        loads, on=ROSTER_KEY, how="inner")
    lag = F.when(F.col("u") > F.col("loaded_at"),
                 F.floor((F.unix_micros("u") - F.unix_micros("loaded_at")) / F.lit(1_000_000)))
    return (j.select("org_code", F.col(OP), lag.alias("lag"))
             .groupBy("org_code").agg(
                 F.count(F.lit(1)).alias("matched_persons"),
                 F.count_if(F.col(OP) == UPDATE).alias("updated_persons"),
                 F.count("lag").alias("stale_persons"),
                 F.max("lag").cast("long").alias("max_lag_seconds"),
                 F.sum("lag").cast("long").alias("total_lag_seconds")))


def roster_write_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster sync published into a copy split by key, where parts without changes keep their files.

    One row per part: the rows that the sync inserted, updated and deleted
    there, its rows after, and whether its files were ``written`` anew. What
    follows the table's files downstream sees no part that didn't change.
    """
    ws, column = Workspace(spark), "part"
    target = partitioned_table(ws, "roster_parts", SCHEMAS["roster_dst"], column, keys=ROSTER_KEY)
    part = part_of(ROSTER_KEY, ROSTER_PARTS)
    target.replace(load(spark, data_dir, "roster_dst").withColumn(column, part), set(range(ROSTER_PARTS)), target.current())
    plan = plan_keyed(load(spark, data_dir, "roster_src"), target, ROSTER_KEY, ws, on_bad_key="skip", defaults={column: part})

    def files() -> DataFrame:
        names = target.read().select(column, F.input_file_name().alias("file"))
        return names.groupBy(column).agg(F.sort_array(F.collect_set("file")).alias("files"), F.count(F.lit(1)).alias("rows"))

    before = stage_frame(files(), ws.path("files-before"))[0]
    result = publish_changed_parts(plan)
    write_report(spark, result.report, f"{ws.root}/reports", name="roster")
    result.report.raise_for_status()
    done = result.changes.groupBy(part.alias(column)).agg(
        *[F.count_if(F.col("op") == op).alias(f"{op}s") for op in (INSERT, UPDATE, DELETE)])
    seen = files().withColumnRenamed("files", "new").join(before.drop("rows"), column, "full").join(done, column, "left")
    return seen.select(
        F.col(column), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("inserts", "updates", "deletes")],
        F.coalesce("rows", F.lit(0)).alias("rows_after"), (~F.col("new").eqNullSafe(F.col("files"))).alias("written"))
