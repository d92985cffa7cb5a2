"""Jobs that keep the stale person-to-group link table (memberships_dst) up to date.

Every shared column is key (person_no, group_code), so the sync only inserts
and deletes; granted_at is destination-only and survives. Repeated source
pairs collapse, pairs with a NULL part are skipped, and codes compare exactly,
so a lower-cased group code is a different group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.jobs.tables import MEMBERSHIP_KEY, destination, load
from tablesync.operators.checks import key_violations
from tablesync.operators.diff import DELETE, INSERT, OP, compare_keyed
from tablesync.operators.schema import align
from tablesync.plans.keyed import plan_keyed
from tablesync.sinks.reports import write_report
from tablesync.sinks.workspace import Workspace


def _run(spark, data_dir, **options):
    ws = Workspace(spark)
    src = load(spark, data_dir, "memberships_src")
    target = destination(spark, data_dir, "memberships_dst", ws)
    result = plan_keyed(src, target, MEMBERSHIP_KEY, ws, **options).publish()
    write_report(spark, result.report, f"{ws.root}/reports", name="memberships")
    return result


def memberships_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """memberships_dst after the key-only sync (bad pairs skipped, no delete limit)."""
    return _run(spark, data_dir, on_bad_key="skip").table


def memberships_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row report of the link-table sync."""
    return _run(spark, data_dir, on_bad_key="skip").report.to_df(spark)


def memberships_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source pairs with a NULL part or delivered more than once."""
    return key_violations(load(spark, data_dir, "memberships_src"), MEMBERSHIP_KEY)


def memberships_changes_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group_code, the pairs the sync inserts and deletes."""
    src, dst = load(spark, data_dir, "memberships_src"), load(spark, data_dir, "memberships_dst")
    a = align(src, dst, MEMBERSHIP_KEY)
    a.raise_for_problems()
    cmp = compare_keyed(src, dst, a).where(F.col(OP).isin(INSERT, DELETE))
    return cmp.groupBy("group_code").agg(
        F.count_if(F.col(OP) == INSERT).alias("inserts"),
        F.count_if(F.col(OP) == DELETE).alias("deletes"),
    )


def memberships_orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source links whose person_no is on no staff extract row, with their number of copies.

    A link sync would publish these pairs into the link table although nobody
    in the staff extract carries that person_no. Both sides collapse repeats
    before the anti join, so a repeated pair or person costs one row per task.
    """
    links = load(spark, data_dir, "memberships_src").where(F.col("person_no").isNotNull())
    people = load(spark, data_dir, "roster_src").where(F.col("person_no").isNotNull()).select("person_no").distinct()
    pairs = links.groupBy("person_no", "group_code").agg(F.count(F.lit(1)).alias("copies"))
    return pairs.join(people, on="person_no", how="left_anti")
