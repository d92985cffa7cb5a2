"""Jobs that keep several tables of a reporting database in step with their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.compare import quote
from tablesync.jobs.tables import (IDS, KEYS, MEMBERSHIP_KEY, ROSTER_KEY, SCHEMAS, destination, load, new_table,
                                   run_database, table_path)
from tablesync.operators.checks import key_violations
from tablesync.operators.key_search import find_keys
from tablesync.plans.batch import publish_plans
from tablesync.plans.database import sync_database
from tablesync.plans.keyed import SyncPlan, plan_keyed
from tablesync.sinks.catalog import CatalogTable
from tablesync.sinks.reports import write_report
from tablesync.sinks.workspace import Workspace

TABLES = ["roster", "ledger", "memberships"]
#: Types whose values may identify a row.
KEY_TYPES = (T.IntegralType, T.StringType, T.DateType, T.TimestampType)


def registered(spark: SparkSession, data_dir: str, workspace: Workspace, side: str) -> str:
    """A database whose tables are the files of one side, ``src`` or ``dst``, with the keys and ids of the latter."""
    space = workspace.child(side)
    database = run_database(space)
    for table in TABLES:
        name = f"{table}_{side}"
        if not spark.catalog.tableExists(f"{database}.{table}"):
            load(spark, data_dir, name)  # refuses files that lack a declared column
            CatalogTable.create(spark, f"{database}.{table}", SCHEMAS[name], table_path(data_dir, name),
                                versions=f"{space.root}/{table}", keys=KEYS.get(name), id_column=IDS.get(name))
    return database


def database_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a whole reporting database from the source database; one row per table with its report and rows after."""
    workspace = Workspace(spark)
    source, target = (registered(spark, data_dir, workspace, side) for side in ("src", "dst"))
    results = sync_database(source, target, workspace, on_bad_key="skip", on_duplicates="distinct")
    rows = []
    for name, result in results.items():
        report = result.report
        write_report(spark, report, f"{workspace.root}/reports", name=name)
        rows.append((name, report.rc, report.reason, report.inserts, report.updates, report.deletes,
                     spark.table(f"{target}.{name}").count()))
    return spark.createDataFrame(rows, "table_name string, rc int, reason string, inserts long, updates long, "
                                       "deletes long, rows_after long")


def plan_staff_and_links(staff: DataFrame, links: DataFrame, staff_copy: CatalogTable, links_copy: CatalogTable,
                         workspace: Workspace) -> list[SyncPlan]:
    """Plans for the staff copy and for its group links, of which the second knows what the first will leave.

    Links of persons whom the synced staff copy lacks count as absent from the
    source. An extract without any links refuses the second plan; links that
    name none of the staff don't.
    """
    people = plan_keyed(staff, staff_copy, ROSTER_KEY, workspace, on_bad_key="skip")
    known = people.result.select("person_no").distinct()
    valid = links.join(known, "person_no", "left_semi").select(*links.columns)
    if valid.isEmpty() and not links.isEmpty():
        # A row without a person is skipped like any bad key, and says that the extract as such isn't empty.
        valid = links.limit(1).withColumn("person_no", F.lit(None).cast("long"))
    return [people, plan_keyed(valid, links_copy, MEMBERSHIP_KEY, workspace, on_bad_key="skip")]


def staff_and_links_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group links after syncing them and the staff copy as one unit: both tables change, or neither."""
    workspace = Workspace(spark)
    links_copy = destination(spark, data_dir, "memberships_dst", workspace)
    plans = plan_staff_and_links(load(spark, data_dir, "roster_src"), load(spark, data_dir, "memberships_src"),
                                 destination(spark, data_dir, "roster_dst", workspace), links_copy, workspace)
    publish_plans(plans)
    for name, plan in zip(("roster", "memberships"), plans):
        write_report(spark, plan.report, f"{workspace.root}/reports", name=name)
    return links_copy.read()


def staff_directory(staff: DataFrame, links: DataFrame) -> DataFrame:
    """One entry per row of ``staff``, with the manager's name and the codes of the person's groups."""
    own = ["org_code", "person_no", "first_name", "last_name", "department", "email"]
    # A manager with rows in several organisations is named as in the first of them.
    managers = staff.groupBy(F.col("person_no").alias("manager_no")).agg(
        F.min(F.struct("org_code", "first_name", "last_name")).alias("m"))
    groups = links.groupBy("person_no").agg(F.sort_array(F.collect_set("group_code")).alias("group_codes"))
    return staff.select(*own, "manager_no").join(managers, "manager_no", "left").join(groups, "person_no", "left").select(
        *own, F.col("m.first_name").alias("manager_first_name"), F.col("m.last_name").alias("manager_last_name"),
        F.coalesce("group_codes", F.array().cast("array<string>")).alias("group_codes"))


def staff_directory_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the staff directory that the staff and link syncs add, change or remove; only those are changed in it."""
    workspace = Workspace(spark)
    copies = [destination(spark, data_dir, name, workspace) for name in ("roster_dst", "memberships_dst")]
    old = staff_directory(*(copy.read() for copy in copies))
    directory = new_table(workspace, "staff_directory", old.schema, keys=ROSTER_KEY)
    directory.publish(old, directory.current())
    for source, copy in zip(("roster_src", "memberships_src"), copies):
        result = plan_keyed(load(spark, data_dir, source), copy, copy.keys(), workspace, on_bad_key="skip").publish()
        write_report(spark, result.report, f"{workspace.root}/reports", name=source)
    refreshed = plan_keyed(staff_directory(*(copy.read() for copy in copies)), directory, ROSTER_KEY, workspace).publish()
    if refreshed.changes is None:  # a copy without staff has no entries, before or after
        return directory.read().limit(0).select(F.lit("").alias("op"), "*")
    refreshed.report.raise_for_status()
    return refreshed.changes


def usable_keys(source: DataFrame, copy: DataFrame) -> list[tuple[str | None, int | None, int | None]]:
    """Each key that a keyed sync of ``copy`` from ``source`` could use, with two figures that help to choose.

    These are the rows of ``copy`` whose key is in the source, and the source
    rows that such a sync would have to skip. A copy without a key gives one
    entry of None: only a sync by content can serve it.
    """
    shared = [f for f in copy.schema.fields if f.name in source.columns]
    typed = [f.name for f in shared if isinstance(f.dataType, KEY_TYPES)
             and isinstance(source.schema[f.name].dataType, KEY_TYPES)]
    held = source.agg(F.lit(0), *(F.count(quote(c)) for c in typed)).first()[1:]
    found = []
    for key in find_keys(copy, [c for c, n in zip(typed, held) if n]):
        columns = [F.col(quote(c)) for c in key]
        matched = copy.select(*columns).join(source.select(*columns).distinct(), key, "left_semi").count()
        bad = key_violations(source, key, [f.name for f in shared if f.name not in key]).where("reason != 'repeat'")
        found.append((",".join(key), matched, bad.agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0]))
    return found or [(None, None, None)]


def sync_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key that a keyed sync of each table could use, found in the data instead of being declared."""
    rows = [(f"{table}_dst", *key) for table in TABLES
            for key in usable_keys(load(spark, data_dir, f"{table}_src"), load(spark, data_dir, f"{table}_dst"))]
    return spark.createDataFrame(rows, "table_name string, key_columns string, matched_rows long, bad_source_rows long")
