"""Syncing tables that are addressed by name, one at a time or a whole database.

What a sync must know of a destination is declared with the table itself, as
the property ``sync.keys`` or ``sync.id`` (see :mod:`tablesync.sinks.catalog`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablesync.functions import messages as M
from tablesync.plans.keyed import SyncPlan, SyncResult, plan_keyed
from tablesync.plans.keyless import plan_keyless
from tablesync.plans.report import SyncReport
from tablesync.sinks.catalog import CatalogTable
from tablesync.sinks.workspace import Workspace


def plan_table(src: DataFrame | str, name: str, workspace: Workspace, keys: list[str] | None = None, *,
               id_column: str | None = None, on_bad_key: str = "error", on_duplicates: str = "error",
               **options) -> SyncPlan:
    """Check and stage the sync of catalog table ``name`` from ``src``, a DataFrame or another table's name.

    With ``keys`` rows match by key, with ``id_column`` by content. Without
    either the table's own properties decide; if it declares neither, the plan
    is refused with ``no_key``.
    """
    target = CatalogTable(workspace.spark, name)
    src = workspace.spark.table(src) if isinstance(src, str) else src
    if not keys and not id_column:
        keys, id_column = target.keys(), target.id_column()
    if id_column and not keys:
        return plan_keyless(src, target, id_column, workspace, on_duplicates=on_duplicates, **options)
    return plan_keyed(src, target, keys, workspace, on_bad_key=on_bad_key, **options)


def sync_table(src: DataFrame | str, name: str, workspace: Workspace, keys: list[str] | None = None,
               **options) -> SyncResult:
    """Sync one catalog table (see :func:`plan_table`)."""
    return plan_table(src, name, workspace, keys, **options).publish()


def table_names(spark: SparkSession, database: str) -> list[str]:
    """The tables of a database, views left out, by name."""
    return sorted(t.name for t in spark.catalog.listTables(database) if t.tableType != "VIEW" and not t.isTemporary)


def sync_database(source: str, target: str, workspace: Workspace, *, parallel: int = 4,
                  **options) -> dict[str, SyncResult]:
    """Sync every table of database ``target`` from its namesake in ``source``; the results by table name.

    Each table changes whole or not at all, whatever becomes of the others. A
    table without a namesake is refused with ``compare_failed``.
    """
    spark = workspace.spark
    names = table_names(spark, target)

    def synced(name: str) -> SyncResult:
        full = f"{target}.{name}"
        try:
            return sync_table(f"{source}.{name}", full, workspace, **options)
        except AnalysisException as exc:
            return SyncResult(SyncReport.failure(M.COMPARE_FAILED, str(exc)), None, spark.table(full), False)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        return dict(zip(names, pool.map(synced, names)))
