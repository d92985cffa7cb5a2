"""The staff, ledger and membership tables the jobs sync, with their declared schemas.

Each source is a complete current extract; each destination an older copy.
Files are ``<data_dir>/<name>.parquet``. A job registers its destination as a
catalog table that starts from the given file, which is only ever read; new
versions go to the run's workspace.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesync.sinks.catalog import CatalogTable, quoted
from tablesync.sinks.partitions import PartitionedTable
from tablesync.sinks.workspace import Workspace
from tablesync.sources.readers import read_with_schema

_ADDRESS = T.StructType([T.StructField(n, T.StringType()) for n in ("street", "city", "postcode", "country")])


def _schema(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in spec])


SCHEMAS: dict[str, T.StructType] = {
    "roster_src": _schema([
        ("person_no", T.LongType()), ("org_code", T.StringType()), ("last_name", T.StringType()),
        ("first_name", T.StringType()), ("email", T.StringType()), ("department", T.StringType()),
        ("job_title", T.StringType()), ("manager_no", T.LongType()), ("hire_date", T.DateType()),
        ("salary", T.DecimalType(12, 2)), ("fte", T.DoubleType()), ("is_active", T.BooleanType()),
        ("updated_at", T.TimestampType()), ("skills", T.ArrayType(T.StringType())), ("address", _ADDRESS),
        ("notes", T.StringType()), ("source_system", T.StringType()), ("extract_ts", T.TimestampType()),
    ]),
    "roster_dst": _schema([
        ("org_code", T.StringType()), ("person_no", T.LongType()), ("first_name", T.StringType()),
        ("last_name", T.StringType()), ("department", T.StringType()), ("job_title", T.StringType()),
        ("manager_no", T.LongType()), ("hire_date", T.DateType()), ("salary", T.DecimalType(12, 2)),
        ("fte", T.DoubleType()), ("email", T.StringType()), ("is_active", T.BooleanType()),
        ("updated_at", T.TimestampType()), ("skills", T.ArrayType(T.StringType())), ("address", _ADDRESS),
        ("notes", T.StringType()), ("cost_center", T.StringType()), ("loaded_at", T.TimestampType()),
    ]),
    "ledger_src": _schema([
        ("account_code", T.StringType()), ("posting_date", T.DateType()), ("amount", T.DecimalType(18, 2)),
        ("currency", T.StringType()), ("description", T.StringType()), ("counterparty", T.StringType()),
        ("reference_no", T.StringType()), ("recorded_at", T.TimestampType()), ("entry_id", T.LongType()),
    ]),
    "ledger_dst": _schema([
        ("entry_id", T.LongType()), ("account_code", T.StringType()), ("posting_date", T.DateType()),
        ("amount", T.DecimalType(18, 2)), ("currency", T.StringType()), ("description", T.StringType()),
        ("counterparty", T.StringType()), ("reference_no", T.StringType()), ("recorded_at", T.TimestampType()),
        ("import_batch", T.StringType()),
    ]),
    "memberships_src": _schema([("person_no", T.LongType()), ("group_code", T.StringType())]),
    "memberships_dst": _schema([
        ("person_no", T.LongType()), ("group_code", T.StringType()), ("granted_at", T.TimestampType()),
    ]),
    "roster_snapshots": _schema([
        ("snap_no", T.IntegerType()), ("snap_ts", T.TimestampType()), ("person_no", T.LongType()),
        ("org_code", T.StringType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("department", T.StringType()), ("job_title", T.StringType()), ("salary", T.DecimalType(12, 2)),
        ("updated_at", T.TimestampType()),
    ]),
    "sync_requests": _schema([
        ("request_id", T.LongType()), ("group_name", T.StringType()), ("source_table", T.StringType()),
        ("target_table", T.StringType()), ("mode", T.StringType()), ("key_columns", T.ArrayType(T.StringType())),
        ("id_column", T.StringType()), ("max_deletes", T.LongType()), ("on_bad_key", T.StringType()),
        ("on_duplicates", T.StringType()), ("requested_at", T.TimestampType()),
    ]),
    "scoped_requests": _schema([
        ("request_id", T.LongType()), ("source_table", T.StringType()), ("target_table", T.StringType()),
        ("mode", T.StringType()), ("key_columns", T.ArrayType(T.StringType())), ("id_column", T.StringType()),
        ("scope_column", T.StringType()), ("scope_values", T.ArrayType(T.StringType())), ("max_deletes", T.LongType()),
        ("requested_at", T.TimestampType()),
    ]),
}

# Natural keys and surrogate ids of the destinations.
ROSTER_KEY = ["org_code", "person_no"]
MEMBERSHIP_KEY = ["person_no", "group_code"]
LEDGER_ID = "entry_id"
SNAPSHOT_KEY = ["org_code", "person_no"]
SNAPSHOT_COLUMNS = ["first_name", "last_name", "department", "job_title", "salary", "updated_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema when it has one."""
    path = table_path(data_dir, name)
    if name in SCHEMAS:
        return read_with_schema(spark, path, SCHEMAS[name])
    return spark.read.parquet(path)


KEYS = {"roster_dst": ROSTER_KEY, "memberships_dst": MEMBERSHIP_KEY}
IDS = {"ledger_dst": LEDGER_ID}


def run_database(workspace: Workspace) -> str:
    """A database of the run's own, so that runs side by side never name the same table."""
    name = "run_" + hashlib.sha256(workspace.root.encode()).hexdigest()[:16]
    workspace.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION '{workspace.root}/database'")
    return name


def new_table(workspace: Workspace, name: str, schema: T.StructType, initial: str | None = None, **declared) -> CatalogTable:
    """A table of the run's database; empty, or starting from the files at ``initial``. An existing one is reused."""
    full, home = f"{run_database(workspace)}.{name}", f"{workspace.root}/tables/{name}"
    if workspace.spark.catalog.tableExists(full):
        return CatalogTable(workspace.spark, full)
    return CatalogTable.create(workspace.spark, full, schema, initial or f"{home}/none", versions=home, **declared)


def partitioned_table(workspace: Workspace, name: str, schema: T.StructType, column: str, **declared) -> PartitionedTable:
    """An empty table of the run's database with a numbered partition column."""
    return PartitionedTable.create(workspace.spark, f"{run_database(workspace)}.{name}", schema, column,
                                   f"{workspace.root}/tables/{name}", **declared)


def destination(spark: SparkSession, data_dir: str, name: str, workspace: Workspace) -> CatalogTable:
    """A publishable copy of destination ``name``, starting from its file."""
    schema = SCHEMAS.get(name) or load(spark, data_dir, name).schema
    return new_table(workspace, name, schema, table_path(data_dir, name), keys=KEYS.get(name), id_column=IDS.get(name))
