"""Compare a source snapshot with a stale destination table and make them match.

The library works out the fewest inserts, updates and deletes that bring a
destination up to date, treating NULL as equal to NULL and matching columns by
name. Rows are matched by a simple or composite key, or by their whole content
when there is no natural key, in which case gapless surrogate ids are kept for
unchanged rows and assigned to new ones. Guards refuse empty sources, bad keys
and excessive deletes before anything is written, and each run publishes all
of its changes or none.

Everything runs as Spark DataFrame plans.
"""

from tablesync.operators.checks import (GuardResult, distinct_rows, duplicate_rows, guard_deletes,
                                        guard_nonempty, key_violations)
from tablesync.operators.diff import (change_set, classify_changes, compare_keyed, content_diff,
                                      content_groups, rows_not_in, tagged_diff)
from tablesync.operators.ids import assign_ids, max_id
from tablesync.operators.schema import Alignment, align, alignment_report
from tablesync.operators.apply import (append_rows, apply_deletes, apply_inserts, apply_keyed, apply_updates,
                                       delete_by_id)
from tablesync.operators.cosmetic import cosmetic_updates
from tablesync.plans.batch import SyncSpec, publish_plans, sync_many
from tablesync.plans.database import sync_database, sync_table
from tablesync.plans.keyed import SyncPlan, SyncResult, plan_keyed, publish, sync_keyed
from tablesync.plans.keyless import insert_with_ids, plan_keyless, sync_keyless
from tablesync.plans.report import SyncReport, sync_report
from tablesync.sinks.catalog import CatalogTable, TableMoved, publish_group
from tablesync.sinks.tables import stage_frame, write_changes
from tablesync.sinks.workspace import Workspace
from tablesync.sources.readers import read_table, read_with_schema

__all__ = [
    "Alignment", "CatalogTable", "GuardResult", "SyncPlan", "SyncReport", "SyncResult", "SyncSpec", "TableMoved",
    "Workspace", "align", "alignment_report", "append_rows", "apply_deletes", "apply_inserts", "apply_keyed",
    "apply_updates", "assign_ids", "change_set", "classify_changes", "compare_keyed", "content_diff",
    "content_groups", "cosmetic_updates", "delete_by_id", "distinct_rows", "duplicate_rows", "guard_deletes",
    "guard_nonempty", "insert_with_ids", "key_violations", "max_id", "plan_keyed", "plan_keyless", "publish",
    "publish_group", "publish_plans", "read_table", "read_with_schema", "rows_not_in", "stage_frame", "sync_database", "sync_keyed", "sync_keyless",
    "sync_many", "sync_report", "sync_table", "tagged_diff", "write_changes",
]
