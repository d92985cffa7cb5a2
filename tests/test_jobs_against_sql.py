"""Each job with a reference SQL statement gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from tablesync.jobs import (ledger, ledger_sql, lineitem, memberships, memberships_sql, roster, roster_sql,
                            snapshots, snapshots_sql)

CASES = {
    "roster_classified_changes": (roster.roster_classified_changes, roster_sql.ROSTER_CLASSIFIED_CHANGES_SQL),
    "roster_sync_report": (roster.roster_sync_report, roster_sql.ROSTER_SYNC_REPORT_SQL),
    "roster_sync_delete_limit": (roster.roster_sync_delete_limit, roster_sql.ROSTER_SYNC_DELETE_LIMIT_SQL),
    "roster_sync_strict": (roster.roster_sync_strict, roster_sql.ROSTER_SYNC_STRICT_SQL),
    "roster_initial_load": (roster.roster_initial_load, roster_sql.ROSTER_INITIAL_LOAD_SQL),
    "roster_resync_noop": (roster.roster_resync_noop, roster_sql.ROSTER_RESYNC_NOOP_SQL),
    "roster_changes_by_org": (roster.roster_changes_by_org, roster_sql.ROSTER_CHANGES_BY_ORG_SQL),
    "roster_change_set": (roster.roster_change_set, roster_sql.ROSTER_CHANGE_SET_SQL),
    "roster_changed_columns": (roster.roster_changed_columns, roster_sql.ROSTER_CHANGED_COLUMNS_SQL),
    "roster_column_change_counts": (roster.roster_column_change_counts, roster_sql.ROSTER_COLUMN_CHANGE_COUNTS_SQL),
    "roster_key_moves": (roster.roster_key_moves, roster_sql.ROSTER_KEY_MOVES_SQL),
    "roster_late_source_rows": (roster.roster_late_source_rows, roster_sql.ROSTER_LATE_SOURCE_ROWS_SQL),
    "roster_key_violations": (roster.roster_key_violations, roster_sql.ROSTER_KEY_VIOLATIONS_SQL),
    "roster_destination_key_check": (roster.roster_destination_key_check,
                                     roster_sql.ROSTER_DESTINATION_KEY_CHECK_SQL),
    "roster_bad_key_quarantine": (roster.roster_bad_key_quarantine, roster_sql.ROSTER_BAD_KEY_QUARANTINE_SQL),
    "roster_rows_not_in_destination": (roster.roster_rows_not_in_destination,
                                       roster_sql.ROSTER_ROWS_NOT_IN_DESTINATION_SQL),
    "roster_rows_not_in_source": (roster.roster_rows_not_in_source, roster_sql.ROSTER_ROWS_NOT_IN_SOURCE_SQL),
    "roster_tagged_diff": (roster.roster_tagged_diff, roster_sql.ROSTER_TAGGED_DIFF_SQL),
    "roster_guard_nonempty": (roster.roster_guard_nonempty, roster_sql.ROSTER_GUARD_NONEMPTY_SQL),
    "roster_guard_deletes": (roster.roster_guard_deletes, roster_sql.ROSTER_GUARD_DELETES_SQL),
    "roster_read_with_schema": (roster.roster_read_with_schema, roster_sql.ROSTER_READ_WITH_SCHEMA_SQL),
    "roster_apply_deletes": (roster.roster_apply_deletes, roster_sql.ROSTER_APPLY_DELETES_SQL),
    "roster_apply_inserts": (roster.roster_apply_inserts, roster_sql.ROSTER_APPLY_INSERTS_SQL),
    "roster_apply_updates": (roster.roster_apply_updates, roster_sql.ROSTER_APPLY_UPDATES_SQL),
    "roster_sync": (roster.roster_sync, roster_sql.ROSTER_SYNC_SQL),
    "roster_sync_with_defaults": (roster.roster_sync_with_defaults, roster_sql.ROSTER_SYNC_WITH_DEFAULTS_SQL),
    "roster_collated_sync_counts": (roster.roster_collated_sync_counts, roster_sql.ROSTER_COLLATED_SYNC_COUNTS_SQL),
    "roster_manager_orphans": (roster.roster_manager_orphans, roster_sql.ROSTER_MANAGER_ORPHANS_SQL),
    "roster_stale_copy_age": (roster.roster_stale_copy_age, roster_sql.ROSTER_STALE_COPY_AGE_SQL),
    "roster_scoped_sync": (roster.roster_scoped_sync, roster_sql.ROSTER_SCOPED_SYNC_SQL),
    "ledger_sync": (ledger.ledger_sync, ledger_sql.LEDGER_SYNC_SQL),
    "ledger_sync_report": (ledger.ledger_sync_report, ledger_sql.LEDGER_SYNC_REPORT_SQL),
    "ledger_sync_strict": (ledger.ledger_sync_strict, ledger_sql.LEDGER_SYNC_STRICT_SQL),
    "ledger_sync_delete_limit": (ledger.ledger_sync_delete_limit, ledger_sql.LEDGER_SYNC_DELETE_LIMIT_SQL),
    "ledger_resync_noop": (ledger.ledger_resync_noop, ledger_sql.LEDGER_RESYNC_NOOP_SQL),
    "ledger_insert_with_ids": (ledger.ledger_insert_with_ids, ledger_sql.LEDGER_INSERT_WITH_IDS_SQL),
    "ledger_delete_by_id": (ledger.ledger_delete_by_id, ledger_sql.LEDGER_DELETE_BY_ID_SQL),
    "ledger_initial_load_ids": (ledger.ledger_initial_load_ids, ledger_sql.LEDGER_INITIAL_LOAD_IDS_SQL),
    "ledger_hot_account_sync": (ledger.ledger_hot_account_sync, ledger_sql.LEDGER_HOT_ACCOUNT_SYNC_SQL),
    "ledger_content_diff": (ledger.ledger_content_diff, ledger_sql.LEDGER_CONTENT_DIFF_SQL),
    "ledger_changes_by_account": (ledger.ledger_changes_by_account, ledger_sql.LEDGER_CHANGES_BY_ACCOUNT_SQL),
    "ledger_copy_count_mismatch": (ledger.ledger_copy_count_mismatch, ledger_sql.LEDGER_COPY_COUNT_MISMATCH_SQL),
    "ledger_duplicate_rows": (ledger.ledger_duplicate_rows, ledger_sql.LEDGER_DUPLICATE_ROWS_SQL),
    "ledger_distinct_rows": (ledger.ledger_distinct_rows, ledger_sql.LEDGER_DISTINCT_ROWS_SQL),
    "ledger_max_id": (ledger.ledger_max_id, ledger_sql.LEDGER_MAX_ID_SQL),
    "ledger_balance_reconciliation": (ledger.ledger_balance_reconciliation,
                                      ledger_sql.LEDGER_BALANCE_RECONCILIATION_SQL),
    "ledger_id_gap_report": (ledger.ledger_id_gap_report, ledger_sql.LEDGER_ID_GAP_REPORT_SQL),
    "memberships_sync": (memberships.memberships_sync, memberships_sql.MEMBERSHIPS_SYNC_SQL),
    "memberships_sync_report": (memberships.memberships_sync_report, memberships_sql.MEMBERSHIPS_SYNC_REPORT_SQL),
    "memberships_changes_by_group": (memberships.memberships_changes_by_group,
                                     memberships_sql.MEMBERSHIPS_CHANGES_BY_GROUP_SQL),
    "memberships_key_violations": (memberships.memberships_key_violations,
                                   memberships_sql.MEMBERSHIPS_KEY_VIOLATIONS_SQL),
    "memberships_orphan_links": (memberships.memberships_orphan_links, memberships_sql.MEMBERSHIPS_ORPHAN_LINKS_SQL),
    "snapshot_completeness_check": (snapshots.snapshot_completeness_check,
                                    snapshots_sql.SNAPSHOT_COMPLETENESS_CHECK_SQL),
    "lineitem_claimed_key_duplicates": (lineitem.lineitem_claimed_key_duplicates,
                                        lineitem.LINEITEM_CLAIMED_KEY_DUPLICATES_SQL),
}


@pytest.fixture(scope="module")
def cons(sf0001, odd):
    return {"sf0.001": (sf0001, duck(sf0001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, cons, name, data):
    job, sql = CASES[name]
    folder, con = cons[data]
    assert_same(job(spark, folder), con, sql)
