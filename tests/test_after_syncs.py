"""What hangs on the synced copies: slices synced side by side, month-end balances, the staff directory."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablesync import Workspace, plan_keyless
from tablesync.jobs import ledger, memberships, reporting, roster
from tablesync.jobs.tables import LEDGER_ID, destination, load
from tablesync.plans.rebase import publish_slice


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_slices_synced_side_by_side_equal_one_sync(spark, odd):
    one, three = ledger.ledger_sync(spark, odd), ledger.ledger_concurrent_syncs(spark, odd)
    payload = [c for c in one.columns if c != LEDGER_ID]
    assert rows(three.select(*payload)) == rows(one.select(*payload))
    assert three.select(LEDGER_ID).distinct().count() == three.count() and three.where("entry_id IS NULL").isEmpty()
    kept = load(spark, odd, "ledger_dst").join(ledger.ledger_delete_by_id(spark, odd).select(LEDGER_ID), LEDGER_ID, "left_semi")
    assert rows(three.join(kept.select(LEDGER_ID), LEDGER_ID, "left_semi").intersectAll(kept.select(*three.columns))) == rows(
        kept.select(*three.columns))


def test_slice_that_another_writer_changed_is_not_published(spark, sf0001, tmp_path):
    ws, (euros, dollars, _) = Workspace(spark, str(tmp_path / "ws")), ledger.currency_slices()
    target, src = destination(spark, sf0001, "ledger_dst", ws), load(spark, sf0001, "ledger_src")
    plans = [plan_keyless(src, target, LEDGER_ID, ws, on_duplicates="distinct", scope=s) for s in (euros, dollars)]
    theirs = target.read().where(~(euros & (F.col(LEDGER_ID) % 2 == 0)))
    target.publish(theirs, target.current())
    held = rows(target.read())
    assert publish_slice(plans[0], euros, LEDGER_ID, ws).report.reason == "apply_failed" and rows(target.read()) == held
    assert publish_slice(plans[1], dollars, LEDGER_ID, ws).published


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_month_end_balances_equal_sums_in_python(spark, request, folder):
    data = request.getfixturevalue(folder)

    def balances(table):
        posted = [(r.account_code, r.currency, r.posting_date.replace(day=1), r.amount or 0)
                  for r in table.collect() if r.posting_date is not None]
        accounts = defaultdict(lambda: defaultdict(int))
        for account, currency, month, amount in posted:
            accounts[account, currency][month] += amount
        out = {}
        for key, months in accounts.items():
            total = 0
            for month in sorted(months):
                total += months[month]
                out[*key, month] = total
        return out

    old, new = balances(load(spark, data, "ledger_dst")), balances(ledger.ledger_sync(spark, data))
    expected = {(*k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {tuple(r) for r in ledger.ledger_month_end_balances(spark, data).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_staff_directory_changes_turn_the_old_one_into_the_new(spark, request, folder):
    data = request.getfixturevalue(folder)

    def directory(staff, links):
        staff, groups = staff.collect(), defaultdict(list)
        for r in links.collect():
            groups[r.person_no].append(r.group_code)
        names = {}
        for r in sorted(staff, key=lambda r: r.org_code, reverse=True):
            names[r.person_no] = (r.first_name, r.last_name)
        return {(r.org_code, r.person_no): (r.first_name, r.last_name, r.department, r.email,
                                            *names.get(r.manager_no, (None, None)), sorted(groups[r.person_no])) for r in staff}

    old = directory(load(spark, data, "roster_dst"), load(spark, data, "memberships_dst"))
    new = directory(roster.roster_sync(spark, data), memberships.memberships_sync(spark, data))
    expected = [("insert" if k not in old else "update", *k, *new[k]) for k in new if old.get(k) != new[k]]
    expected += [("delete", *k, *[None] * 7) for k in old.keys() - new.keys()]
    got = reporting.staff_directory_refresh(spark, data)
    assert got.columns == ["op", "org_code", "person_no", "first_name", "last_name", "department", "email",
                           "manager_first_name", "manager_last_name", "group_codes"]
    assert rows(got) == sorted(expected, key=repr)
