"""Keyed and keyless sync of a small stock list, end to end.

The depots, parts and quantities are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tablesync import Workspace, align, classify_changes, plan_keyed, plan_keyless, rows_not_in, tagged_diff
from tablesync.jobs.tables import new_table

STOCK = T.StructType([
    T.StructField("depot", T.StringType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
])
STOCK_ID = T.StructType([T.StructField("line", T.IntegerType())] + STOCK.fields)
KEY = ["depot", "part"]

# One row stays, one loses its quantity, one gains one, one is new; the copy also holds a row that left.
COUNTED = [("north", 11, 40), ("north", 12, None), ("south", 11, 7), ("south", 30, 5)]
COPY = [("north", 11, 40), ("north", 12, 3), ("south", 11, None), ("east", 9, 1)]

UNNUMBERED = [(None, *row) for row in COUNTED]
NUMBERED_COPY = [(1, "north", 11, 40), (2, "east", 9, 1), (3, "north", 12, 3), (5, "south", 11, None)]
# The highest line that stays is 1, so the new ones follow it in the order of their content.
NUMBERED = [(1, "north", 11, 40), (2, "north", 12, None), (3, "south", 11, 7), (4, "south", 30, 5)]


def test_keyed_classification(spark):
    src = spark.createDataFrame(COUNTED, STOCK)
    dst = spark.createDataFrame(COPY, STOCK)
    got = {(r.depot, r.part, r.op) for r in classify_changes(src, dst, align(src, dst, KEY)).collect()}
    assert got == {("east", 9, "delete"), ("north", 12, "update"), ("south", 11, "update"), ("south", 30, "insert")}


def test_keyed_differences_both_ways(spark):
    src = spark.createDataFrame(COUNTED, STOCK)
    dst = spark.createDataFrame(COPY, STOCK)
    cols = STOCK.names
    assert {tuple(r) for r in rows_not_in(src, dst, cols).collect()} == set(COUNTED[1:])
    assert {tuple(r) for r in rows_not_in(dst, src, cols).collect()} == set(COPY[1:])
    sides = [r.side for r in tagged_diff(src, dst, cols).collect()]
    assert sorted(sides) == ["destination"] * 3 + ["source"] * 3


def test_keyed_sync_makes_destination_equal_source(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path / "ws"))
    src = spark.createDataFrame(COUNTED, STOCK)
    target = new_table(Workspace(spark, str(tmp_path)), "stock", STOCK)
    target.publish(spark.createDataFrame(COPY, STOCK), target.current())
    result = plan_keyed(src, target, KEY, ws).publish()
    rep = result.report
    assert (rep.rc, rep.inserts, rep.updates, rep.deletes) == (0, 1, 2, 1)
    assert rep.msg == "  Rows deleted:1 \r  Rows inserted:1 \r  Rows updated:2 \r"
    assert {tuple(r) for r in target.read().collect()} == set(COUNTED)
    again = plan_keyed(src, target, KEY, ws).publish()
    assert (again.report.inserts, again.report.updates, again.report.deletes) == (0, 0, 0)
    assert not again.published


def test_keyless_sync_reuses_ids_in_payload_order(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path / "ws"))
    src = spark.createDataFrame(UNNUMBERED, STOCK_ID)
    target = new_table(Workspace(spark, str(tmp_path)), "stock", STOCK_ID)
    target.publish(spark.createDataFrame(NUMBERED_COPY, STOCK_ID), target.current())
    result = plan_keyless(src, target, "line", ws).publish()
    rep = result.report
    assert (rep.rc, rep.inserts, rep.updates, rep.deletes) == (0, 3, 0, 3)
    assert sorted(tuple(r) for r in target.read().collect()) == NUMBERED


def test_stages_one_by_one_equal_the_whole_sync(spark, tmp_path):
    from tablesync import (apply_deletes, apply_inserts, apply_updates, change_set, compare_keyed, delete_by_id,
                           insert_with_ids, sync_report, write_changes)

    src = spark.createDataFrame(COUNTED, STOCK)
    dst = spark.createDataFrame(COPY, STOCK)
    a = align(src, dst, KEY)
    changes = write_changes(change_set(compare_keyed(src, dst, a), a), str(tmp_path / "changes"))
    step = apply_deletes(dst, changes, KEY)
    step = apply_updates(step, changes, KEY, a.payload)
    step = apply_inserts(step, changes, KEY, a.payload)
    assert {tuple(r) for r in step.collect()} == set(COUNTED)

    ws = Workspace(spark, str(tmp_path / "ws"))
    s2 = spark.createDataFrame(UNNUMBERED, STOCK_ID)
    d2 = spark.createDataFrame(NUMBERED_COPY, STOCK_ID)
    plan = plan_keyless(s2, d2, "line", ws)
    kept = delete_by_id(d2, plan.changes.where("op = 'delete'"), "line")
    result = insert_with_ids(kept, plan.changes.where("op = 'insert'"), "line", STOCK.names, ws)
    assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in plan.new_table.collect())
    assert sync_report(plan, spark).collect()[0].deletes == 3
