"""Catalog tables change whole or not at all, never undo another writer's change, and switch together in groups."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tablesync import Workspace, plan_keyed, plan_keyless
from tablesync.jobs.tables import new_table
from tablesync.plans.batch import SyncSpec, publish_plans, sync_many
from tablesync.plans.database import sync_table
from tablesync.sinks.catalog import CatalogTable, TableMoved, publish_group

KV = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    """Makes tables with two columns that hold the given rows."""
    def made(name: str, *held: tuple) -> CatalogTable:
        t = new_table(Workspace(spark, str(tmp_path)), name, KV)
        if held:
            t.publish(spark.createDataFrame(list(held), KV), t.current())
        return t
    return made


@pytest.fixture
def ws(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "ws"))


def broken(spark):
    """Fails while it is written, after some tasks may have written files."""
    return spark.range(10).selectExpr("CAST(10 / (id - 5) AS INT) AS k", "'x' AS v")


def test_versions_start_from_given_files_and_never_write_them(spark, tmp_path):
    given = str(tmp_path / "given")
    spark.createDataFrame([(1, "a")], KV).write.parquet(given)
    t = new_table(Workspace(spark, str(tmp_path)), "t", KV, given, keys=["k"])
    before = t.read()
    assert rows(before) == [(1, "a")] and t.keys() == ["k"] and t.id_column() is None and t.notes() == []
    version = t.publish(spark.createDataFrame([(2, "b"), (3, "c")], KV), t.current(), {"why": "test"})
    assert version.rows == 2 and rows(t.read()) == [(2, "b"), (3, "c")] and [n["why"] for n in t.notes()] == ["test"]
    assert rows(before) == rows(spark.read.parquet(given)) == [(1, "a")]


def test_failed_write_leaves_old_rows_and_reports_minus_three(spark, table, ws):
    t = table("t", (1, "a"))
    with pytest.raises(Exception):
        t.publish(broken(spark), t.current())
    plan = plan_keyed(spark.createDataFrame([(1, "b")], KV), t, ["k"], ws)
    plan.new_table = broken(spark)
    result = plan.publish()
    assert result.report.as_tuple()[:2] == (-3, "apply_failed") and result.report.as_tuple()[3:] == (0, 0, 0)
    assert rows(t.read()) == [(1, "a")]


@pytest.mark.parametrize("change", ["another sync", "rows added in place"])
@pytest.mark.parametrize("mode", ["keyed", "by content"])
def test_plan_does_not_undo_a_later_change(spark, table, ws, change, mode):
    t, source = table("t", (1, "a")), spark.createDataFrame([(5, "b")], KV)
    plan = plan_keyed(source, t, ["k"], ws) if mode == "keyed" else plan_keyless(source.select("v"), t, "k", ws)
    assert plan.has_changes
    other = CatalogTable(spark, t.name)
    if change == "another sync":
        other.publish(spark.createDataFrame([(1, "a"), (2, "theirs")], KV), other.current())
    else:
        spark.sql(f"INSERT INTO {t.name} VALUES (2, 'theirs')")
    result = plan.publish()
    assert result.report.reason == "apply_failed" and not result.published
    assert rows(t.read()) == [(1, "a"), (2, "theirs")]


def test_rows_added_in_place_end_what_a_sync_vouched_for(spark, table, ws):
    t = table("t", (1, "a"))
    assert plan_keyed(spark.createDataFrame([(2, "b")], KV), t, ["k"], ws).publish().published
    assert t.current().note["keys"] == ["k"] and t.current().rows == 1
    spark.sql(f"INSERT INTO {t.name} VALUES (2, 'again')")
    assert t.current().note == {}
    assert plan_keyed(spark.createDataFrame([(3, "c")], KV), t, ["k"], ws).report.reason == "bad_key"


def test_group_publish_is_all_or_nothing(spark, table):
    a, b = table("a", (1, "a")), table("b", (1, "b"))
    new = spark.createDataFrame([(2, "n")], KV)
    assert not publish_group([(a, new, a.current(), {}), (b, broken(spark), b.current(), {})])
    stale = b.current()
    b.publish(spark.createDataFrame([(3, "theirs")], KV), stale)
    assert not publish_group([(a, new, a.current(), {}), (b, new, stale, {})])
    assert not publish_group([(a, new, a.current(), {}), (b, None, stale, {})])
    assert rows(a.read()) == [(1, "a")] and rows(b.read()) == [(3, "theirs")]
    assert publish_group([(a, new, a.current(), {}), (b, new, b.current(), {})])
    assert rows(a.read()) == rows(b.read()) == [(2, "n")]


def test_failed_group_leaves_a_first_load_table_empty(spark, table, monkeypatch):
    a, b = table("a"), table("b")

    def refuse(*_, **__):
        raise RuntimeError("storage is full")

    monkeypatch.setattr(b, "commit", refuse)
    new = spark.createDataFrame([(1, "a")], KV)
    assert not publish_group([(a, new, a.current(), {}), (b, new, b.current(), {})])
    assert rows(a.read()) == [] and rows(b.read()) == []
    a.publish(new, a.current())
    assert rows(a.read()) == [(1, "a")]


def test_group_with_a_refused_sync_publishes_nothing(spark, table, ws):
    a, b, c = table("a", (1, "a")), table("b", (1, "b"), (2, "c")), table("c")
    specs = [SyncSpec("a", "g", spark.createDataFrame([(1, "new")], KV), a, keys=["k"]),
             SyncSpec("b", "g", spark.createDataFrame([(1, "b")], KV), b, keys=["k"], max_deletes=0),
             SyncSpec("c", "solo", spark.createDataFrame([(5, "x")], KV), c, keys=["k"])]
    out = {o.spec.name: o for o in sync_many(specs, ws)}
    assert out["a"].report.rc == 0 and not out["a"].published
    assert out["b"].report.reason == "too_many_deletes" and not out["b"].published
    assert out["c"].published
    assert rows(a.read()) == [(1, "a")] and rows(b.read()) == [(1, "b"), (2, "c")]


def test_unchanged_member_of_a_group_must_not_have_moved(spark, table, ws):
    a, b = table("a", (1, "a")), table("b", (1, "b"))
    plans = [plan_keyed(spark.createDataFrame([(1, "new")], KV), a, ["k"], ws),
             plan_keyed(spark.createDataFrame([(1, "b")], KV), b, ["k"], ws)]
    b.publish(spark.createDataFrame([(9, "theirs")], KV), b.current())
    assert not publish_plans(plans) and plans[0].report.reason == "apply_failed"
    assert rows(a.read()) == [(1, "a")]


def test_second_writer_on_same_version_fails(spark, table):
    t = table("t")
    base, staged = t.current(), [t.stage(spark.createDataFrame([(i, "x")], KV)) for i in range(2)]
    t.commit(staged[0], base)
    with pytest.raises(TableMoved):
        t.commit(staged[1], base)
    assert rows(t.read()) == [(0, "x")]


def test_named_table_declares_its_key_and_keeps_versions_beside_it(spark, tmp_path, ws):
    first = str(tmp_path / "first")
    spark.createDataFrame([(1, "a"), (2, "b")], KV).write.parquet(first)
    spark.sql(f"CREATE TABLE sync_people (k INT, v STRING) USING parquet LOCATION '{first}' "
              "TBLPROPERTIES ('sync.keys' = 'k')")
    try:
        result = sync_table(spark.createDataFrame([(1, "a"), (3, "c")], KV), "sync_people", ws)
        assert (result.report.inserts, result.report.deletes, result.published) == (1, 1, True)
        assert rows(spark.table("sync_people")) == [(1, "a"), (3, "c")]
        assert rows(spark.read.parquet(first)) == [(1, "a"), (2, "b")]
        assert CatalogTable(spark, "sync_people").location().split(":", 1)[1].startswith(f"{first}__versions/")
        assert not sync_table(spark.createDataFrame([(1, "a"), (3, "c")], KV), "sync_people", ws).published
    finally:
        spark.sql("DROP TABLE IF EXISTS sync_people")
