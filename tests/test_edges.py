"""Edge cases of keyed and keyless sync: return codes, bad keys, repeats, types, odd names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync import Workspace, align, classify_changes, plan_keyed, plan_keyless
from tablesync.jobs.tables import new_table

KV = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
IV = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", T.StringType())])


@pytest.fixture
def ws(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "ws"))


def df(spark, rows, schema=KV):
    return spark.createDataFrame(rows, schema)


def counts(rep):
    return rep.rc, rep.reason, rep.inserts, rep.updates, rep.deletes


def test_empty_source_is_refused_first(spark, ws):
    empty = df(spark, [])
    rep = plan_keyed(empty, df(spark, [(1, "a")]), ["k"], ws).report
    assert counts(rep) == (-4, "empty_source", 0, 0, 0)
    # Refused before the key is looked at, even when the key does not exist.
    assert plan_keyed(empty, df(spark, [(1, "a")]), ["missing"], ws).report.rc == -4
    assert plan_keyless(df(spark, [], IV), df(spark, [(1, "a")], IV), "id", ws).report.rc == -4


def test_empty_destination_inserts_everything(spark, ws):
    rep = plan_keyed(df(spark, [(1, "a"), (2, "b")]), df(spark, []), ["k"], ws).report
    assert counts(rep) == (0, "ok", 2, 0, 0)
    plan = plan_keyless(df(spark, [(None, "a"), (None, "b")], IV), df(spark, [], IV), "id", ws)
    assert sorted(tuple(r) for r in plan.new_table.collect()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("limit,rc", [(0, -2), (1, 0), (None, 0)])
def test_delete_limit_is_strictly_more(spark, ws, limit, rc):
    src = df(spark, [(1, "a"), (2, "b")])
    dst = df(spark, [(1, "a"), (3, "c")])
    rep = plan_keyed(src, dst, ["k"], ws, max_deletes=limit).report
    assert rep.rc == rc
    if rc:
        assert counts(rep) == (-2, "too_many_deletes", 0, 0, 0)


def test_identical_tables_change_and_write_nothing(spark, ws, tmp_path):
    target = new_table(Workspace(spark, str(tmp_path)), "t", KV)
    target.publish(df(spark, [(1, "a"), (2, None)]), target.current())
    result = plan_keyed(df(spark, [(1, "a"), (2, None)]), target, ["k"], ws).publish()
    assert counts(result.report) == (0, "ok", 0, 0, 0)
    assert not result.published and len(target.notes()) == 1


def test_no_key(spark, ws):
    assert counts(plan_keyed(df(spark, [(1, "a")]), df(spark, []), [], ws).report)[:2] == (-1, "no_key")
    assert plan_keyed(df(spark, [(1, "a")]), df(spark, []), None, ws).report.rc == -1


def test_key_missing_from_source(spark, ws):
    src = df(spark, [("a",)], T.StructType([T.StructField("v", T.StringType())]))
    rep = plan_keyed(src, df(spark, [(1, "a")]), ["k"], ws).report
    assert (rep.rc, rep.reason) == (-2, "compare_failed") and "k" in rep.msg


def test_identical_source_copies_collapse(spark, ws):
    rep = plan_keyed(df(spark, [(1, "a"), (1, "a")]), df(spark, []), ["k"], ws).report
    assert counts(rep) == (0, "ok", 1, 0, 0)


def test_conflicting_source_rows(spark, ws):
    src = df(spark, [(1, "a"), (1, "b"), (2, "x")])
    dst = df(spark, [(1, "z"), (3, "y")])
    assert counts(plan_keyed(src, dst, ["k"], ws).report)[:2] == (-3, "bad_key")
    plan = plan_keyed(src, dst, ["k"], ws, on_bad_key="skip")
    assert counts(plan.report) == (0, "ok", 1, 0, 1)
    # The destination row of the bad key stays as it was.
    assert sorted(tuple(r) for r in plan.new_table.collect()) == [(1, "z"), (2, "x")]


def test_null_source_key(spark, ws):
    src = df(spark, [(None, "a"), (2, "b")])
    assert plan_keyed(src, df(spark, []), ["k"], ws).report.rc == -3
    plan = plan_keyed(src, df(spark, []), ["k"], ws, on_bad_key="skip")
    assert counts(plan.report) == (0, "ok", 1, 0, 0)


def test_repeated_destination_key_is_always_an_error(spark, ws):
    dst = df(spark, [(1, "a"), (1, "b")])
    for policy in ("error", "skip"):
        assert counts(plan_keyed(df(spark, [(1, "a")]), dst, ["k"], ws, on_bad_key=policy).report)[:2] == (-3, "bad_key")
    assert plan_keyless(df(spark, [(None, "a")], IV), df(spark, [(1, "a"), (1, "b")], IV), "id", ws).report.rc == -3


def test_every_text_difference_is_an_update(spark):
    two = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("a", T.StringType()),
                        T.StructField("b", T.StringType())])
    src = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, "a", "x"), (4, "a", "x"), (5, None, "a")], two)
    dst = spark.createDataFrame([(1, "A", "x"), (2, "a ", "x"), (3, "", "x"), (4, None, "x"), (5, "a", None)], two)
    ops = {r.k: r.op for r in classify_changes(src, dst, align(src, dst, ["k"])).collect()}
    assert ops == {1: "update", 2: "update", 3: "update", 4: "update", 5: "update"}


def test_floats_compare_with_nan_and_signed_zero_equal(spark):
    fv = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("f", T.DoubleType()),
                       T.StructField("xs", T.ArrayType(T.FloatType()))])
    src = spark.createDataFrame([(1, float("nan"), [float("nan")]), (2, 0.0, [0.0]), (3, 1.0, [1.0, 2.0])], fv)
    dst = spark.createDataFrame([(1, float("nan"), [float("nan")]), (2, -0.0, [-0.0]), (3, 1.0, [2.0, 1.0])], fv)
    ops = {r.k: r.op for r in classify_changes(src, dst, align(src, dst, ["k"])).collect()}
    assert ops == {3: "update"}


def test_null_struct_differs_from_struct_of_nulls(spark):
    st = T.StructType([T.StructField("k", T.IntegerType()),
                       T.StructField("s", T.StructType([T.StructField("x", T.StringType())]))])
    src = spark.createDataFrame([(1, None), (2, (None,))], st)
    dst = spark.createDataFrame([(1, (None,)), (2, (None,))], st)
    ops = {r.k: r.op for r in classify_changes(src, dst, align(src, dst, ["k"])).collect()}
    assert ops == {1: "update"}


def test_type_mismatch_is_refused(spark, ws):
    src = spark.createDataFrame([(1, 5)], "k int, v int")
    rep = plan_keyed(src, df(spark, [(1, "5")]), ["k"], ws).report
    assert (rep.rc, rep.reason) == (-2, "compare_failed") and "'v'" in rep.msg


def test_freed_top_ids_are_reused(spark, ws):
    plan = plan_keyless(df(spark, [(None, "a"), (None, "c")], IV), df(spark, [(1, "a"), (9, "b")], IV), "id", ws)
    assert sorted(tuple(r) for r in plan.new_table.collect()) == [(1, "a"), (2, "c")]


def test_keyless_source_repeats(spark, ws):
    src = df(spark, [(None, "a"), (None, "a")], IV)
    assert counts(plan_keyless(src, df(spark, [], IV), "id", ws).report)[:2] == (-3, "duplicate_rows")
    rep = plan_keyless(src, df(spark, [], IV), "id", ws, on_duplicates="distinct").report
    assert counts(rep) == (0, "ok", 1, 0, 0)


def test_keyless_needs_one_id_and_a_payload(spark, ws):
    src = df(spark, [(None, "a")], IV)
    assert counts(plan_keyless(src, df(spark, [], IV), ["id", "v"], ws).report)[:2] == (-1, "composite_id")
    only_id = T.StructType([T.StructField("id", T.IntegerType())])
    rep = plan_keyless(spark.createDataFrame([(1,)], only_id), spark.createDataFrame([], only_id), "id", ws).report
    assert (rep.rc, rep.reason) == (-2, "compare_failed")


def test_awkward_names_maps_and_wide_tables(spark, ws):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("cnt", T.IntegerType()),
                           T.StructField("a b", T.StringType()), T.StructField("a.b", T.StringType()),
                           T.StructField("m", T.MapType(T.StringType(), T.IntegerType()))])
    src = spark.createDataFrame([(1, 1, "x", "y", {"p": 1, "q": 2}), (2, 2, "x", "y", {"p": 1})], schema)
    dst = spark.createDataFrame([(1, 1, "x", "y", {"q": 2, "p": 1}), (2, 2, "x", "y", {"p": 2})], schema)
    plan = plan_keyed(src, dst, ["k"], ws)
    assert counts(plan.report) == (0, "ok", 0, 1, 0)
    assert {r.k: r.m for r in plan.new_table.collect()} == {1: {"p": 1, "q": 2}, 2: {"p": 1}}
    wide = [F.lit(i).alias(f"c{i}") for i in range(500)]
    w_src = spark.range(3).select(F.col("id").alias("k"), *wide)
    w_dst = spark.range(1, 4).select(F.col("id").alias("k"), *wide)
    assert counts(plan_keyed(w_src, w_dst, ["k"], ws).report) == (0, "ok", 1, 0, 1)


def test_destination_only_columns_survive_and_get_defaults(spark, ws):
    src = spark.createDataFrame([(1, "new"), (2, "b")], KV)
    dst = spark.createDataFrame([(1, "old", "keep")], "k int, v string, extra string")
    plan = plan_keyed(src, dst, ["k"], ws, defaults={"extra": "fresh"})
    assert sorted(tuple(r) for r in plan.new_table.collect()) == [(1, "new", "keep"), (2, "b", "fresh")]


def test_streaming_source_is_refused(spark, ws, tmp_path):
    folder = tmp_path / "landing"
    df(spark, [(1, "a")]).write.parquet(str(folder))
    stream = spark.readStream.schema(KV).parquet(str(folder))
    with pytest.raises(ValueError):
        plan_keyed(stream, df(spark, []), ["k"], ws)
