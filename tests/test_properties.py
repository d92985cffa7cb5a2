"""Property tests: the Spark plans agree with a brute-force model of the sync rules."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tablesync import Workspace, align, compare_keyed, content_diff, plan_keyed, plan_keyless
from tablesync.operators.diff import OP

KV = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
IV = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", T.StringType())])

keys = st.one_of(st.none(), st.integers(0, 6))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "A", "a "]))
source_rows = st.lists(st.tuples(keys, values), max_size=14)
dest_rows = st.dictionaries(st.integers(0, 6), values, max_size=7)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_keyed(src, dst):
    """Brute force: good keys collapse, bad ones are skipped, deletes need no source row at all."""
    by_key = {}
    for k, v in src:
        by_key.setdefault(k, set()).add(v)
    ops = {}
    for k, vs in by_key.items():
        if k is None or len(vs) > 1:
            continue
        (v,) = vs
        if k not in dst:
            ops[k] = "insert"
        elif dst[k] != v:
            ops[k] = "update"
    for k in dst:
        if k not in by_key:
            ops[k] = "delete"
    return ops


@SETTINGS
@given(src=source_rows, dst=dest_rows)
def test_keyed_classification_matches_model(spark, src, dst):
    s = spark.createDataFrame(src, KV)
    d = spark.createDataFrame(list(dst.items()), KV)
    cmp = compare_keyed(s, d, align(s, d, ["k"]))
    got = {r.k: r[OP] for r in cmp.collect() if r[OP] in ("insert", "update", "delete")}
    assert got == model_keyed(src, dst)


@SETTINGS
@given(src=st.dictionaries(st.integers(0, 6), values, max_size=7), dst=dest_rows,
       parts=st.integers(1, 5))
def test_clean_sync_reaches_source_and_is_idempotent(spark, tmp_path_factory, src, dst, parts):
    ws = Workspace(spark, str(tmp_path_factory.mktemp("p")))
    s = spark.createDataFrame(list(src.items()), KV).repartition(parts)
    d = spark.createDataFrame(list(dst.items()), KV)
    if not src:
        assert plan_keyed(s, d, ["k"], ws).report.rc == -4
        return
    plan = plan_keyed(s, d, ["k"], ws)
    rep = plan.report
    after = plan.new_table if plan.new_table is not None else d
    assert sorted(tuple(r) for r in after.collect()) == sorted(src.items(), key=lambda x: x[0])
    assert after.count() == len(dst) + rep.inserts - rep.deletes
    again = plan_keyed(s, after, ["k"], ws).report
    assert (again.inserts, again.updates, again.deletes) == (0, 0, 0)


def model_content(src, dst):
    """Only payloads seen exactly once across both tables act."""
    counts = Counter([v for v in src]) + Counter([v for _, v in dst])
    out = Counter()
    for v in src:
        if counts[v] == 1:
            out[(None, "insert", v)] += 1
    for i, v in dst:
        if counts[v] == 1:
            out[(i, "delete", v)] += 1
    return out


@SETTINGS
@given(src=st.lists(values, max_size=10), dst=st.lists(values, max_size=10))
def test_content_diff_matches_model(spark, src, dst):
    d_rows = [(i + 1, v) for i, v in enumerate(dst)]
    s = spark.createDataFrame([(None, v) for v in src], IV)
    d = spark.createDataFrame(d_rows, IV)
    got = Counter((r.id, r.op, r.v) for r in content_diff(s, d, ["v"], "id", T.IntegerType()).collect())
    assert got == model_content(src, d_rows)


@SETTINGS
@given(src=st.lists(values, min_size=1, max_size=10), dst=st.lists(values, max_size=10))
def test_keyless_ids_stay_unique_and_survivors_keep_theirs(spark, tmp_path_factory, src, dst):
    ws = Workspace(spark, str(tmp_path_factory.mktemp("k")))
    d_rows = [(3 * i + 1, v) for i, v in enumerate(dst)]
    s = spark.createDataFrame([(None, v) for v in src], IV)
    d = spark.createDataFrame(d_rows, IV)
    plan = plan_keyless(s, d, "id", ws, on_duplicates="distinct")
    after = plan.new_table if plan.new_table is not None else d
    out = [tuple(r) for r in after.collect()]
    ids = [i for i, _ in out]
    assert len(ids) == len(set(ids))
    assert {v for _, v in out} >= set(src)
    # A destination row survives, with its id, when its payload is in the source or repeated there.
    repeated = {v for v, n in Counter(dst).items() if n > 1}
    survivors = {(i, v) for i, v in d_rows if v in set(src) or v in repeated}
    assert survivors <= set(out)
    top = max((i for i, _ in survivors), default=0)
    new = sorted(i for i, v in out if (i, v) not in survivors)
    assert new == list(range(top + 1, top + 1 + len(new)))
