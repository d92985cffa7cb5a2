"""Gapless ids: equal to a brute-force global numbering, whatever the partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tablesync import Workspace
from tablesync.operators.ids import assign_ids

AB = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])


def brute_force(rows, after):
    def key(r):
        return tuple((x is not None, x if x is not None else 0) for x in r)
    return {r: after + i + 1 for i, r in enumerate(sorted(rows, key=key))}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.sets(st.tuples(st.one_of(st.none(), st.text("abcé", max_size=3)),
                              st.one_of(st.none(), st.integers(-5, 5))), max_size=40),
       after=st.integers(0, 1000), per_part=st.integers(1, 7))
def test_ids_match_global_order(spark, tmp_path_factory, rows, after, per_part):
    ws = Workspace(spark, str(tmp_path_factory.mktemp("ids")))
    df = spark.createDataFrame(sorted(rows, key=repr), AB).repartition(3)
    got = {(r.a, r.b): r.id for r in assign_ids(df, "id", after, ["a", "b"], ws,
                                                 rows_per_partition=per_part).collect()}
    assert got == brute_force(rows, after)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.sets(st.integers(1, 40), max_size=25))
def test_id_gaps_match_brute_force(spark, tmp_path_factory, ids):
    from tablesync.operators.ids import id_gaps

    ws = Workspace(spark, str(tmp_path_factory.mktemp("gaps")))
    df = spark.createDataFrame([(i,) for i in sorted(ids)], "id bigint")
    got = sorted(tuple(r) for r in id_gaps(df, "id", ws).collect())
    want, start = [], None
    for i in range(1, (max(ids) if ids else 0) + 1):
        if i not in ids and start is None:
            start = i
        if i in ids and start is not None:
            want.append((start, i - 1, i - start))
            start = None
    assert got == want
