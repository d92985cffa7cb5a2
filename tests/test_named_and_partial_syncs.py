"""Syncs of whole databases, dependent tables and slices; loading streams; following ids; changing single partitions."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync import Workspace, plan_keyed
from tablesync.jobs import ledger, memberships, reporting, requests, roster
from tablesync.jobs.tables import MEMBERSHIP_KEY, ROSTER_KEY, destination, load, new_table, partitioned_table
from tablesync.operators.id_map import id_map
from tablesync.plans.batch import publish_plans
from tablesync.plans.database import sync_database
from tablesync.plans.parts import part_of, publish_changed_parts
from tablesync.streaming.load import load_arrivals, stream_load

KV = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


@pytest.fixture
def ws(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "ws"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Databases -----------------------------------------------------------------------

def test_database_sync_equals_the_single_syncs(spark, odd):
    got = {r.table_name: r for r in reporting.database_sync(spark, odd).collect()}
    single = {"roster": roster.roster_sync_report, "ledger": ledger.ledger_sync_report,
              "memberships": memberships.memberships_sync_report}
    for name, job in single.items():
        r, before = job(spark, odd).first(), load(spark, odd, f"{name}_dst").count()
        assert (got[name].rc, got[name].inserts, got[name].updates, got[name].deletes) == (0, r.inserts, r.updates, r.deletes)
        assert got[name].rows_after == before + r.inserts - r.deletes


def test_second_database_sync_changes_nothing_and_an_empty_source_only_stops_its_table(spark, sf0001, ws):
    source, target = (reporting.registered(spark, sf0001, ws, side) for side in ("src", "dst"))
    spark.sql(f"DROP TABLE {source}.memberships")
    spark.catalog.createTable(f"{source}.memberships", path=f"{ws.root}/nothing", source="parquet",
                              schema=load(spark, sf0001, "memberships_src").schema)
    options = dict(on_bad_key="skip", on_duplicates="distinct")
    first = sync_database(source, target, ws, **options)
    assert {n: r.report.reason for n, r in first.items()} == {"ledger": "ok", "memberships": "empty_source", "roster": "ok"}
    assert rows(spark.table(f"{target}.memberships")) == rows(load(spark, sf0001, "memberships_dst"))
    again = sync_database(source, target, ws, **options)
    assert not any(r.published for r in again.values())
    assert (again["roster"].report.inserts, again["ledger"].report.deletes) == (0, 0)
    spark.sql(f"DROP TABLE {source}.memberships")
    assert sync_database(source, target, ws, **options)["memberships"].report.reason == "compare_failed"


# Staff and links -------------------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_links_name_only_known_staff(spark, request, folder):
    data = request.getfixturevalue(folder)
    people = {r.person_no for r in roster.roster_sync(spark, data).select("person_no").collect()}
    wanted = {(r.person_no, r.group_code) for r in load(spark, data, "memberships_src").collect()
              if r.person_no in people and r.person_no is not None and r.group_code is not None}
    granted = {(r.person_no, r.group_code): r.granted_at for r in load(spark, data, "memberships_dst").collect()}
    got = [tuple(r) for r in reporting.staff_and_links_sync(spark, data).select(*MEMBERSHIP_KEY, "granted_at").collect()]
    assert sorted(got, key=repr) == sorted(((*key, granted.get(key)) for key in wanted), key=repr)


def test_neither_staff_nor_links_change_if_one_has_moved(spark, sf0001, ws):
    staff, links = (destination(spark, sf0001, name, ws) for name in ("roster_dst", "memberships_dst"))
    sources = load(spark, sf0001, "roster_src"), load(spark, sf0001, "memberships_src")
    plans = reporting.plan_staff_and_links(*sources, staff, links, ws)
    assert all(p.has_changes for p in plans)
    links.publish(links.read().limit(5), links.current())
    assert not publish_plans(plans) and plans[0].report.reason == "apply_failed"
    assert rows(staff.read()) == rows(load(spark, sf0001, "roster_dst")) and links.read().count() == 5
    unknown = sources[1].withColumn("person_no", F.lit(-1).cast("long"))
    plans = reporting.plan_staff_and_links(sources[0], unknown, staff, links, ws)
    assert plans[1].report.as_tuple()[3:] == (0, 0, 5)
    assert reporting.plan_staff_and_links(sources[0], unknown.limit(0), staff, links, ws)[1].report.reason == "empty_source"


# Slices ------------------------------------------------------------------------------

def test_scoped_requests_change_only_their_slice(spark, sf0001, ws):
    reports = {r.request_id: r for r in requests.scoped_request_batch(spark, sf0001).collect()}
    done = 0
    for request in load(spark, sf0001, "scoped_requests").orderBy("request_id").collect():
        target, source = destination(spark, sf0001, request.target_table, ws), load(spark, sf0001, request.source_table)
        before = target.read()
        report = requests.plan_slice(request, source, target, ws).publish().report
        assert tuple(reports[request.request_id])[1:] == (report.rc, report.reason, *report.as_tuple()[3:])
        if not report.ok:
            assert rows(target.read()) == rows(before)
            continue
        done += 1
        outside = ~F.coalesce(F.col(request.scope_column).isin(*request.scope_values), F.lit(False))
        assert rows(target.read().where(outside)) == rows(before.where(outside))
        repeated = requests.plan_slice(request, source, target, ws)
        assert repeated.report.ok and not repeated.has_changes
        if request.id_column:
            ids = [r[0] for r in target.read().select(request.id_column).collect()]
            assert len(ids) == len(set(ids))
    assert done >= 3


# Ids -----------------------------------------------------------------------------------

def test_id_map_equals_comparing_all_pairs(spark):
    pick = random.Random(4)
    contents = {(pick.choice([None, "a", "b"]), pick.choice([None, 1, 2, 3]), pick.choice([None, date(2025, 1, 1)]),
                 pick.choice(["x", "y", None])) for _ in range(60)}
    shuffled = sorted(contents, key=repr)
    pick.shuffle(shuffled)
    deleted = [(i, *c) for i, c in enumerate(shuffled[::2], 1)] + [(900, "far", 99, None, "away")]
    inserted = [(i, *c) for i, c in enumerate(shuffled[1::2], 20)] + [(901, "far", 98, None, "away")]
    schema, names = "id long, a string, b int, c date, d string", ["a", "b", "c", "d"]
    differ = {(o[0], n[0]): [x for x, p, q in zip(names, o[1:], n[1:]) if p != q] for o in deleted for n in inserted}
    ones = {pair: columns[0] for pair, columns in differ.items() if len(columns) == 1}
    expected = []
    for old, *_ in deleted:
        mine = [n for o, n in ones if o == old]
        sure = len(mine) == 1 and sum(n == mine[0] for _, n in ones) == 1
        expected.append((old, len(mine), mine[0] if sure else None, ones[old, mine[0]] if sure else None,
                         old in {i for i, *_ in inserted}))
    got = id_map(spark.createDataFrame(deleted, schema), spark.createDataFrame(inserted, schema), "id", names)
    assert rows(got) == sorted(expected, key=repr) and (900, 1, 901, "b", False) in expected


def test_ledger_id_map_covers_every_deleted_posting(spark, odd):
    report, got = ledger.ledger_sync_report(spark, odd).first(), ledger.ledger_id_map(spark, odd).collect()
    new = [r.new_entry_id for r in got if r.new_entry_id is not None]
    assert len(got) == len({r.old_entry_id for r in got}) == report.deletes and len(new) == len(set(new)) > 100


# Streams -------------------------------------------------------------------------------

def test_arrivals_load_once_in_any_grouping_and_after_a_stop(spark, ws, tmp_path, monkeypatch):
    held = [(7, "a", 1), (3, None, 2), (9, "a", 1)]
    arriving = [("a", 1), ("b", 2), (None, 2), (None, None), ("b", 2), ("c", 3), ("b", None), ("c", 3), ("a", 1)]
    schema, payload = T.StructType.fromDDL("id long, v string, n int"), ["v", "n"]
    landing = tmp_path / "landing"
    target = partitioned_table(ws, "loads", schema, "load_no")
    target.add(spark.createDataFrame(held, schema), 0)
    arrivals = (spark.readStream.schema("v string, n int").option("maxFilesPerTrigger", 1).parquet(str(landing / "*")))

    def run():
        stream_load(arrivals, target, "id", payload, ws, str(tmp_path / "checkpoint"))

    for i in range(0, 6, 3):
        spark.createDataFrame(arriving[i:i + 3], "v string, n int").coalesce(1).write.parquet(str(landing / f"f{i}"))
    add = type(target).add
    with monkeypatch.context() as stopped:  # the run ends after rows were added, before the stream notes it
        stopped.setattr(type(target), "add", lambda *a: add(*a) and 1 / 0)
        with pytest.raises(Exception):
            run()
    run()
    spark.createDataFrame(arriving[6:], "v string, n int").coalesce(1).write.parquet(str(landing / "f6"))
    run()
    run()
    got = [tuple(r) for r in target.read().select("id", "v", "n").collect()]
    new = {r for r in arriving if r not in {h[1:] for h in held}}
    assert {r for r in got if r[0] in (3, 7, 9)} == set(held)
    assert sorted(r[0] for r in got) == [3, 7, 9, *range(10, 10 + len(new))]
    assert sorted((r[1:] for r in got if r[0] > 9), key=repr) == sorted(new, key=repr)
    assert load_arrivals(spark.createDataFrame([], "v string, n int"), target, "id", payload, ws) == 0


def test_ledger_stream_load_adds_what_the_copy_lacks(spark, sf0001):
    old, got = load(spark, sf0001, "ledger_dst"), ledger.ledger_stream_load(spark, sf0001)
    payload = [c for c in old.columns if c not in ("entry_id", "import_batch")]
    new = load(spark, sf0001, "ledger_src").select(*payload).distinct().exceptAll(old.select(*payload).distinct().intersect(
        load(spark, sf0001, "ledger_src").select(*payload)))
    top = old.agg(F.max("entry_id")).first()[0]
    assert rows(got.where(F.col("entry_id") <= top)) == rows(old)
    assert rows(got.where(F.col("entry_id") > top).select(*payload)) == rows(new)
    assert sorted(r[0] for r in got.select("entry_id").collect() if r[0] > top) == list(range(top + 1, top + 1 + new.count()))


# Partitions ------------------------------------------------------------------------------

def test_only_changed_partitions_get_new_files(spark, ws):
    target, part = partitioned_table(ws, "parts", KV, "part", keys=["k"]), part_of(["k"], 8)
    held = spark.range(40).selectExpr("CAST(id AS INT) AS k", "'old' AS v")
    target.replace(held.withColumn("part", part), set(range(8)), target.current())

    def named():
        found = target.read().select("part", F.input_file_name().alias("file")).distinct().collect()
        return {p: {r.file for r in found if r.part == p} for p in {r.part for r in found}}

    files = named()
    source = held.where("k <> 3").unionByName(spark.createDataFrame([(77, "new")], KV))
    plan = plan_keyed(source, target, ["k"], ws, defaults={"part": part})
    stale = plan_keyed(source.limit(3), target, ["k"], ws, defaults={"part": part})
    assert publish_changed_parts(plan).published
    assert rows(target.read().drop("part")) == rows(source)
    touched = {r[0] for r in spark.createDataFrame([(3, ""), (77, "")], KV).select(part).collect()}
    after = named()
    assert {p for p in files if files[p] != after.get(p)} == touched
    assert publish_changed_parts(stale).report.reason == "apply_failed" and target.read().count() == 40


def test_partition_that_loses_all_rows_and_failed_switches(spark, ws, monkeypatch):
    target, part = partitioned_table(ws, "parts", KV, "part", keys=["k"]), part_of(["k"], 4)
    held = spark.range(12).selectExpr("CAST(id AS INT) AS k", "'old' AS v")
    target.replace(held.withColumn("part", part), set(range(4)), target.current())
    alter, calls = type(target)._alter, []

    def failing(self, *args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("the catalog is away")
        alter(self, *args)

    with monkeypatch.context() as broken:
        broken.setattr(type(target), "_alter", failing)
        with pytest.raises(RuntimeError):
            target.replace(held.limit(0).withColumn("part", part), set(range(4)), target.current())
    assert rows(target.read().drop("part")) == rows(held)
    gone = held.withColumn("part", part).where("part = 1").drop("part")
    assert gone.count()
    plan = plan_keyed(held.exceptAll(gone), target, ["k"], ws, defaults={"part": part})
    assert publish_changed_parts(plan).report.deletes == gone.count()
    assert rows(target.read().drop("part")) == rows(held.exceptAll(gone))


def test_roster_parts_without_changes_are_not_written(spark, sf0001):
    parts, report = roster.roster_write_changed_rows(spark, sf0001).collect(), roster.roster_sync_report(spark, sf0001).first()
    assert [sum(r[c] for r in parts) for c in ("inserts", "updates", "deletes")] == [report.inserts, report.updates, report.deletes]
    assert all(r.written == (r.inserts + r.updates + r.deletes > 0) for r in parts) and not all(r.written for r in parts)
