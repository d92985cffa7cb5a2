"""Snapshot replay, in batch and as a stream: strict order, guarded steps, exact restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablesync import Workspace
from tablesync.jobs.snapshots import DESTINATION_SCHEMA, MAX_DELETE_SHARE, replay_target
from tablesync.jobs.tables import SCHEMAS, SNAPSHOT_COLUMNS, SNAPSHOT_KEY, load, new_table
from tablesync.plans.replay import replay_snapshots
from tablesync.streaming.replay import stream_replay, stream_step_reports


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def full_replay(spark, snapshots, root):
    ws = Workspace(spark, root)
    target = replay_target(spark, ws)
    reports = replay_snapshots(snapshots, "snap_no", SNAPSHOT_KEY, SNAPSHOT_COLUMNS, target, ws,
                               max_delete_share=MAX_DELETE_SHARE)
    return target, reports


def test_guard_refuses_a_step_that_deletes_too_much(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path / "ws"))
    schema = SCHEMAS["roster_snapshots"]
    ts = [F.to_timestamp(F.lit(f"2025-0{i}-01")) for i in (3, 6, 9)]
    base = spark.range(10).select(F.col("id").alias("person_no"))

    def snap(n, people):
        return (base.where(F.col("person_no") < people)
                .select(F.lit(n).cast("int").alias("snap_no"), ts[n - 1].alias("snap_ts"), "person_no",
                        F.lit("ORG-A").alias("org_code"), F.lit("F").alias("first_name"),
                        F.lit("L").alias("last_name"), F.lit("D").alias("department"),
                        F.lit(None).cast("string").alias("job_title"),
                        F.lit(None).cast("decimal(12,2)").alias("salary"),
                        F.lit(None).cast("timestamp").alias("updated_at")))

    snaps = snap(1, 10).unionByName(snap(2, 5)).unionByName(snap(3, 9)).select(*schema.names)
    target = new_table(Workspace(spark, str(tmp_path)), "t", DESTINATION_SCHEMA)
    reports = replay_snapshots(snaps, "snap_no", SNAPSHOT_KEY, SNAPSHOT_COLUMNS, target, ws, max_delete_share=0.2)
    assert [(r.step, r.rc, r.inserts, r.deletes, r.rows_after) for r in reports] == [
        (1, 0, 10, 0, 10), (2, -2, 0, 0, 10), (3, 0, 0, 1, 9)]


def test_restart_resumes_after_last_published_step(spark, sf0001, tmp_path):
    snapshots = load(spark, sf0001, "roster_snapshots")
    expected_target, expected = full_replay(spark, snapshots, str(tmp_path / "fresh"))
    # Stop after two snapshots, then run the whole series again on the same destination.
    ws = Workspace(spark, str(tmp_path / "resumed"))
    target = replay_target(spark, ws)
    replay_snapshots(snapshots.where(F.col("snap_no") <= 2), "snap_no", SNAPSHOT_KEY, SNAPSHOT_COLUMNS, target, ws,
                     max_delete_share=MAX_DELETE_SHARE)
    published = len(target.notes())
    resumed = replay_snapshots(snapshots, "snap_no", SNAPSHOT_KEY, SNAPSHOT_COLUMNS, target, ws,
                               max_delete_share=MAX_DELETE_SHARE)
    assert [r.as_tuple() for r in resumed] == [r.as_tuple() for r in expected]
    assert len(target.notes()) == len(expected_target.notes()) >= published
    assert rows(target.read()) == rows(expected_target.read())


def test_stream_applies_each_arriving_snapshot_once(spark, sf0001, tmp_path):
    snapshots = load(spark, sf0001, "roster_snapshots")
    expected_target, expected = full_replay(spark, snapshots, str(tmp_path / "batch"))
    landing = tmp_path / "landing"
    ws = Workspace(spark, str(tmp_path / "stream"))
    target = replay_target(spark, ws)
    checkpoint = str(tmp_path / "stream" / "checkpoint")
    schema = SCHEMAS["roster_snapshots"]
    steps = [r[0] for r in snapshots.select("snap_no").distinct().orderBy("snap_no").collect()]

    def land(n):
        snapshots.where(F.col("snap_no") == n).coalesce(1).write.parquet(str(landing / f"snap-{n:03d}"))

    land(steps[0])
    land(steps[1])
    stream_replay(spark, str(landing / "*"), schema, "snap_no", SNAPSHOT_KEY, SNAPSHOT_COLUMNS, target, ws,
                  checkpoint, max_delete_share=MAX_DELETE_SHARE)
    # A restart picks up the remaining arrivals; a snapshot delivered again is not applied twice.
    for n in steps[2:]:
        land(n)
    snapshots.where(F.col("snap_no") == steps[0]).coalesce(1).write.parquet(str(landing / "again"))
    stream_replay(spark, str(landing / "*"), schema, "snap_no", SNAPSHOT_KEY, SNAPSHOT_COLUMNS, target, ws,
                  checkpoint, max_delete_share=MAX_DELETE_SHARE)
    assert rows(target.read()) == rows(expected_target.read())
    got = sorted(tuple(r) for r in stream_step_reports(spark, ws).collect())
    assert got == sorted(r.as_tuple() for r in expected)


def test_snapshot_landing_in_parts_is_applied_once_and_whole(spark, sf0001, tmp_path, monkeypatch):
    snapshots = load(spark, sf0001, "roster_snapshots")
    expected_target, expected = full_replay(spark, snapshots, str(tmp_path / "batch"))
    landing, ws = tmp_path / "landing", Workspace(spark, str(tmp_path / "stream"))
    target = replay_target(spark, ws)
    late = (F.col("snap_no") == 2) & (F.col("person_no") % 2 == 0)

    def run(**options):
        return stream_replay(spark, str(landing / "*"), SCHEMAS["roster_snapshots"], "snap_no", SNAPSHOT_KEY,
                             SNAPSHOT_COLUMNS, target, ws, str(tmp_path / "checkpoint"),
                             max_delete_share=MAX_DELETE_SHARE, **options)

    # The first file holds all of snapshot 1 and half of snapshot 2. The run stops before it can report.
    snapshots.where("snap_no <= 2").where(~F.coalesce(late, F.lit(False))).coalesce(1).write.parquet(str(landing / "one"))
    with monkeypatch.context() as broken:
        broken.setattr("tablesync.plans.replay.step_reports_df", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(complete=[1])
    assert [r.step for r in run(complete=[1])] == [1]
    snapshots.where(late | (F.col("snap_no") > 2)).coalesce(1).write.parquet(str(landing / "two"))
    run()
    assert rows(target.read()) == rows(expected_target.read())
    assert rows(stream_step_reports(spark, ws)) == sorted(r.as_tuple() for r in expected)


def brute_force_replay(rows, share=0.2):
    """The replay in plain Python over collected snapshot rows (small test tables only)."""
    key_cols, value_cols = SNAPSHOT_KEY, SNAPSHOT_COLUMNS
    steps = sorted({r["snap_no"] for r in rows if r["snap_no"] is not None})
    times = {r["snap_no"]: r["snap_ts"] for r in rows}
    dest, reports, log, versions, open_version = {}, [], [], [], {}
    for n in steps:
        snap = [r for r in rows if r["snap_no"] == n]
        seen = {}
        for r in snap:
            seen.setdefault(tuple(r[c] for c in key_cols), set()).add(tuple(r[c] for c in value_cols))
        good = {k: next(iter(v)) for k, v in seen.items() if None not in k and len(v) == 1}
        inserts = {k for k in good if k not in dest}
        updates = {k for k in good if k in dest and dest[k] != good[k]}
        deletes = {k for k in dest if k not in seen}
        if len(deletes) > share * len(dest):
            reports.append((n, -2, "too_many_deletes", 0, 0, 0, len(dest)))
            continue
        for k in deletes:
            del dest[k]
            log.append((n, "delete", *k, *([None] * len(value_cols))))
            versions[open_version.pop(k)][-1] = times[n]
        for k in inserts | updates:
            dest[k] = good[k]
            log.append((n, "insert" if k in inserts else "update", *k, *good[k]))
            if k in open_version:
                versions[open_version[k]][-1] = times[n]
            open_version[k] = len(versions)
            versions.append([*k, *good[k], times[n], None])
        reports.append((n, 0, "ok", len(inserts), len(updates), len(deletes), len(dest)))
    final = sorted(((*k, *v) for k, v in dest.items()), key=repr)
    return reports, final, sorted(log, key=repr), sorted((tuple(v) for v in versions), key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_replay_matches_brute_force(spark, request, folder):
    from tablesync.jobs import snapshots as jobs

    data = request.getfixturevalue(folder)
    rows = [r.asDict() for r in load(spark, data, "roster_snapshots").collect()]
    reports, final, log, versions = brute_force_replay(rows)
    assert sorted(tuple(r) for r in jobs.snapshot_series_sync(spark, data).collect()) == reports
    assert rows_of(jobs.snapshot_series_final(spark, data)) == final
    assert sorted((tuple(r) for r in jobs.snapshot_change_log(spark, data).collect()), key=repr) == log
    assert sorted((tuple(r) for r in jobs.snapshot_validity_history(spark, data).collect()), key=repr) == versions


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stopped_and_resumed_replay_matches_brute_force(spark, request, folder):
    from tablesync.jobs import snapshots as jobs

    data = request.getfixturevalue(folder)
    rows = [r.asDict() for r in load(spark, data, "roster_snapshots").collect()]
    reports, _, _, _ = brute_force_replay(rows)
    got = jobs.snapshot_replay_restart(spark, data).collect()
    first = sorted(tuple(r)[1:-1] for r in got if r.run == 1)
    second = sorted(tuple(r)[1:-1] for r in got if r.run == 2)
    assert second == reports
    stop = reports[(len(reports) + 1) // 2 - 1][0]
    assert first == [r for r in reports if r[0] <= stop]
    published = {r[0] for r in reports if r[0] <= stop and r[1] == 0 and sum(r[3:6]) > 0}
    assert {r.snap_no for r in got if r.run == 2 and r.from_history} == published
