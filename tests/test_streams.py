"""Streams equal the batch answer, also after a restart and with input split in any order."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from libvault.operators import progress
from libvault.sources.status_docs import current_entries
from libvault.sources.tables import SCHEMAS, read_table, stream_parquet
from libvault.streaming.inventory import run_inventory_stream
from libvault.streaming.progress import run_alert_stream, run_minute_stream, run_progress_stream
from tests.compare import canon
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect())


def _chunks(table, order, parts, reverse=False):
    """``table`` cut into ``parts`` pieces along ``order`` (reversed on request)."""
    df = table.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    chunks = [df.filter(F.col("_part") == i + 1).drop("_part") for i in range(parts)]
    return chunks[::-1] if reverse else chunks


def _publish(chunk, folder):
    """Append one piece to the streamed folder as a new file."""
    chunk.coalesce(1).write.mode("append").parquet(f"{folder}/in")


def test_progress_streams_equal_batch_after_restart(spark, scratch):
    polls = read_table(spark, data_dir("sf0.001"), "install_polls")
    baselines = read_table(spark, data_dir("sf0.001"), "poll_baselines")
    staged = _chunks(polls, ["received_at", "poll_id"], 3, reverse=True)
    work = f"{scratch}/work"
    _publish(staged[0], scratch)

    def stream():
        return stream_parquet(spark, f"{scratch}/in", SCHEMAS["install_polls"], 1)

    run_progress_stream(spark, stream(), baselines, f"{work}/p")
    run_alert_stream(spark, stream(), f"{work}/a")
    _publish(staged[1], scratch)
    _publish(staged[2], scratch)
    got_p = run_progress_stream(spark, stream(), baselines, f"{work}/p")
    got_a = run_alert_stream(spark, stream(), f"{work}/a")
    got_m = run_minute_stream(spark, stream(), f"{work}/m")
    want_p = progress.install_completion(polls, baselines)
    want_a = progress.rollout_alerts(polls)
    want_m = progress.progress_per_minute(polls)
    assert _rows(got_p, want_p.columns) == _rows(want_p, want_p.columns)
    assert _rows(got_a, want_a.columns) == _rows(want_a, want_a.columns)
    assert _rows(got_m, want_m.columns) == _rows(want_m, want_m.columns)

    # A restart with nothing new changes nothing, and no alert was written twice.
    again = run_alert_stream(spark, stream(), f"{work}/a")
    assert _rows(again, want_a.columns) == _rows(want_a, want_a.columns)
    versions = spark.read.parquet(f"{work}/a/out")
    cols = ["rollout", "cluster_id", "first_failed_ts", "failed"]
    assert versions.count() == versions.select(*cols).distinct().count()


def test_poll_streams_follow_polls_that_move_without_python_per_key(spark, scratch):
    """Made-up polls: copies received earlier arrive later, and name another rollout and minute."""
    import datetime as dt

    def at(minute):
        return dt.datetime(2024, 1, 1, 12, minute)

    baselines = spark.createDataFrame([], SCHEMAS["poll_baselines"])
    runs = {"p": lambda polls, work: run_progress_stream(spark, polls, baselines, work),
            "a": lambda polls, work: run_alert_stream(spark, polls, work),
            "m": lambda polls, work: run_minute_stream(spark, polls, work)}
    batches = [[(1, 7, "c", at(1), at(9), ["FAILED"]), (2, 7, "c", at(2), at(9), ["INSTALLED", "x"])],
               [(1, 8, "d", at(3), at(8), ["FAILED", "PENDING"])],
               [(1, 7, "c", at(1), at(7), ["FAILED"]), (3, 9, "e", at(1), at(1), None)]]
    seen = []
    for batch in batches:
        seen += batch
        _publish(spark.createDataFrame(batch, SCHEMAS["install_polls"]), scratch)
        polls = spark.createDataFrame(seen, SCHEMAS["install_polls"])
        wanted = {"p": progress.install_completion(polls, baselines), "a": progress.rollout_alerts(polls),
                  "m": progress.progress_per_minute(polls)}
        for name, run in runs.items():
            got = run(stream_parquet(spark, f"{scratch}/in", SCHEMAS["install_polls"]), f"{scratch}/{name}")
            assert _rows(got, wanted[name].columns) == _rows(wanted[name], wanted[name].columns)
    for name in runs:
        steps = spark.read.format("state-metadata").load(f"{scratch}/{name}/checkpoint").select("operatorName").distinct()
        assert [r[0] for r in steps.collect()] == ["stateStoreSave"]


def test_inventory_stream_keeps_newest_fetch(spark, scratch):
    docs = read_table(spark, data_dir("sf0.001"), "library_status_docs")
    for chunk in _chunks(docs, ["ingested_at", "fetch_id"], 3, reverse=True):
        _publish(chunk, scratch)
        got = run_inventory_stream(
            spark, stream_parquet(spark, f"{scratch}/in", SCHEMAS["library_status_docs"], 1),
            f"{scratch}/out", f"{scratch}/checkpoint")
    want = current_entries(docs).select(
        "cluster_id", "fetch_id", "fetched_at", "pos", "lib_type", "lib_value",
        F.lower("status").alias("status_norm"))
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_presence_history_merge_handles_late_fetches(spark, scratch):
    from libvault.operators.history import library_presence_history, merge_presence_history
    docs = read_table(spark, data_dir("sf0.001"), "library_status_docs")
    late, early = _chunks(docs, ["fetched_at", "fetch_id"], 2, reverse=True)
    cols = ["cluster_id", "lib_type", "lib_value", "valid_from", "valid_to", "n_fetches"]
    merge_presence_history(spark, late, f"{scratch}/log", f"{scratch}/history", buckets=8)
    merged = merge_presence_history(spark, early, f"{scratch}/log", f"{scratch}/history", buckets=8)
    want = _rows(library_presence_history(docs), cols)
    assert _rows(merged, cols) == want
    again = merge_presence_history(spark, docs, f"{scratch}/log", f"{scratch}/history", buckets=8)
    assert _rows(again, cols) == want


def test_backup_history_is_the_same_in_any_order_and_after_restarts(spark, scratch):
    from libvault.functions.docs import is_valid_json
    from libvault.sources.manifests import read_manifest_files
    from libvault.streaming.backup import read_copy_plan, run_backup_stream
    docs = read_table(spark, data_dir("sf0.001"), "library_status_docs")
    _publish(docs, f"{scratch}/once")

    def run(name):
        stream = stream_parquet(spark, f"{scratch}/{name}/in", SCHEMAS["library_status_docs"], 1)
        rows = run_backup_stream(spark, stream, f"{scratch}/{name}/work")
        return (_rows(rows, rows.columns),
                _rows(plan := read_copy_plan(spark, f"{scratch}/{name}/work"), plan.columns))

    want = run("once")
    for chunk in _chunks(docs, ["fetched_at", "fetch_id"], 3, reverse=True):
        _publish(chunk, f"{scratch}/late")
        got = run("late")
    assert got == want == run("late")
    assert sum(r[5] for r in want[0]) == len(want[1]) > 0

    by_fetch = {r.fetch_id: r.payload for r in docs.collect()}
    saved = {(r.cluster_dir, canon(r.snapshot_date)): r.payload
             for r in read_manifest_files(spark, f"{scratch}/late/work/manifests").collect()}
    assert saved == {(r[0], r[1]): by_fetch[r[2]] for r in want[0]}
    bad = spark.read.parquet(f"{scratch}/late/work/quarantine")
    assert bad.count() == docs.filter(~is_valid_json(F.col("payload"))).count() > 0


def test_late_response_changes_its_day_and_what_later_days_need(spark, scratch):
    import datetime as dt
    import json

    from libvault.streaming.backup import read_copy_plan, run_backup_stream

    def publish(fetch, day, hour, *files):
        at = dt.datetime(2024, 1, day, hour)
        text = json.dumps({"library_statuses": [{"library": {"jar": f"dbfs:/{f}"}} for f in files]})
        _publish(spark.createDataFrame([(fetch, "c", at, at, text)], SCHEMAS["library_status_docs"]), scratch)
        stream = stream_parquet(spark, f"{scratch}/in", SCHEMAS["library_status_docs"])
        rows = {r.snapshot_date.day: (r.fetch_id, r.n_files, r.n_new_files)
                for r in run_backup_stream(spark, stream, f"{scratch}/work").collect()}
        return rows, sorted((r.snapshot_date.day, r.src[6:]) for r in read_copy_plan(spark, f"{scratch}/work").collect())

    publish(1, 2, 12, "a", "b")
    assert publish(2, 3, 12, "b", "c") == ({2: (1, 2, 2), 3: (2, 2, 1)}, [(2, "a"), (2, "b"), (3, "c")])
    assert publish(3, 2, 13, "c") == ({2: (3, 1, 1), 3: (2, 2, 1)}, [(2, "c"), (3, "b")])
    assert publish(4, 2, 11, "x") == ({2: (3, 1, 1), 3: (2, 2, 1)}, [(2, "c"), (3, "b")])
    assert publish(5, 1, 1, "b") == ({1: (5, 1, 1), 2: (3, 1, 1), 3: (2, 2, 0)}, [(1, "b"), (2, "c")])
