"""Batches that overlap, break off or repeat, and logs that must name every request.

Cluster names, documents and polls are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from libvault.operators import history, restore
from libvault.operators.audit import audit_duplicate_rows, read_audit_log
from libvault.plans.export import export_snapshot
from libvault.plans.restore import install_from_specs, restore_snapshot
from libvault.session import path_exists
from libvault.sources.ingest import read_flat_statuses, read_quarantine, write_flat_statuses
from libvault.sources.manifests import read_manifest_files, read_manifests, write_manifest_files, write_manifests
from libvault.sources.status_docs import flatten_statuses, quarantine_status_docs

DAY = dt.date(2024, 1, 2)
FETCH = "fetch_id bigint, cluster_id string, fetched_at timestamp, payload string"
CLUSTER = "cluster_id string, cluster_name string"


def _at(minute):
    return dt.datetime(2024, 1, 2, 3, minute)


def _doc(*files):
    return json.dumps({"library_statuses": [{"library": {"jar": f}, "status": "INSTALLED"} for f in files]})


def test_odd_list_elements_keep_their_neighbours(spark):
    text = '{"library_statuses": [{"library": {"jar": "a"}, "status": "X"}, 5, "s", null, {"library": {"whl": "b"}}]}'
    rows = flatten_statuses(spark.createDataFrame([(text,)], "payload string")).orderBy("pos").collect()
    assert [(r.pos, r.lib_type, r.lib_value) for r in rows] == [
        (0, "jar", "a"), (1, None, None), (2, None, None), (3, None, None), (4, "whl", "b")]


def test_repeated_keys_are_readable_and_trailing_text_is_not(spark):
    texts = ['{"a": 1, "a": 2}', '{"a": 1} x', '1,"\u241e"]', '"\u241e"', "[1]", "{'a': 1}"]
    docs = spark.createDataFrame([(i, "c", _at(0), t) for i, t in enumerate(texts)], FETCH)
    got = {r.fetch_id: r.reason for r in quarantine_status_docs(docs).collect()}
    assert got == {1: "invalid_json", 2: "invalid_json", 3: "not_object", 4: "not_object", 5: "invalid_json"}


def test_later_batches_of_a_day_keep_the_earlier_ones(spark, scratch):
    def ingest(*rows):
        write_flat_statuses(spark.createDataFrame(list(rows), FETCH), f"{scratch}/flat", f"{scratch}/bad")
        return (sorted((r.fetch_id, r.lib_value) for r in read_flat_statuses(spark, f"{scratch}/flat").collect()),
                [r.fetch_id for r in read_quarantine(spark, f"{scratch}/bad").collect()])
    assert ingest((1, "c", _at(1), _doc("a", "b")), (2, "c", _at(2), "{")) == ([(1, "a"), (1, "b")], [2])
    assert ingest((3, "d", _at(3), _doc("x"))) == ([(1, "a"), (1, "b"), (3, "x")], [2])
    assert ingest((2, "c", _at(2), _doc("y"))) == ([(1, "a"), (1, "b"), (2, "y"), (3, "x")], [])
    assert ingest((1, "c", _at(1), _doc())) == ([(2, "y"), (3, "x")], [])


def test_history_is_finished_after_a_run_that_only_logged_its_fetches(spark, scratch):
    docs = spark.createDataFrame([(i, "c", _at(i), _doc("a")) for i in range(3)], FETCH)
    log, table = f"{scratch}/log", f"{scratch}/history"
    history.merge_presence_history(spark, docs.filter("fetch_id = 0"), log, table)
    (docs.filter("fetch_id > 0").withColumn("bucket", history._bucket(F.col("cluster_id"), 64))
     .write.mode("append").partitionBy("bucket").parquet(log))
    rows = history.merge_presence_history(spark, docs, log, table).collect()
    assert [r.n_fetches for r in rows] == [3]


def test_clusters_of_one_folder_share_one_manifest(spark, scratch):
    docs = spark.createDataFrame([("c1", "a b", _doc("x"), DAY, "a_b"), ("c2", "a_b", _doc("y"), DAY, "a_b"),
                                  ("c3", "..", _doc("z"), DAY, "..")],
                                 CLUSTER + ", payload string, snapshot_date date, cluster_dir string")
    write_manifests(docs, f"{scratch}/table")
    assert sorted(r.cluster_id for r in read_manifests(spark, f"{scratch}/table").collect()) == ["c2", "c3"]
    written = {r.cluster_dir: r.written for r in write_manifest_files(docs, f"{scratch}/root/libs").collect()}
    assert written == {"a_b": True, "..": False} and not path_exists(spark, f"{scratch}/root/2024-01-02")
    assert read_manifest_files(spark, f"{scratch}/root/libs").count() == 1


def test_an_export_can_be_restored(spark, scratch):
    clusters = spark.createDataFrame([("c1", "Team A"), ("c2", "other")], CLUSTER)
    docs = spark.createDataFrame([(1, "c1", _at(1), _doc("dbfs:/l/a.jar", "file:/b.jar"))], FETCH)
    storage = spark.createDataFrame([("dbfs:/l/a.jar",)], "uri string")
    copies = export_snapshot(clusters, docs, storage, run_date="2024-01-02", work=scratch,
                             names=["Team A", "Team A"], export_log=f"{scratch}/log").collect()
    assert [r.outcome for r in copies] == ["copied"]
    requests = spark.createDataFrame([(7, "Team A", "other", "2024-01-02")], "request_id bigint, "
                                     "source_cluster string, target_cluster string, import_date string")
    got = restore.build_restore_requests(requests, read_manifests(spark, f"{scratch}/manifests"), clusters).collect()
    assert [r.status for r in got] == ["ok"]
    assert json.loads(got[0].libraries_json) == [{"jar": copies[0].dst}, {"jar": "file:/b.jar"}]


def test_every_request_is_logged_and_completes_once(spark, scratch):
    clusters = spark.createDataFrame([("c1", "A"), ("c2", "B")], CLUSTER)
    manifests = spark.createDataFrame([("A", DAY, "m1", _doc("dbfs:/l/a.jar"))],
                                      "cluster_dir string, snapshot_date date, manifest_path string, payload string")
    requests = spark.createDataFrame([(1, "A", "B", "2024-01-02"), (2, "A", "B", "no date")], "request_id bigint, "
                                     "source_cluster string, target_cluster string, import_date string")
    polls = spark.createDataFrame(
        [(999, 1, "c2", _at(1), _at(1), ["PENDING"]), (1000, 1, "c2", _at(1), _at(1), ["INSTALLED"]),
         (1001, 1, "c2", _at(1), _at(1), ["INSTALLED"])],
        "poll_id bigint, rollout_id bigint, cluster_id string, poll_ts timestamp, received_at timestamp, "
        "statuses array<string>")
    counts = spark.createDataFrame([(1, "c2", 1)], "rollout_id bigint, cluster_id string, baseline bigint")
    restore_snapshot(requests, manifests, clusters, polls=polls, baselines=counts, import_log=f"{scratch}/log")
    lines = [r.message for r in read_audit_log(spark, f"{scratch}/log", "import").orderBy("record_timestamp").collect()]
    assert lines.count("INSTALLATION STARTED") == 2 and lines.count("COMPLETED") == 1
    assert lines[2:7] == ["0/1 have installed", "0/1 have failed", "1/1 have installed", "0/1 have failed", "COMPLETED"]
    specs = spark.createDataFrame([(5, 0, "B", "jar", "dbfs:/x.jar")], "request_id bigint, pos int, "
                                  "target_cluster string, raw_key string, raw_value string")
    install_from_specs(specs, clusters, import_log=f"{scratch}/manual")
    assert [r.target_cluster for r in read_audit_log(spark, f"{scratch}/manual", "import").collect()] == ["B"]


def test_rows_with_swapped_nulls_are_not_identical(spark):
    columns = ("unique_identifier string, record_timestamp timestamp, source_cluster string, target_cluster string, "
               "{} date, path string, type string, message string, load_id timestamp, action string")
    rows = [("u", _at(1), "A", None, DAY, None, None, "m", _at(1), "EXPORT"),
            ("u", _at(1), None, "A", DAY, None, None, "m", _at(1), "EXPORT")]
    out = audit_duplicate_rows(spark.createDataFrame(rows, columns.format("export_date")),
                               spark.createDataFrame([], columns.format("import_date"))).collect()
    assert [(r.n_copies, r.identical) for r in out] == [(2, False)]
