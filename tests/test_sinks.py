"""Writers checked by reading back: manifests, audit logs and file copies.

File names, contents and cluster names are made up for the tests.
"""

import datetime as dt
import hashlib
import json
import os

from pyspark.sql import functions as F

from libvault.operators import audit
from libvault.sources.artifacts import copy_artifacts, copy_one
from libvault.sources.manifests import manifest_rows, read_manifests, write_manifests
from libvault.sources.tables import read_table
from tests.conftest import data_dir

DOC_SCHEMA = "cluster_id string, cluster_name string, payload string, snapshot_date date, cluster_dir string"


def _doc(n):
    return json.dumps({"cluster_id": "c", "library_statuses": [{"library": {"jar": f"dbfs:/l/{i}.jar"},
                                                               "status": "INSTALLED"} for i in range(n)]})


def test_manifests_same_day_rerun_replaces_only_its_folder(spark, scratch):
    day = dt.date(2024, 1, 2)
    first = spark.createDataFrame([("c1", "007", _doc(2), day, "007"), ("c2", "b x", _doc(1), day, "b_x"),
                                   ("c3", "empty", _doc(0), day, "empty")], DOC_SCHEMA)
    write_manifests(first, scratch)
    write_manifests(spark.createDataFrame([("c1", "007", _doc(3), day, "007")], DOC_SCHEMA), scratch)
    back = {(r.cluster_dir, r.snapshot_date): r for r in manifest_rows(read_manifests(spark, scratch)).collect()}
    assert set(back) == {("007", day), ("b_x", day)}
    assert back[("007", day)].n_libraries == 3 and back[("007", day)].cluster_name == "007"
    assert back[("b_x", day)].n_libraries == 1


def test_manifests_are_written_by_tasks_under_any_folder_name(spark, scratch):
    day = dt.date(2024, 1, 2)
    names = ["a:b", "x=y%", "[q]", "it's", "é ü", "a/b", "..", "t\tb", "^?*", " sp ", "{n}", "back\\slash", 'q"h#', "007"]
    docs = spark.createDataFrame([(str(i), n, _doc(1), day, n) for i, n in enumerate(names)], DOC_SCHEMA)
    write_manifests(docs, f"{scratch}/new")
    docs.write.partitionBy("snapshot_date", "cluster_dir").json(f"{scratch}/begun")
    write_manifests(docs, f"{scratch}/begun")
    for table in ("new", "begun"):
        back = read_manifests(spark, f"{scratch}/{table}").collect()
        assert sorted((r.cluster_name, r.cluster_dir) for r in back) == sorted((n, n) for n in names)
    folders = [sorted(os.listdir(f"{scratch}/{t}/snapshot_date=2024-01-02")) for t in ("new", "begun")]
    assert folders[0] == folders[1]
    assert {n for _, _, files in os.walk(f"{scratch}/new") for n in files} == {"manifest.json"}


def test_write_read_manifests_round_trip(spark, scratch):
    manifests = read_table(spark, data_dir("sf0.001"), "backup_manifests")
    write_manifests(manifests, scratch)
    write_manifests(manifests, scratch)
    back = manifest_rows(read_manifests(spark, scratch))
    assert back.count() == back.select("cluster_dir", "snapshot_date").distinct().count()
    joined = back.join(manifests.select("cluster_dir", "snapshot_date", "payload"),
                       ["cluster_dir", "snapshot_date"])
    assert joined.filter(F.col("payload") != F.col("payload_json")).count() == 0


def test_audit_log_append_twice_and_separate_tables(spark, scratch):
    rows = read_table(spark, data_dir("sf0.001"), "export_audit")
    imports = read_table(spark, data_dir("sf0.001"), "import_audit")
    audit.append_audit_log(rows, f"{scratch}/export", "export")
    audit.append_audit_log(rows, f"{scratch}/export", "export")
    audit.append_audit_log(imports, f"{scratch}/import", "import")
    back = audit.read_audit_log(spark, f"{scratch}/export", "export")
    assert back.count() == 2 * rows.count()
    assert back.columns == [f.name for f in audit.EXPORT_LOG_SCHEMA.fields]
    assert back.exceptAll(rows.unionAll(rows)).count() == 0
    assert "import_date" in audit.read_audit_log(spark, f"{scratch}/import", "import").columns


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_a_file_for_many_backups_is_stored_once(spark, scratch):
    uri_map = {"dbfs:/": f"{scratch}/"}
    _write(f"{scratch}/l/a.jar", b"alpha" * 1000)
    days = [f"dbfs:/backup/T/2024-01-0{d}/a.jar" for d in range(1, 6)] + ["dbfs:/backup/../a.jar"]
    plan = spark.createDataFrame([(d, 0, "dbfs:/l/a.jar", d) for d in days],
                                 "manifest_path string, pos int, src string, dst string")
    for attempt in range(2):
        out = {r.dst: r for r in copy_artifacts(plan, uri_map, f"{scratch}/outcomes").collect()}
        assert len(out) == len(days) and out[days[-1]].outcome == "failed"
        assert all((out[d].outcome, out[d].bytes) == ("copied", 5000) for d in days[:-1])
        paths = [scratch + d[len("dbfs:"):] for d in days[:-1]]
        assert all(open(p, "rb").read() == b"alpha" * 1000 for p in paths)
        assert len({os.stat(p).st_ino for p in paths}) == 1
        assert os.stat(paths[0]).st_ino != os.stat(f"{scratch}/l/a.jar").st_ino
        assert all(os.listdir(os.path.dirname(p)) == ["a.jar"] for p in paths)


def test_linking_again_leaves_no_temporary_file(scratch):
    uri_map = {"dbfs:/": f"{scratch}/"}
    _write(f"{scratch}/a.jar", b"alpha")
    assert copy_one("dbfs:/a.jar", "dbfs:/b/1.jar", uri_map)[0] == "copied"
    for attempt in range(2):
        assert copy_one("dbfs:/a.jar", "dbfs:/b/2.jar", uri_map, "dbfs:/b/1.jar") == ("copied", 5, None)
    assert sorted(os.listdir(f"{scratch}/b")) == ["1.jar", "2.jar"]


def test_copy_artifacts_outcomes_and_bytes(spark, scratch):
    src_root = f"{scratch}/src"
    dst_root = f"{scratch}/dst"
    files = {"dbfs:/l/a.jar": b"alpha" * 1000, "dbfs:/l/empty.jar": b"",
             "dbfs:/l/my lib.jar": b"spaced", "dbfs:/l/_hidden.jar": b"underscore",
             "dbfs:/m/a.jar": b"second a"}
    for uri, data in files.items():
        _write(src_root + uri[len("dbfs:"):], data)
    plan = spark.createDataFrame(
        [("m1", 0, "dbfs:/l/a.jar", "dbfs:/backup/T/2024-01-02/a.jar"),
         ("m1", 1, "dbfs:/l/empty.jar", "dbfs:/backup/T/2024-01-02/empty.jar"),
         ("m1", 2, "dbfs:/l/my lib.jar", "dbfs:/backup/T/2024-01-02/my lib.jar"),
         ("m1", 3, "dbfs:/l/_hidden.jar", "dbfs:/backup/T/2024-01-02/_hidden.jar"),
         ("m1", 4, "dbfs:/l/missing.jar", "dbfs:/backup/T/2024-01-02/missing.jar"),
         ("m1", 5, "dbfs:/m/a.jar", "dbfs:/backup/T/2024-01-02/a.jar"),
         ("m1", 6, "s3://nowhere/x.jar", "dbfs:/backup/T/2024-01-02/x.jar")],
        "manifest_path string, pos int, src string, dst string")
    uri_map = {"dbfs:/backup/": dst_root + "/", "dbfs:/": src_root + "/"}
    for attempt in range(2):
        out = {r.pos: r for r in copy_artifacts(plan, uri_map, f"{scratch}/outcomes{attempt}").collect()}
        assert out[0].outcome == "shadowed" and out[0].bytes is None
        assert out[5].outcome == "copied" and out[5].bytes == len(b"second a")
        assert out[1].outcome == "copied" and out[1].bytes == 0
        assert out[2].outcome == "copied" and out[3].outcome == "copied"
        assert out[4].outcome == "failed" and out[4].error
        assert out[6].outcome == "failed" and out[6].error
        for pos, src in [(5, "/m/a.jar"), (1, "/l/empty.jar"), (2, "/l/my lib.jar"), (3, "/l/_hidden.jar")]:
            dst = dst_root + out[pos].dst[len("dbfs:/backup"):]
            with open(dst, "rb") as f, open(src_root + src, "rb") as g:
                assert hashlib.sha256(f.read()).digest() == hashlib.sha256(g.read()).digest()
    leftovers = [n for _, _, names in os.walk(dst_root) for n in names if n.endswith(".tmp")]
    assert leftovers == []


def test_manifest_file_layout_round_trip(spark, scratch):
    from libvault.sources.manifests import read_manifest_files, write_manifest_files
    day = dt.date(2024, 1, 2)
    docs = spark.createDataFrame([("c1", "Team A", _doc(2), day, "Team_A"),
                                  ("c2", "007", _doc(1), day, "007"),
                                  ("c3", "none", _doc(0), day, "none")], DOC_SCHEMA)
    root = f"{scratch}/libs"
    written = write_manifest_files(docs, root).collect()
    assert sorted(r.path for r in written if r.written) == [f"{root}/007/2024-01-02/007.json",
                                                            f"{root}/Team_A/2024-01-02/Team_A.json"]
    again = write_manifest_files(docs.filter(F.col("cluster_id") == "c2"), root).collect()
    assert all(r.written for r in again)
    back = {r.cluster_dir: r for r in read_manifest_files(spark, root).collect()}
    assert set(back) == {"Team_A", "007"} and back["007"].snapshot_date == day
    assert json.loads(back["Team_A"].payload) == json.loads(_doc(2))


def test_ingest_rerun_replaces_instead_of_duplicating(spark, scratch):
    from libvault.sources.ingest import read_flat_statuses, write_flat_statuses
    docs = read_table(spark, data_dir("sf0.001"), "library_status_docs")
    write_flat_statuses(docs, f"{scratch}/flat", f"{scratch}/bad")
    once = read_flat_statuses(spark, f"{scratch}/flat").count()
    write_flat_statuses(docs, f"{scratch}/flat", f"{scratch}/bad")
    assert read_flat_statuses(spark, f"{scratch}/flat").count() == once > 0
    bad = spark.read.parquet(f"{scratch}/bad")
    assert bad.count() == bad.select("fetch_id").distinct().count()


def test_export_rerun_replaces_only_rerun_clusters(spark, scratch):
    from libvault.plans.export import export_snapshot
    d = data_dir("sf0.001")
    clusters = read_table(spark, d, "compute_clusters")
    docs = read_table(spark, d, "library_status_docs")
    storage = read_table(spark, d, "storage_objects")
    export_snapshot(clusters, docs, storage, work=scratch)
    first = sorted((r.cluster_dir, r.payload) for r in read_manifests(spark, f"{scratch}/manifests").collect())
    assert len({f for f, _ in first}) == len(first)
    name = sorted(r.cluster_name for r in clusters.collect()
                  if r.cluster_name.replace(" ", "_") in dict(first))[0]
    rows = export_snapshot(clusters, docs, storage, work=scratch, names=[name]).collect()
    assert {r.cluster_name for r in rows} <= {name}
    second = sorted((r.cluster_dir, r.payload) for r in read_manifests(spark, f"{scratch}/manifests").collect())
    assert second == first
