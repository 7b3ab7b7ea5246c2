"""Manifests saved as one file per folder and date come back by their exact names."""

import datetime as dt
import os

from pyspark.sql import functions as F

from libvault.sources.exact_files import open_folder, read_files
from libvault.sources.manifests import manifest_file_layout, read_manifest_files, write_manifest_files

MANIFEST = ("manifest_path string, cluster_dir string, snapshot_date date, cluster_id string, "
            "cluster_name string, payload string, written_at timestamp")
NAMES = ["_a", ".b", "007", "50%", "a:b", " lead", "é ß", "CASE", "case", "x.json", "2024-01-02"]
DAY = dt.date(2024, 1, 2)


def _row(folder, text='{"library_statuses": [{"library": {"jar": "é"}}]}', hour=0, name="m"):
    return name, folder, DAY, "c", folder, text, dt.datetime(2024, 1, 2, hour)


def _times(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, files in os.walk(open_folder(root)[1]) for f in files}


def test_names_come_back_exactly_and_saving_again_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([_row(n) for n in NAMES] + [
        _row("twice", '{"library_statuses": [1]}', 1), _row("twice", '{"library_statuses": [2, 3]}', 2),
        _row("tie", '{"library_statuses": [1]}', 1, "m1"), _row("tie", '{"library_statuses": [2]}', 1, "m2"),
        _row("empty", '{"library_statuses": []}'), _row("cut", '{"library_stat')], MANIFEST)
    root = f"{scratch}/root"
    out = {r.cluster_dir: r for r in manifest_file_layout(rows, root, f"{scratch}/refused").collect()}
    assert set(out) == {*NAMES, "twice", "tie"}
    assert all(r.file_path == f"{n}/2024-01-02/{n}.json" and r.snapshot_date == DAY for n, r in out.items())
    assert out["twice"].n_libraries == 2 and out["tie"].payload_json == '{"library_statuses": [2]}'
    before = _times(root)
    assert len(before) == len(out)
    manifest_file_layout(rows, root, f"{scratch}/refused-again")
    assert _times(root) == before


def test_folders_that_could_leave_the_root_are_refused_and_reported(spark, scratch):
    bad = ["", ".", "..", "../up", "a/b", "a\\b", "a..b"]
    rows = spark.createDataFrame([_row(n) for n in bad + ["fine"]], MANIFEST)
    out = manifest_file_layout(rows, f"{scratch}/root", f"{scratch}/refused")
    assert [r.cluster_dir for r in out.collect()] == ["fine"]
    assert sorted(r.cluster_dir for r in spark.read.parquet(f"{scratch}/refused").collect()) == sorted(bad)
    assert len(_times(scratch)) == 1 + sum("refused" in f for f in _times(scratch))


def test_nested_folders_and_strange_files(spark, scratch):
    rows = spark.createDataFrame([_row("etl/nightly")], MANIFEST)
    written = write_manifest_files(rows, scratch).collect()
    assert [(r.path, r.written) for r in written] == [
        (f"{scratch}/etl/nightly/2024-01-02/etl/nightly.json", True)]
    for name in ("stray.json", "a/b/a.json", "a/2024-13-02/a.json"):
        path = os.path.join(open_folder(scratch)[1], name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("{}")
    assert [r.cluster_dir for r in read_manifest_files(spark, scratch).collect()] == ["etl/nightly"]
    digests = read_files(spark, scratch, "digest")
    assert digests.filter(F.length("digest") == 64).count() == 4
    assert read_files(spark, f"{scratch}/missing").count() == 0
