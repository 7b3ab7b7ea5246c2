"""Recovery, log repair and preflight on small made-up fleets."""

import datetime as dt
import json

from pyspark.sql import functions as F

from libvault.operators.audit import EXPORT_LOG_SCHEMA, append_audit_log, read_audit_log
from libvault.operators.audit_repair import audit_rebuild_from_outcomes, restore_postmortem
from libvault.operators.recovery import install_preflight, recover_fleet
from libvault.sources.tables import SCHEMAS

RUN = dt.datetime(2024, 1, 2, 3)
DAY = dt.date(2024, 1, 2)
ROOT = "dbfs:/lib-backups"


def _doc(*libraries):
    return json.dumps({"library_statuses": [{"library": x, "status": "INSTALLED"} for x in libraries]})


def test_lost_copies_fall_back_to_sources_and_lost_files_are_written(spark, scratch):
    clusters = spark.createDataFrame([("c1", "a b", "RUNNING", RUN), ("c2", "a_b", "RUNNING", RUN), ("c3", "x", "RUNNING", RUN)],
                                     SCHEMAS["compute_clusters"])
    old = _doc({"jar": "dbfs:/old.jar"})
    new = _doc({"jar": "dbfs:/kept.jar"}, None, {"whl": "s3://b/source.whl"}, {"jar": "dbfs:/gone.jar"},
               {"pypi": {"package": "p"}}, {"jar": "dbfs:/kept.jar"})
    manifests = spark.createDataFrame(
        [("m1", "a_b", DAY, None, None, old, RUN), ("m2", "a_b", dt.date(2024, 1, 5), None, None, new, RUN),
         ("m3", "a_b", dt.date(2024, 1, 9), None, None, '{"library_stat', RUN)], SCHEMAS["backup_manifests"])
    storage = spark.createDataFrame([(u, 1, None, RUN) for u in (f"{ROOT}/a_b/2024-01-05/kept.jar", "s3://b/source.whl")],
                                    SCHEMAS["storage_objects"])
    rows = {r.cluster_id: r for r in recover_fleet(clusters, manifests, storage, f"{scratch}/lost").collect()}
    copy = {"jar": f"{ROOT}/a_b/2024-01-05/kept.jar"}
    assert json.loads(rows["c1"].libraries_json) == [copy, {"whl": "s3://b/source.whl"}, {"pypi": {"package": "p"}}, copy]
    assert tuple(rows["c2"])[1:6] == (dt.date(2024, 1, 5), 2, 1, 1, 1)
    assert tuple(rows["c3"])[1:] == (None, 0, 0, 0, 0, None)
    lost = spark.read.parquet(f"{scratch}/lost").select("cluster_id", "lib_value").collect()
    assert sorted(map(tuple, lost)) == [("c1", "dbfs:/gone.jar"), ("c2", "dbfs:/gone.jar")]


def test_missing_log_rows_can_be_appended(spark, scratch):
    outcomes = spark.createDataFrame(
        [(i, RUN, "c", "n", i, f"s{i}", dst, outcome, error, RUN) for i, (dst, outcome, error) in enumerate([
            ("d1", "copied", None), ("d1", "copied", None), ("d2", "failed", None), ("d3", "shadowed", None), ("d4", "copied", None)])],
        SCHEMAS["copy_outcomes"])

    def logged(*rows):
        return [(uid, RUN, None, None, DAY, None, None, f"n : LIBRARY_EXPORT : Library {text}\n", RUN, "EXPORT") for uid, text in rows]

    rows = logged(("u1", "Exported to -> d1"), ("u1", "Exported to -> d1"), ("u2", "Exported to -> d3"), ("u3", "Exported to -> d4"))
    audit = spark.createDataFrame(rows, EXPORT_LOG_SCHEMA)
    found = audit_rebuild_from_outcomes(outcomes, audit, f"{scratch}/missing")
    assert {(r.path, r.state, r.n_rebuilt, r.n_logged) for r in found.collect()} == {
        (" d1", "missing", 2, 1), ("", "missing", 1, 0), (" d3", "extra", 0, 1), (" d4", "match", 1, 1)}
    append_audit_log(audit, f"{scratch}/log")
    append_audit_log(spark.read.parquet(f"{scratch}/missing"), f"{scratch}/log")
    again = audit_rebuild_from_outcomes(outcomes, read_audit_log(spark, f"{scratch}/log"), f"{scratch}/none")
    assert {r.state for r in again.collect()} == {"match", "extra"}
    assert spark.read.parquet(f"{scratch}/none").count() == 0


def test_each_cause_of_a_failed_restore(spark):
    copies = [("ok.jar", "copied", None, 1), ("two words.jar", "copied", None, 1), ("bad.jar", "copied", None, 1),
              ("bad.jar", "failed", "full", 2)]
    outcomes = spark.createDataFrame([(i, RUN, "c", "n", 0, "s", f"{ROOT}/n/{name}", outcome, error, RUN + dt.timedelta(hours=hour))
                                      for i, (name, outcome, error, hour) in enumerate(copies)], SCHEMAS["copy_outcomes"])
    texts = [f"IMPORT_LOCATION : jar->dbfs:{ROOT[5:]}/n/{f}" for f in ("ok.jar", "two_words.jar", "bad.jar", "never.jar", "ok.jar")]
    texts += [f"IMPORT_LOCATION : REMOTE_REPO->{ROOT}/n/ok.jar", "IMPORT_LOCATION : jar->s3:/elsewhere", "INSTALLATION STARTED"]
    audit = spark.createDataFrame([(f"u{i}", RUN, None, None, DAY, None, None, t, RUN, "IMPORT") for i, t in enumerate(texts)],
                                  SCHEMAS["import_audit"])
    got = {r.file.rpartition("/")[2]: (r.cause, r.n_messages, r.error) for r in restore_postmortem(audit, outcomes).collect()}
    assert got == {"ok.jar": ("available", 2, None), "two_words.jar": ("renamed", 1, None),
                   "bad.jar": ("copy_failed", 1, "full"), "never.jar": ("never_copied", 1, None)}


def test_preflight_tells_installed_conflicting_and_new_entries(spark):
    clusters = spark.createDataFrame([("c1", "t", "RUNNING", RUN), ("c2", "twice", "RUNNING", RUN), ("c3", "twice", "RUNNING", RUN)],
                                     SCHEMAS["compute_clusters"])
    text = _doc({"maven": {"coordinates": "g:a:1"}}, {"pypi": {"package": "Pandas ==2"}}, {"pypi": {"package": "pandas"}},
                {"jar": "dbfs:/x.jar"}, {"cran": {"package": "r=1"}})
    docs = spark.createDataFrame([(1, "c1", RUN, RUN, text)], SCHEMAS["library_status_docs"])
    entries = [(" Maven ", "g:a:1"), ("maven", "g:a:2"), ("maven", "g:b:1"), ("PYPI", "pandas>=1"), ("jar", "dbfs:/x.jar"),
               ("jar", "dbfs:/y.jar"), ("cran", "r=2"), ("whl", "dbfs:/x.jar"), ("pypi", None)]
    specs = spark.createDataFrame([(1, RUN, "t", i, k, v) for i, (k, v) in enumerate(entries)] * 2
                                  + [(2, RUN, "twice", 0, "jar", "x"), (3, RUN, "nobody", 0, "jar", "x")], SCHEMAS["manual_specs"])
    got = install_preflight(specs, clusters, docs).orderBy(F.col("pos"))
    assert [(r.pos, r.state, r.existing) for r in got.collect()] == [
        (0, "installed", ["g:a:1"]), (1, "conflict", ["g:a:1"]), (2, "new", []), (3, "conflict", ["Pandas ==2", "pandas"]),
        (4, "installed", ["dbfs:/x.jar"]), (5, "new", []), (6, "new", []), (7, "new", [])]
