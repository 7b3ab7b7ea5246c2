"""Hand-written cases for the export, restore, spec, progress and log rules.

All cluster names, paths and library values below are made up for the tests.
"""

import datetime as dt
import json

from libvault.operators import audit, backup, progress, restore

ROOT = "/backup"
D = "/backup/Team_A/2024-01-02"
MANIFEST_SCHEMA = ("manifest_path string, cluster_dir string, snapshot_date date, cluster_id string, "
                   "cluster_name string, payload string, written_at timestamp")


def _manifest(spark, libraries):
    doc = {"cluster_id": "c-1", "library_statuses": libraries}
    row = (f"{D}/Team_A.json", "Team_A", dt.date(2024, 1, 2), "c-1", "Team A", json.dumps(doc),
           dt.datetime(2024, 1, 2))
    return spark.createDataFrame([row], MANIFEST_SCHEMA)


LIBRARIES = [
    {"library": {"jar": "dbfs:/l/a.jar"}, "status": "INSTALLED"},
    {"library": {"whl": "s3://b/w.whl"}, "status": "PENDING"},
    {"library": {"jar": "s3a://b/c.jar"}, "status": "INSTALLED"},
    {"library": {"jar": "dbfs:/l/my lib.jar"}, "status": "INSTALLED"},
    {"library": {"jar": "dbfs:/l/bad.jar"}, "status": "Failed", "messages": ["not found"]},
    {"library": {"jar": "dbfs:/m/a.jar"}, "status": "INSTALLED"},
    {"library": {"jar": "gs://b/g.jar"}, "status": "INSTALLED"},
    {"library": {"jar": "DBFS:/l/u.jar"}, "status": "INSTALLED"},
    {"library": {"pypi": {"package": "x", "repo": "r"}}, "status": "INSTALLED"},
    {"library": None, "status": "INSTALLED"},
    {"library": {}, "status": "installed"},
]


def test_plan_export_cases(spark):
    rows = {r.pos: r for r in backup.plan_export(_manifest(spark, LIBRARIES), ROOT).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 5]
    assert rows[0].dst == f"{D}/a.jar" and rows[0].shadowed
    assert rows[5].dst == f"{D}/a.jar" and not rows[5].shadowed
    assert rows[1].dst == f"{D}/w.whl"
    assert rows[2].dst == f"{D}/c.jar"
    assert rows[3].dst == f"{D}/my lib.jar"


def test_plan_restore_cases(spark):
    rows = {r.pos: r for r in restore.plan_restore(_manifest(spark, LIBRARIES), ROOT).collect()}
    assert 9 not in rows and 10 in rows
    got = {p: json.loads(r.restore_json) for p, r in rows.items()}
    assert got[0] == {"jar": f"{D}/a.jar"} and rows[0].shadowed
    assert got[1] == {"whl": f"{D}/w.whl"}
    assert got[3] == {"jar": f"{D}/my lib.jar"}
    assert got[4] == {"jar": "dbfs:/l/bad.jar"} and not rows[4].from_backup
    assert got[6] == {"jar": "gs://b/g.jar"}
    assert got[7] == {"jar": "DBFS:/l/u.jar"}
    assert got[8] == {"pypi": {"package": "x", "repo": "r"}}
    assert rows[10].lib_type is None and got[10] == {}


def test_plan_restore_legacy_cases(spark):
    rows = {r.pos: json.loads(r.restore_json)
            for r in restore.plan_restore_legacy(_manifest(spark, LIBRARIES), ROOT).collect()}
    assert rows[0] == {"jar": f"dbfs:{D}/a.jar"}
    assert rows[1] == {"whl": f"s3:{D}/w.whl"}
    assert rows[2] == {"jar": f"s3a:{D}/c.jar"}
    assert rows[3] == {"jar": f"dbfs:{D}/my_lib.jar"}
    assert rows[4] == {"jar": f"dbfs:{D}/bad.jar"}
    assert rows[6] == {"jar": "gs://b/g.jar"}


def test_classify_cases(spark):
    rows = {r.pos: r for r in backup.classify_libraries(_manifest(spark, LIBRARIES)).collect()}
    assert [rows[p].is_file for p in (0, 1, 2, 6, 7, 8)] == [True, True, True, False, False, False]
    assert rows[8].import_type == "REMOTE_REPO" and rows[4].import_type == "jar"


def test_truncated_manifest_gives_no_rows(spark):
    row = (f"{D}/Team_A.json", "Team_A", dt.date(2024, 1, 2), None, None,
           '{"cluster_id": "c-1", "library_statuses": [{"library": {"jar": "dbfs:/x.jar"}',
           dt.datetime(2024, 1, 2))
    m = spark.createDataFrame([row], MANIFEST_SCHEMA)
    assert backup.flatten_manifests(m).count() == 0
    assert backup.quarantine_manifests(m).collect()[0].reason == "invalid_json"


def test_spec_normalization_cases(spark):
    specs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2), "T", 0, " Maven ", "g:a:1"),
         (1, dt.datetime(2024, 1, 2), "T", 1, "PYPI", "x>=1,<2"),
         (1, dt.datetime(2024, 1, 2), "T", 2, "cran", "y"),
         (1, dt.datetime(2024, 1, 2), "T", 3, " WHL", "dbfs:/w.whl"),
         (1, dt.datetime(2024, 1, 2), "T", 3, " WHL", "dbfs:/w.whl"),
         (1, dt.datetime(2024, 1, 2), "T", 4, "jar", None),
         (2, dt.datetime(2024, 1, 2), "T", 0, "spark_conf", "a=b"),
         (2, dt.datetime(2024, 1, 2), "T", 1, "maven", "g::1"),
         (2, dt.datetime(2024, 1, 2), "T", 2, "  ", "x"),
         (2, dt.datetime(2024, 1, 2), "T", 3, "egg", "libs/x.egg")],
        "request_id bigint, submitted_at timestamp, target_cluster string, pos int, "
        "raw_key string, raw_value string")
    got = {r.pos: json.loads(r.spec_json) for r in restore.normalize_specs(specs).collect()
           if r.request_id == 1}
    assert got == {0: {"maven": {"coordinates": "g:a:1"}}, 1: {"pypi": {"package": "x>=1,<2"}},
                   2: {"cran": {"package": "y"}}, 3: {" WHL": "dbfs:/w.whl"}, 4: {"jar": None}}
    problems = {(r.request_id, r.pos): r.problem for r in restore.spec_validation(specs).collect()}
    assert problems == {(1, 4): "null_value", (2, 0): "unknown_type", (2, 1): "bad_coordinates",
                        (2, 2): "empty_key", (2, 3): "not_a_uri"}


def test_install_progress_cases(spark):
    t0 = dt.datetime(2024, 1, 2)
    cases = [(3, ["INSTALLED", "PENDING", "FAILED"], 1, 1, 3, False),
             (3, ["INSTALLED", "installed", "FAILED"], 2, 1, 3, True),
             (2, ["INSTALLING", "INSTALLING"], 0, 0, 0, True),
             (2, ["INSTALLED", "INSTALLED", "INSTALLED"], 3, 0, 2, False),
             (2, ["INSTALLED", "INSTALLED", "PENDING"], 2, 0, 2, True)]
    polls = spark.createDataFrame(
        [(i, i, f"c{i}", t0, t0, st) for i, (_, st, *_) in enumerate(cases)],
        "poll_id bigint, rollout_id bigint, cluster_id string, poll_ts timestamp, "
        "received_at timestamp, statuses array<string>")
    baselines = spark.createDataFrame([(i, f"c{i}", b, t0) for i, (b, *_) in enumerate(cases)],
                                      "rollout_id bigint, cluster_id string, baseline bigint, taken_at timestamp")
    got = {r.rollout_id: r for r in progress.install_progress(polls, baselines).collect()}
    for i, (_, _, inst, fail, den, done) in enumerate(cases):
        assert (got[i].installed, got[i].failed, got[i].denominator, got[i].complete) == (inst, fail, den, done)


def test_never_completing_rollout_has_null_completion(spark):
    t0 = dt.datetime(2024, 1, 2)
    polls = spark.createDataFrame(
        [(k, 7, "c", t0 + dt.timedelta(seconds=10 * k), t0 + dt.timedelta(seconds=10 * k + 1),
          ["INSTALLED", "PENDING"]) for k in range(3)],
        "poll_id bigint, rollout_id bigint, cluster_id string, poll_ts timestamp, "
        "received_at timestamp, statuses array<string>")
    baselines = spark.createDataFrame([], "rollout_id bigint, cluster_id string, baseline bigint, taken_at timestamp")
    row = progress.install_completion(polls, baselines).collect()[0]
    assert row.n_polls == 3 and row.completed_at is None
    stalled = progress.stalled_rollouts(polls, baselines).collect()[0]
    assert stalled.last_pending == 1 and stalled.polled_seconds == 20 and not stalled.size_changed


def _audit(spark, messages, date_col):
    t0 = dt.datetime(2024, 1, 2)
    rows = [(f"{i:032x}", t0, None, None, dt.date(2024, 1, 2), None, None, m, t0,
             "EXPORT" if date_col == "export_date" else "IMPORT") for i, m in enumerate(messages)]
    return spark.createDataFrame(
        rows, f"unique_identifier string, record_timestamp timestamp, source_cluster string, "
              f"target_cluster string, {date_col} date, path string, type string, message string, "
              f"load_id timestamp, action string")


def test_export_log_parsing_cases(spark):
    msgs = ["Team A : Export of Libraries Started",
            f"Team_A : JSON_EXPORT : Json Exported to -> {D}/Team_A.json",
            f"Team A : LIBRARY_EXPORT : Library Exported to -> {D}/a.jar",
            "x:y : Export of Libraries Started",
            "Export of Libraries Finished",
            "Team A : Export of Jar Failed with reason:\nnot found\n"]
    got = [tuple(r) for r in audit.export_log_rows(_audit(spark, msgs, "export_date"))
           .orderBy("unique_identifier").select("source_cluster", "type", "path", "message").collect()]
    assert got[0] == ("Team A", None, None, msgs[0])
    assert got[1] == ("Team_A", "JSON", f" {D}/Team_A.json", msgs[1])
    assert got[2] == ("Team A", "LIBRARY", f" {D}/a.jar", msgs[2])
    assert got[3][:3] == ("x", None, None)
    assert got[4] == (None, None, None, msgs[4])
    assert got[5][3] == "Team A : Export of Jar Failed with reason:\nnot found"


def test_import_log_parsing_cases(spark):
    msgs = [f"IMPORT_LOCATION : jar->dbfs:{D}/a.jar",
            'IMPORT_LOCATION : REMOTE_REPO->{"cran": {"package": "y"}}',
            "2/3 have installed"]
    got = [tuple(r) for r in audit.import_log_rows(_audit(spark, msgs, "import_date"))
           .orderBy("unique_identifier").select("type", "path").collect()]
    assert got == [("jar", f"dbfs{D}/a.jar"), ("REMOTE_REPO", '{"cran" {"package" "y"}}'), (None, None)]


def test_select_snapshot_needs_exact_date(spark):
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 3), "Team A", "Other", "2024-01-02"),
         (2, dt.datetime(2024, 1, 3), "Team A", "Other", "2024/01/02"),
         (3, dt.datetime(2024, 1, 3), "Team A", "Other", " 2024-01-02"),
         (4, dt.datetime(2024, 1, 3), "Team A", "Other", "2024-02-30"),
         (5, dt.datetime(2024, 1, 3), "Team A", "Other", None)],
        "request_id bigint, requested_at timestamp, source_cluster string, target_cluster string, "
        "import_date string")
    got = {r.request_id: r.found for r in
           restore.select_snapshot(reqs, _manifest(spark, LIBRARIES)).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_restore_copy_coverage_counts_logged_paths(spark):
    libs = [{"library": {"jar": "dbfs:/l/a.jar"}, "status": "INSTALLED"},
            {"library": {"jar": "dbfs:/l/b.jar"}, "status": "INSTALLED"},
            {"library": {"jar": "dbfs:/l/c.jar"}, "status": "FAILED"},
            {"library": {"pypi": {"package": "x"}}, "status": "INSTALLED"}]
    manifests = _manifest(spark, libs)
    clusters = spark.createDataFrame([("c-2", "Team B", "RUNNING", dt.datetime(2024, 1, 1))],
                                     "cluster_id string, cluster_name string, state string, created_at timestamp")
    reqs = spark.createDataFrame([(1, dt.datetime(2024, 1, 3), "Team A", "Team B", "2024-01-02"),
                                  (2, dt.datetime(2024, 1, 3), "Team A", "Team C", "2024-01-02")],
                                 "request_id bigint, requested_at timestamp, source_cluster string, "
                                 "target_cluster string, import_date string")
    log = _audit(spark, [f"Team A : LIBRARY_EXPORT : Library Exported to -> {D}/a.jar",
                         f"Team A : LIBRARY_EXPORT : Library Export Failed becuase of -> {D}/b.jar"],
                 "export_date")
    rows = restore.restore_copy_coverage(reqs, manifests, clusters, log, ROOT).collect()
    assert [(r.request_id, r.n_backup_paths, r.n_logged, r.n_unlogged, r.fully_logged)
            for r in rows] == [(1, 2, 1, 1, False)]
