"""Export drills judge what lies in the store: shared folders, lost copies, changed copies."""

import datetime as dt
import json
import os
import uuid

import pytest
from libvault.plans.export import export_snapshot
from libvault.sources.exact_files import open_folder
from libvault.sources.tables import SCHEMAS

CLUSTERS = {"c1": "own", "c2": "two words", "c3": "two_words", "c4": "../out", "c5": "empty", "c6": "lost"}
FILES = {"c1": ["dbfs:/x/a.jar", "s3://b/b.whl"], "c2": ["dbfs:/x/same.jar"], "c3": ["dbfs:/y/same.jar"],
         "c4": ["dbfs:/x/a.jar"], "c5": [], "c6": ["dbfs:/gone/c.jar", "dbfs:/x/a.jar"]}


@pytest.fixture()
def fleet(spark, scratch):
    """Clusters, responses, a storage listing and a store whose files hold their own URI."""
    store = open_folder(scratch)[1]
    uri_map = {"dbfs:/": f"{store}/dbfs/", "s3://": f"{store}/s3/"}
    for uri in ("dbfs:/x/a.jar", "s3://b/b.whl", "dbfs:/x/same.jar", "dbfs:/y/same.jar"):
        path = uri.replace("dbfs:/", uri_map["dbfs:/"]).replace("s3://", uri_map["s3://"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(uri)
    at = dt.datetime(2024, 1, 2, 12)
    docs = [(i, c, at, at, json.dumps({"cluster_id": c, "library_statuses": [
        {"library": {"jar": v}, "status": "INSTALLED"} for v in FILES[c]] + [
        {"library": {"pypi": {"package": "x"}}, "status": "INSTALLED"}] * bool(FILES[c])}))
        for i, c in enumerate(CLUSTERS)]
    listed = {v for c in FILES for v in FILES[c] if "gone" not in v}
    return (spark.createDataFrame([(c, n, "RUNNING", at) for c, n in CLUSTERS.items()], SCHEMAS["compute_clusters"]),
            spark.createDataFrame(docs, SCHEMAS["library_status_docs"]),
            spark.createDataFrame([(v, 1, None, at) for v in sorted(listed)], SCHEMAS["storage_objects"])), uri_map


def test_export_stores_a_file_of_several_clusters_once(spark, scratch, fleet):
    tables, uri_map = fleet
    out = export_snapshot(*tables, root="dbfs:/backups", uri_map=uri_map, work=f"{scratch}/work", run_date="2024-01-02")
    copies = [uri_map["dbfs:/"] + r.dst[len("dbfs:/"):] for r in out.collect()
              if r.src == "dbfs:/x/a.jar" and r.outcome == "copied"]
    assert len(copies) == 2 and all(open(c).read() == "dbfs:/x/a.jar" for c in copies)
    assert len({os.stat(c).st_ino for c in copies}) == 1
