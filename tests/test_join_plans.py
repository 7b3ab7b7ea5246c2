"""Library rows are never gathered whole on Spark's driver, however small their estimated size."""

import datetime as dt

import pytest

from libvault.operators import sets
from libvault.operators.backup import snapshot_diff
from libvault.operators.history import library_presence_history
from libvault.operators.recovery import install_preflight
from libvault.operators.restore import cluster_library_diff
from libvault.plans.restore import polls_of
from libvault.session import saved
from libvault.sources.tables import SCHEMAS

DAY = dt.date(2026, 11, 1)
NOON = dt.datetime(2026, 11, 1, 12)
PAYLOAD = '{"library_statuses": [{"library": {"pypi": {"package": "a"}}, "status": "INSTALLED"}]}'


@pytest.fixture
def docs(spark):
    return saved(spark.createDataFrame([(1, "c1", NOON, NOON, PAYLOAD)], SCHEMAS["library_status_docs"]), "docs")


@pytest.fixture
def manifests(spark):
    rows = [("m", "c", DAY, "c1", "c", PAYLOAD, NOON)]
    return saved(spark.createDataFrame(rows, SCHEMAS["backup_manifests"]), "manifests")


@pytest.fixture
def clusters(spark):
    return saved(spark.createDataFrame([("c1", "c", "RUNNING", NOON)], SCHEMAS["compute_clusters"]), "clusters")


def broadcast_columns(df):
    """The columns of all broadcasts in the planned query."""
    plan = df._jdf.queryExecution().sparkPlan()
    found, todo = [], [plan]
    while todo:
        node = todo.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "BroadcastHashJoin":
            side = children[0 if node.buildSide().toString() == "BuildLeft" else 1]
            found += [side.output().apply(i).name() for i in range(side.output().size())]
        todo += children
    return found


def library_broadcasts(df):
    """Broadcasts in the planned query whose rows hold a library's value or a set of items."""
    return [c for c in broadcast_columns(df) if c in ("lib_value", "value", "item", "items", "ia", "ib")]


def test_snapshot_diff_shuffles_library_rows(manifests):
    assert library_broadcasts(snapshot_diff(manifests)) == []


def test_cluster_library_diff_shuffles_library_rows(spark, manifests, clusters, docs):
    requests = saved(spark.createDataFrame([(1, NOON, "c", "c", "2026-11-01")], SCHEMAS["restore_requests"]), "requests")
    diff = cluster_library_diff(requests, manifests, clusters, docs)
    assert library_broadcasts(diff) == []
    assert set(broadcast_columns(diff)) <= {"fetch_id"}


def test_install_preflight_shuffles_library_rows(spark, clusters, docs):
    specs = saved(spark.createDataFrame([(1, NOON, "c", 0, "pypi", "a")], SCHEMAS["manual_specs"]), "specs")
    found = install_preflight(specs, clusters, docs)
    assert library_broadcasts(found) == []
    assert set(broadcast_columns(found)) <= {"fetch_id"}


def test_presence_history_broadcasts_only_partition_offsets(docs):
    assert set(broadcast_columns(library_presence_history(docs))) <= {"_part", "_off"}


def test_cluster_library_groups_shuffles_library_sets(docs):
    assert library_broadcasts(sets.cluster_library_groups(docs)) == []


def test_frequent_library_sets_shuffles_library_rows(docs):
    assert library_broadcasts(sets.frequent_library_sets(docs)) == []


def test_similar_cluster_pairs_shuffles_library_sets(docs):
    assert library_broadcasts(sets.similar_cluster_pairs(docs)) == []


def test_polls_are_not_sorted_to_find_those_of_requests(spark):
    polls = saved(spark.createDataFrame([(1, 7, "c1", NOON, NOON, ["INSTALLED"]), (2, 8, "c1", NOON, NOON, None)],
                                        SCHEMAS["install_polls"]), "polls")
    requests = spark.createDataFrame([(7,), (7,), (None,)], "request_id bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # As if both tables were large.
    try:
        found = polls_of(requests, polls)
        assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()
        assert [r.poll_id for r in found.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
