"""Approximate and learned jobs checked against exact answers, brute force or held-out data."""

import json
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from libvault import jobs
from libvault.operators import models, sets, sketches
from libvault.sources.status_docs import current_fetches, flatten_statuses
from libvault.sources.tables import read_table
from tests.conftest import data_dir


def _docs(spark, sf="sf0.01"):
    return read_table(spark, data_dir(sf), "library_status_docs")


def test_approx_distinct_within_five_percent(spark):
    docs = _docs(spark)
    got = {r.day: r for r in sketches.approx_distinct_libraries(docs).collect()}
    e = flatten_statuses(docs.select("cluster_id", "fetched_at", "payload"), outer=True)
    exact = (e.groupBy(F.to_date("fetched_at").alias("day"))
             .agg(F.countDistinct(F.when(F.col("lib_type").isNotNull(),
                                         F.struct("lib_type", "lib_value"))).alias("libs"),
                  F.countDistinct("cluster_id").alias("clusters")).collect())
    assert len(got) == len(exact)
    for r in exact:
        for est, true in ((got[r.day].libraries, r.libs), (got[r.day].clusters, r.clusters)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def _entry_counts(docs):
    e = flatten_statuses(docs.select("payload")).filter(F.col("lib_type").isNotNull())
    rows = e.groupBy("lib_type", "lib_value").count().collect()
    return {(r.lib_type, r.lib_value): r["count"] for r in rows}


def test_heavy_hitters_bounds(spark):
    docs = _docs(spark)
    true = _entry_counts(docs)
    n = sum(true.values())
    for report, error in ((0.01, 0.005), (0.003, 0.002)):
        got = {(r.lib_type, r.lib_value): r.est_entries
               for r in sketches.heavy_hitter_libraries(docs, report, error).collect()}
        assert {key for key, c in true.items() if c >= report * n} <= set(got)
        for key, est in got.items():
            assert abs(true[key] - est) <= error * n and true[key] >= (report - error) * n


def _current_sets(spark, docs):
    return {r.cluster_id: set(r.items) for r in sets.cluster_sets(docs).collect()}


def _jac(a, b):
    return len(a & b) / len(a | b)


def test_similar_pairs_against_brute_force(spark):
    docs = _docs(spark)
    s = {c: v for c, v in _current_sets(spark, docs).items() if len(v) >= 5}
    got = {(r.cluster_a, r.cluster_b): r.jaccard for r in sets.similar_cluster_pairs(docs).collect()}
    for (a, b), j in got.items():
        assert a < b and math.isclose(j, _jac(s[a], s[b])) and j >= 0.7
    want = [(a, b) for a, b in combinations(sorted(s), 2) if _jac(s[a], s[b]) >= 0.8]
    if want:
        assert sum(p in got for p in want) >= 0.95 * len(want)


def test_library_groups_against_union_find(spark):
    docs = _docs(spark, "sf0.001")
    s = _current_sets(spark, docs)
    parent = {c: c for c in s}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in combinations(sorted(s), 2):
        if _jac(s[a], s[b]) >= 0.8:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for c in s:
        members[find(c)].append(c)
    want = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r.cluster_id: (r.group_id, r.group_size) for r in sets.cluster_library_groups(docs).collect()}
    assert got == want


def test_cooccurrence_and_frequent_sets_against_brute_force(spark):
    docs = _docs(spark, "sf0.001")
    s = _current_sets(spark, docs)
    pairs = Counter(p for v in s.values() for p in combinations(sorted(v), 2))
    single = Counter(i for v in s.values() for i in v)
    got = {(r.item_a, r.item_b): r.n_both for r in sets.library_cooccurrence(docs, block=3).collect()}
    assert got == {p: c for p, c in pairs.items() if c >= 5}
    c_all = current_fetches(docs).select("cluster_id").distinct().count()
    support = max(2, math.ceil(0.01 * c_all))
    triples = Counter(t for v in s.values() for t in combinations(sorted(v), 3))
    want = {(i,): c for i, c in single.items() if c >= support}
    want.update({p: c for p, c in pairs.items() if c >= support})
    want.update({t: c for t, c in triples.items() if c >= support})
    got_sets = {tuple(r.items): r.n_clusters for r in sets.frequent_library_sets(docs, block=3).collect()}
    assert got_sets == want


def test_canary_sample_is_fixed_and_within_bounds(spark):
    clusters = read_table(spark, data_dir("sf0.1"), "compute_clusters")
    first = models.canary_sample(clusters)
    assert sorted(first.collect()) == sorted(models.canary_sample(clusters).collect())
    assert first.count() == first.select("cluster_id").distinct().count()
    assert first.exceptAll(clusters.select("cluster_id", "cluster_name", "state")).count() == 0
    per_state = {r.state: r["count"] for r in clusters.groupBy("state").count().collect()}
    chosen = {r.state: r["count"] for r in first.groupBy("state").count().collect()}
    for state, n in per_state.items():
        k = chosen.get(state, 0)
        assert abs(k - 0.05 * n) <= 3 * math.sqrt(n * 0.05 * 0.95) + 1


def test_failure_model_learns_which_type_fails(spark):
    """Made-up fleet: jars fail nine times in ten, wheels once in ten."""
    def doc(c):
        entries = [{"library": {kind: f"dbfs:/{kind}/{i}"},
                    "status": "FAILED" if ((c + i) % 10 != 0) == (kind == "jar") else "INSTALLED"}
                   for kind in ("jar", "whl") for i in range(5)]
        return c, f"c{c}", json.dumps({"library_statuses": entries})
    docs = spark.createDataFrame([doc(c) for c in range(300)], "fetch_id bigint, cluster_id string, payload string")
    p = models.install_failure_model(docs).toPandas()
    mean = p.groupby("lib_type").p_failed.mean()
    assert len(p) > 100 and mean["jar"] > 0.7 and mean["whl"] < 0.3
    assert (p.failed == p.predicted).mean() > 0.85


def test_completion_forecast_follows_the_library_count(spark):
    """Made-up rollouts that take ten seconds a library."""
    rows = [(i, 10 * (i % 50) + i % 3, "restore" if i % 2 else "manual") for i in range(400)]
    summary = spark.createDataFrame(rows, "rollout_id bigint, seconds_to_complete bigint, kind string").withColumn(
        "completed_at", F.current_timestamp())
    counts = spark.createDataFrame([(i, i % 50) for i in range(400)], "rollout_id bigint, baseline bigint")
    f = models.completion_time_forecast(summary, counts).toPandas()
    err = np.abs(f.seconds_to_complete - f.predicted_seconds).mean()
    base = np.abs(f.seconds_to_complete - f.seconds_to_complete.median()).mean()
    assert len(f) > 10 and err < 0.1 * base


def test_profiles_cover_every_cluster_with_a_set(spark):
    docs = _docs(spark)
    got = models.cluster_profile_clustering(docs, k=6)
    n_sets = sets.cluster_sets(docs).count()
    assert got.count() == n_sets == got.select("cluster_id").distinct().count()
    assert got.select("profile").distinct().count() <= 6
