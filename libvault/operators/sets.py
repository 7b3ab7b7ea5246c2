"""Library sets of clusters: identical sets, similar pairs, groups and co-occurrence.

A cluster's set holds the distinct identities of its current non-empty
libraries, each rendered as the item ``lib_type|lib_value`` (objects as JSON
with sorted keys and no spaces). Sets are built per cluster with
``collect_set``; one cluster's list is one document, so a set never exceeds
what a single status response already holds.

Pair work never materialises all pairs of a large group in one task: identical
sets are collapsed before any pairing, candidates come from rare prefix
tokens or banded MinHash buckets, and per-cluster pair expansion is cut into
fixed-size blocks that spread over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libvault.operators.components import connected_components
from libvault.session import materialize, shuffle_joined
from libvault.sources.status_docs import current_entries, current_fetches


def cluster_items(docs: DataFrame) -> DataFrame:
    """(cluster_id, item) for every distinct identity on each cluster's current list."""
    e = current_entries(docs).filter(F.col("lib_type").isNotNull())
    return (e.select("cluster_id", F.concat_ws("|", "lib_type", "lib_value").alias("item"))
            .distinct())


def cluster_sets(docs: DataFrame) -> DataFrame:
    """(cluster_id, items sorted ascending, n) for clusters with a non-empty set."""
    return (cluster_items(docs).groupBy("cluster_id")
            .agg(F.array_sort(F.collect_list("item")).alias("items"))
            .withColumn("n", F.size("items").cast("bigint")))


def distinct_sets(sets: DataFrame) -> DataFrame:
    """Collapse clusters with exactly the same set: one row per set, with its members."""
    return (sets.groupBy("items", "n")
            .agg(F.min("cluster_id").alias("set_id"),
                 F.count(F.lit(1)).alias("n_clusters")))


def identical_library_sets(docs: DataFrame) -> DataFrame:
    """Groups of two or more clusters whose current sets are exactly equal."""
    s = cluster_sets(docs)
    return (s.groupBy("items", "n")
            .agg(F.min("cluster_id").alias("group_id"), F.count(F.lit(1)).alias("n_clusters"),
                 F.array_sort(F.collect_list("cluster_id")).alias("cluster_ids"))
            .filter(F.col("n_clusters") >= 2)
            .select("group_id", "n_clusters", "cluster_ids", F.col("n").alias("n_libraries")))


def _jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    return (inter / (F.size(a) + F.size(b) - inter)).cast("double")


def _members(sets: DataFrame, reps: DataFrame) -> DataFrame:
    """cluster_id -> set_id of its identical-set representative."""
    return sets.join(reps.select("items", "set_id"), "items").select("cluster_id", "set_id")


def minhash_candidates(reps: DataFrame, bands: int = 20, rows: int = 5,
                       seed: int = 17) -> DataFrame:
    """Pairs of distinct sets sharing a banded MinHash bucket (set_a < set_b).

    ``bands`` x ``rows`` min-hashes per set are computed with JVM hash
    functions; two sets collide in a band with probability J^rows, so a pair
    with Jaccard J is found with probability 1 - (1 - J^rows)^bands
    (0.9996 at J = 0.8 for 20 x 5).
    """
    k = bands * rows
    items = reps.select("set_id", F.explode("items").alias("item"))
    mins = items.groupBy("set_id").agg(
        *[F.min(F.xxhash64("item", F.lit(seed + i))).alias(f"h{i}") for i in range(k)])
    keys = F.array(*[F.struct(F.lit(b).alias("band"),
                              F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)])
                              .alias("bucket")) for b in range(bands)])
    buckets = mins.select("set_id", F.explode(keys).alias("k")).select("set_id", "k.band", "k.bucket")
    a = buckets.withColumnRenamed("set_id", "set_a")
    b = buckets.withColumnRenamed("set_id", "set_b")
    return (a.join(b, ["band", "bucket"]).filter(F.col("set_a") < F.col("set_b"))
            .select("set_a", "set_b").distinct())


def similar_cluster_pairs(docs: DataFrame, min_size: int = 5, threshold: float = 0.7) -> DataFrame:
    """Cluster pairs whose sets nearly match, each with its exact Jaccard.

    Identical sets are collapsed first, so a set shared by many clusters costs
    one representative in the MinHash join; their member pairs (Jaccard 1)
    are expanded at the end, where they are part of the answer.
    """
    sets = shuffle_joined(materialize(cluster_sets(docs).filter(F.col("n") >= min_size)))
    reps = shuffle_joined(materialize(distinct_sets(sets)))
    cand = minhash_candidates(reps)
    r = reps.select("set_id", "items")
    scored = (cand.join(r.withColumnRenamed("set_id", "set_a").withColumnRenamed("items", "ia"), "set_a")
              .join(r.withColumnRenamed("set_id", "set_b").withColumnRenamed("items", "ib"), "set_b")
              .select("set_a", "set_b", _jaccard(F.col("ia"), F.col("ib")).alias("jaccard"))
              .filter(F.col("jaccard") >= threshold))
    members = _members(sets, reps)
    ma = members.withColumnRenamed("cluster_id", "ca").withColumnRenamed("set_id", "set_a")
    mb = members.withColumnRenamed("cluster_id", "cb").withColumnRenamed("set_id", "set_b")
    across = scored.join(ma, "set_a").join(mb, "set_b").select(
        F.least("ca", "cb").alias("cluster_a"), F.greatest("ca", "cb").alias("cluster_b"), "jaccard")
    within = (ma.join(mb.withColumnRenamed("set_b", "set_a"), "set_a")
              .filter(F.col("ca") < F.col("cb"))
              .select(F.col("ca").alias("cluster_a"), F.col("cb").alias("cluster_b"),
                      F.lit(1.0).alias("jaccard")))
    return across.unionByName(within)


def prefix_candidates(reps: DataFrame, threshold: float) -> DataFrame:
    """All pairs of distinct sets that can reach ``threshold`` Jaccard (exact).

    Items are ordered from rarest to most common; a set of size n keeps its
    first n - ceil(t n) + 1 items as its prefix. Two sets with Jaccard >= t
    always share a prefix item, and rare items make small groups. A length
    filter drops pairs whose sizes alone rule them out.
    """
    items = reps.select("set_id", "n", F.explode("items").alias("item"))
    freq = items.groupBy("item").agg(F.count(F.lit(1)).alias("df"))
    ranked = items.join(freq, "item")
    w = Window.partitionBy("set_id").orderBy("df", "item")
    ranked = ranked.withColumn("r", F.row_number().over(w))
    prefix_len = F.col("n") - F.ceil(F.lit(threshold) * F.col("n")) + 1
    pref = shuffle_joined(ranked.filter(F.col("r") <= prefix_len).select("item", "set_id", "n"))
    a = pref.select("item", F.col("set_id").alias("set_a"), F.col("n").alias("na"))
    b = pref.select("item", F.col("set_id").alias("set_b"), F.col("n").alias("nb"))
    j = a.join(b, "item").filter(F.col("set_a") < F.col("set_b"))
    j = j.filter((F.col("nb") >= F.lit(threshold) * F.col("na"))
                 & (F.col("na") >= F.lit(threshold) * F.col("nb")))
    return j.select("set_a", "set_b").distinct()


def cluster_library_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Groups of clusters linked, directly or through chains, by Jaccard >= ``threshold``."""
    sets = shuffle_joined(materialize(cluster_sets(docs)))
    reps = shuffle_joined(materialize(distinct_sets(sets)))
    cand = prefix_candidates(reps, threshold)
    r = reps.select("set_id", "items")
    links = (cand.join(r.withColumnRenamed("set_id", "set_a").withColumnRenamed("items", "ia"), "set_a")
             .join(r.withColumnRenamed("set_id", "set_b").withColumnRenamed("items", "ib"), "set_b")
             .filter(_jaccard(F.col("ia"), F.col("ib")) >= threshold)
             .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")))
    labels = connected_components(reps.select(F.col("set_id").alias("id")), links)
    members = _members(sets, reps).join(labels.withColumnRenamed("id", "set_id"), "set_id")
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "label").select(
        "cluster_id", F.col("label").alias("group_id"), "group_size")


def _block_pairs(sets: DataFrame, block: int) -> DataFrame:
    """All unordered item pairs of each set, expanded in blocks of ``block`` items.

    A set of n items is cut into ceil(n / block) slices and each pair of
    slices becomes its own row, so a very large set spreads over many tasks
    instead of expanding n^2 pairs in one.
    """
    s = sets.withColumn("nb", F.ceil(F.col("n") / F.lit(block)).cast("int"))
    s = s.withColumn("bi", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)))
    s = s.withColumn("bj", F.explode(F.sequence(F.col("bi"), F.col("nb") - 1)))
    s = s.repartition("cluster_id", "bi", "bj")
    left = F.slice("items", F.col("bi") * block + 1, block)
    right = F.slice("items", F.col("bj") * block + 1, block)
    pairs = F.flatten(F.transform(left, lambda x: F.transform(
        F.filter(right, lambda y: x < y), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    return s.select("cluster_id", F.explode(pairs).alias("p")).select(
        "cluster_id", F.col("p.a").alias("item_a"), F.col("p.b").alias("item_b"))


def library_cooccurrence(docs: DataFrame, min_clusters: int = 5, block: int = 64) -> DataFrame:
    """Pairs of libraries installed together on at least ``min_clusters`` clusters.

    Only items on at least ``min_clusters`` sets can be in such a pair, so
    sets are first reduced to those items.
    """
    items = shuffle_joined(materialize(cluster_items(docs)))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("n_item"))
    frequent = counts.filter(F.col("n_item") >= min_clusters)
    kept = items.join(frequent.select("item"), "item")
    sets = (kept.groupBy("cluster_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
            .withColumn("n", F.size("items")).filter(F.col("n") >= 2))
    pairs = (_block_pairs(sets, block).groupBy("item_a", "item_b")
             .agg(F.count(F.lit(1)).alias("n_both"))
             .filter(F.col("n_both") >= min_clusters))
    na = counts.select(F.col("item").alias("item_a"), F.col("n_item").alias("n_a"))
    nb = counts.select(F.col("item").alias("item_b"), F.col("n_item").alias("n_b"))
    j = pairs.join(na, "item_a").join(nb, "item_b")
    return j.select("item_a", "item_b", "n_both", "n_a", "n_b",
                    (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both")))
                    .cast("double").alias("jaccard"))


def frequent_library_sets(docs: DataFrame, share: float = 0.01, block: int = 64) -> DataFrame:
    """Every set of one to three libraries held by at least a ``share`` of clusters.

    Level-wise (Apriori) counting: pairs are counted only among frequent
    items; triple candidates are joined from frequent pairs, and a cluster is
    checked only against the candidates that extend a frequent pair it holds.
    """
    n_all = current_fetches(docs).select("cluster_id").distinct().count()
    min_support = max(2, math.ceil(share * n_all))
    items = shuffle_joined(materialize(cluster_items(docs)))
    c1 = items.groupBy("item").agg(F.count(F.lit(1)).alias("n_clusters")).filter(
        F.col("n_clusters") >= min_support)
    kept = items.join(c1.select("item"), "item")
    sets = (kept.groupBy("cluster_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
            .withColumn("n", F.size("items")))
    pairs = _block_pairs(sets.filter(F.col("n") >= 2), block)
    c2 = (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_clusters"))
          .filter(F.col("n_clusters") >= min_support))
    c2 = c2.checkpoint()
    # Triples (a, b, c), a < b < c: candidates are built from the frequent pairs
    # alone ((a, b), (a, c) and (b, c) all frequent), then each cluster holding a
    # frequent pair (a, b) is checked only against the candidates extending it.
    ab = c2.select("item_a", "item_b")
    ac = c2.select("item_a", F.col("item_b").alias("item_c"))
    bc = c2.select(F.col("item_a").alias("item_b"), F.col("item_b").alias("item_c"))
    cand3 = (ab.join(ac, "item_a").filter(F.col("item_c") > F.col("item_b"))
             .join(bc, ["item_b", "item_c"], "left_semi"))
    cand3 = materialize(cand3)
    on_cluster = shuffle_joined(pairs.join(ab, ["item_a", "item_b"], "left_semi"))
    ext = (on_cluster.join(cand3, ["item_a", "item_b"])
           .join(shuffle_joined(kept.select("cluster_id", F.col("item").alias("item_c"))),
                 ["cluster_id", "item_c"], "left_semi"))
    c3 = (ext.groupBy("item_a", "item_b", "item_c").agg(F.count(F.lit(1)).alias("n_clusters"))
          .filter(F.col("n_clusters") >= min_support))
    out = (c1.select(F.array("item").alias("items"), "n_clusters")
           .unionByName(c2.select(F.array("item_a", "item_b").alias("items"), "n_clusters"))
           .unionByName(c3.select(F.array("item_a", "item_b", "item_c").alias("items"), "n_clusters")))
    return out.select("items", F.size("items").alias("size"), "n_clusters",
                      (F.col("n_clusters") / F.lit(n_all)).cast("double").alias("support"))
