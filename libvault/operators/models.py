"""Learned estimates: install failure risk, rollout duration and cluster profiles.

Models are fitted with Spark ML on features built by column expressions.
Train and held-out rows are split by a hash of the cluster or rollout, so the
split is the same on every run and no cluster's rows leak between them. Each
job returns its held-out predictions, so quality can be measured directly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import FeatureHasher, HashingTF, IDF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libvault.operators.inventory import uri_scheme
from libvault.operators.sets import cluster_sets
from libvault.session import materialize
from libvault.sources.status_docs import flatten_statuses


def _held_out(key, share: float = 0.2):
    """A deterministic test-set flag from a hash of ``key``."""
    return (F.abs(F.xxhash64(key, F.lit(7))) % 1000) < int(share * 1000)


def library_features(entries: DataFrame) -> DataFrame:
    """Type, scheme, repository host and package name of each library entry."""
    v = F.try_parse_json(F.col("lib_value"))
    coords = F.try_variant_get(v, "$.coordinates", "string")
    package = F.try_variant_get(v, "$.package", "string")
    repo = F.try_variant_get(v, "$.repo", "string")
    name = (F.when(F.col("is_string"), F.regexp_replace(
        F.substring_index(F.col("lib_value"), "/", -1), r"[-_][0-9][0-9A-Za-z.\-_]*$", ""))
        .when(coords.isNotNull(), F.regexp_extract(coords, r"^([^:]*:[^:]*)", 1))
        .when(package.isNotNull(), F.lower(F.regexp_extract(package, r"^([^=<>~! ]*)", 1))))
    return entries.select(
        "*",
        F.coalesce("lib_type", F.lit("(none)")).alias("f_type"),
        F.when(F.col("is_string"), uri_scheme(F.col("lib_value"))).otherwise(F.lit("(object)"))
        .alias("f_scheme"),
        F.coalesce(F.regexp_extract(repo, r"^[a-z]+://([^/]+)", 1), F.lit("(default)")).alias("f_repo"),
        F.coalesce(name, F.lit("(none)")).alias("f_package"))


def install_failure_model(docs: DataFrame, max_iter: int = 50, reg: float = 0.3) -> DataFrame:
    """Fit P(failed) on installed/failed entries; return held-out predictions."""
    e = flatten_statuses(docs.select("cluster_id", "fetch_id", "payload"))
    e = e.filter(F.lower("status").isin("installed", "failed") & F.col("lib_type").isNotNull())
    e = library_features(e).withColumn("label", (F.lower("status") == "failed").cast("double"))
    e = materialize(e.withColumn("test", _held_out(F.col("cluster_id"))))
    stages = [FeatureHasher(inputCols=["f_type", "f_scheme", "f_repo", "f_package"],
                            outputCol="features", numFeatures=1 << 12),
              LogisticRegression(maxIter=max_iter, regParam=reg)]
    model = Pipeline(stages=stages).fit(e.filter(~F.col("test")))
    pred = model.transform(e.filter(F.col("test")))
    p_failed = F.get(vector_to_array(F.col("probability")), 1)
    return pred.select("fetch_id", "pos", "cluster_id", "lib_type", "lib_value",
                       F.col("label").cast("int").alias("failed"),
                       p_failed.alias("p_failed"), F.col("prediction").cast("int").alias("predicted"))


def completion_time_forecast(summary: DataFrame, baselines: DataFrame) -> DataFrame:
    """Fit seconds-to-complete from the target's library count and request kind.

    ``summary`` is the rollout summary; ``baselines`` the library count known
    when each rollout began: the recorded one, else the size of its first poll.
    """
    s = summary.filter(F.col("completed_at").isNotNull() & F.col("kind").isin("restore", "manual"))
    b = baselines.select("rollout_id", F.col("baseline").cast("double").alias("n_libraries"))
    s = s.join(b, "rollout_id")
    s = s.withColumn("label", F.col("seconds_to_complete").cast("double"))
    s = materialize(s.withColumn("test", _held_out(F.col("rollout_id"))))
    stages = [StringIndexer(inputCol="kind", outputCol="i_kind", handleInvalid="keep"),
              OneHotEncoder(inputCols=["i_kind"], outputCols=["o_kind"], handleInvalid="keep"),
              VectorAssembler(inputCols=["n_libraries", "o_kind"], outputCol="features",
                              handleInvalid="skip"),
              LinearRegression(regParam=0.1)]
    model = Pipeline(stages=stages).fit(s.filter(~F.col("test")))
    pred = model.transform(s.filter(F.col("test")))
    return pred.select("rollout_id", "kind", "n_libraries", "seconds_to_complete",
                       F.col("prediction").alias("predicted_seconds"))


def cluster_profile_clustering(docs: DataFrame, k: int = 8, seed: int = 5) -> DataFrame:
    """Assign each cluster with a library set to one of ``k`` library-mix profiles.

    Sets become TF-IDF vectors over hashed library items, so common libraries
    weigh less than distinctive ones, and k-means groups similar mixes.
    """
    sets = materialize(cluster_sets(docs))
    tf = HashingTF(inputCol="items", outputCol="tf", numFeatures=1 << 14, binary=True)
    idf = IDF(inputCol="tf", outputCol="features")
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="profile")
    model = Pipeline(stages=[tf, idf, km]).fit(sets)
    out = model.transform(sets)
    sizes = out.groupBy("profile").agg(F.count(F.lit(1)).alias("profile_size"))
    return out.join(sizes, "profile").select("cluster_id", F.col("profile").cast("int"),
                                             F.col("n").alias("n_libraries"), "profile_size")


def canary_sample(clusters: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the clusters of every state, chosen independently.

    Each cluster's draw is a hash of its id and the seed mapped to [0, 1), so
    the sample does not depend on partitioning and is the same on every run.
    """
    u = (F.abs(F.xxhash64("cluster_id", F.lit(seed))) % 1_000_000) / F.lit(1_000_000.0)
    return clusters.filter(u < fraction).select("cluster_id", "cluster_name", "state")
