"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libvault.session import remove_scratch, saved, scratch_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every greater neighbour of a vertex to the vertex's least neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its lesser neighbours to the least of them (u > v on input)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(least, "u").filter(F.col("v") != F.col("m"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(id, label) for every vertex that has an edge and is not its component's least id.

    ``edges`` has columns ``a`` and ``b``. Alternating large-star and small-star
    steps turn each component into a star around its least vertex. Distances
    shrink by halves, so a chain of a thousand vertices settles in about ten
    rounds; the loop ends when a round changes nothing, with no limit on rounds.
    Every round is written to the work folder, where it survives lost executors.
    """
    spark = edges.sparkSession
    current = (edges.filter(F.col("a") != F.col("b"))
               .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    path = scratch_path(spark, "links")
    current, seen = saved(current, "links", path), None
    while True:
        mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark[0] == 0 or mark == seen:
            return current.select(F.col("u").alias("id"), F.col("v").alias("label"))
        seen, old, path = mark, path, scratch_path(spark, "links")
        current = saved(_small_star(_large_star(current)), "links", path)
        remove_scratch(spark, old)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex (column ``id``) with the least vertex id of its component."""
    stars = component_stars(edges)
    return (vertices.select("id").join(stars, "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))
