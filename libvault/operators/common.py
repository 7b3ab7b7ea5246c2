"""Small shared building blocks for the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_failed(status: Column) -> Column:
    """Status, lower-cased, is not `failed` (a null status is not a failure)."""
    return F.coalesce(F.lower(status) != F.lit("failed"), F.lit(True))


def is_failed(status: Column) -> Column:
    return F.coalesce(F.lower(status) == F.lit("failed"), F.lit(False))


def whole_seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def strict_date(text: Column) -> Column:
    """A date written exactly as `yyyy-MM-dd` naming a real day, else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def later_differs(df: DataFrame, group: list[str], order: str, value: str,
                  flag: str = "shadowed", among: Column | None = None) -> DataFrame:
    """Flag rows for which a later row (greater ``order``) of the same group has
    a different ``value``. Only rows where ``among`` holds take part."""
    from pyspark.sql import Window
    w = (Window.partitionBy(*group).orderBy(F.col(order))
         .rowsBetween(1, Window.unboundedFollowing))
    cand = F.col(value) if among is None else F.when(among, F.col(value))
    later_min = F.min(cand).over(w)
    later_max = F.max(cand).over(w)
    differs = F.coalesce((later_min != F.col(value)) | (later_max != F.col(value)), F.lit(False))
    if among is not None:
        differs = among & differs
    return df.withColumn(flag, differs)


def with_sequence(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without moving them through one task.

    Rows are range-partitioned and sorted, so partition ``i`` holds the
    ``i``-th slice of the order and ``monotonically_increasing_id`` carries
    the partition index in its upper bits. The numbered rows are checkpointed
    to fix those ids; the per-partition counts (one row per partition, a
    bounded table) give each partition's offset.
    """
    from pyspark.sql import Window
    from libvault.session import work_dir
    work_dir(df.sparkSession)
    low_bits = (1 << 33) - 1
    ids = (df.repartitionByRange(*order).sortWithinPartitions(*order)
           .withColumn("_mid", F.monotonically_increasing_id())
           .withColumn("_part", F.shiftright("_mid", 33))).checkpoint()
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = ids.join(F.broadcast(offsets), "_part")
    return (out.withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(low_bits)))
            .drop("_mid", "_part", "_off"))
