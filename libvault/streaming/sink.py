"""A versioned upsert sink for streaming results.

Each micro-batch writes the rows of the keys it changed into its own folder
``batch_id=<n>``, overwriting that folder. A replayed batch after a failure
therefore replaces its own output instead of adding to it, and the current
table is, per key, the rows of the newest batch that touched the key. A key
whose newest rows are all tombstones (a null ``pos`` or marker) has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Processors of keyed state need RocksDB. Spark refuses one stateful step after another because
# rows behind a watermark might get lost; the streams here have no watermark, so none can.
_KEYED_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
# One aggregation may follow another only in append mode, which needs a watermark. In update mode
# the second one gets a group again whenever it changes, so it must tell old rows from new ones.
_CHAINED_STATE = _KEYED_STATE | {"spark.sql.streaming.unsupportedOperationCheck": "false"}


@contextmanager
def keyed_state(spark: SparkSession, settings: dict[str, str] = _KEYED_STATE) -> Iterator[None]:
    """Settings for streams with keyed state and no watermark; afterwards the session has its own again."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def chained_state(spark: SparkSession):
    """As :func:`keyed_state`, for an aggregation of what another aggregation sends on."""
    return keyed_state(spark, _CHAINED_STATE)


class VersionedUpsert:
    """``foreachBatch`` function that stores each batch's changed rows."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def read_current(spark: SparkSession, path: str, schema: str, keys: list[str],
                 tombstone: str | None = None) -> DataFrame:
    """The current rows: per key, those of the newest batch that wrote the key."""
    versions = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    newest = versions.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    current = versions.join(newest, keys + ["batch_id"], "left_semi").drop("batch_id")
    if tombstone:
        current = current.filter(F.col(tombstone).isNotNull())
    return current


def run_available(query_builder, checkpoint: str, timeout_s: float | None = None) -> None:
    """Run a stream until all available input is processed, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
