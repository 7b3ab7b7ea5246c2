"""A dated backup history, kept current as status responses stream in.

Each cluster keeps one entry per day in Spark's keyed state: the day's newest response and the
files it lists. A response changes its own day, and which files later days need newly; only
entries of its own cluster are read. The history is the same in any order of arrival.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from libvault import BACKUP_ROOT
from libvault.functions.docs import is_valid_json, library_statuses, statuses_length
from libvault.functions.paths import backup_path, is_file_value
from libvault.operators.common import not_failed
from libvault.session import ship_package
from libvault.sources.manifests import write_manifest_files
from libvault.sources.status_docs import payload_problem
from libvault.streaming.sink import VersionedUpsert, keyed_state, read_current, run_available

SNAPSHOT = ("cluster_id string, snapshot_date date, fetch_id bigint, n_libraries bigint, n_files bigint, "
            "n_new_files bigint")
_CHANGED = f"{SNAPSHOT}, new_files array<string>, payload string"
_DAY = "fetched bigint, fetch_id bigint, n_libraries bigint, files array<string>"
_COPY = "cluster_id string, snapshot_date date, src string, dst string"


def new_files(days: dict) -> dict:
    """Per day, in order, the files that no earlier day lists."""
    seen: set[str] = set()
    out = {}
    for day in sorted(days):
        out[day] = [f for f in days[day][-1] if f not in seen]
        seen.update(out[day])
    return out


def listed_files(docs: DataFrame) -> DataFrame:
    """Each readable response that lists something, with its day and its distinct file libraries."""
    def text(entry):
        value = F.get(F.map_values(entry["library"]), 0)
        is_string = F.substring(F.to_json(value), 1, 1) == '"'
        return F.when(is_string & not_failed(entry["status"]) & is_file_value(value.cast("string")), value.cast("string"))

    files = F.array_compact(F.transform(library_statuses(F.col("payload")), text))
    rows = docs.filter(is_valid_json(F.col("payload"))).withColumn("n_libraries", statuses_length(F.col("payload")))
    return rows.filter("n_libraries > 0").select(
        "cluster_id", F.to_date("fetched_at").alias("snapshot_date"), F.unix_micros("fetched_at").alias("fetched"),
        "fetch_id", F.col("n_libraries").cast("bigint").alias("n_libraries"), F.array_distinct(files).alias("files"), "payload")


class SnapshotDays(StatefulProcessor):
    """Keeps a cluster's days and sends those on whose snapshot or newly needed files changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "snapshot_date date", _DAY)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        newest: dict = {}
        for row in rows:
            best = newest.get(row.snapshot_date)
            if best is None or (row.fetched, row.fetch_id) > (best.fetched, best.fetch_id):
                newest[row.snapshot_date] = row
        known = {day[0]: tuple(entry) for day, entry in self.days.iterator()}
        newest = {day: row for day, row in newest.items()
                  if day not in known or (row.fetched, row.fetch_id) > known[day][:2]}
        if not newest:
            return
        days = known | {day: (r.fetched, r.fetch_id, r.n_libraries, list(r.files)) for day, r in newest.items()}
        before = new_files(known)
        for day, new in new_files(days).items():
            if day in newest:
                self.days.updateValue((day,), days[day])
            elif new == before[day]:
                continue
            _, fetch_id, n_libraries, files = days[day]
            yield Row(cluster_id=key[0], snapshot_date=day, fetch_id=fetch_id, n_libraries=n_libraries,
                      n_files=len(files), n_new_files=len(new), new_files=new,
                      payload=newest[day].payload if day in newest else None)

    def close(self) -> None:
        pass


class BackupUpsert:
    """Saves what a batch changed: history rows, whole documents as manifests, and files to copy.

    All three replace what the same batch wrote before, so a repeated batch does no harm.
    """

    def __init__(self, work: str, root: str):
        self.work, self.root = work, root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        VersionedUpsert(f"{self.work}/history")(batch.drop("new_files", "payload"), batch_id)
        write_manifest_files(batch.filter("payload is not null").select(
            "cluster_id", F.col("cluster_id").alias("cluster_name"), F.col("cluster_id").alias("cluster_dir"),
            "snapshot_date", "payload"), f"{self.work}/manifests")
        plan = batch.select("cluster_id", "snapshot_date", F.explode_outer("new_files").alias("src"))
        VersionedUpsert(f"{self.work}/copy_plan")(plan.withColumn("dst", backup_path(
            self.root, F.col("cluster_id"), F.col("snapshot_date"), F.col("src"))), batch_id)
        batch.unpersist()


def run_backup_stream(spark: SparkSession, docs: DataFrame, work: str, root: str = BACKUP_ROOT) -> DataFrame:
    """Bring the backup history under ``work`` up to date with all responses that have arrived.

    One row per cluster and day with a readable, non-empty response: the newest one, how many
    libraries and distinct files it lists, and how many of the files no earlier day had.
    Also kept under ``work``: `manifests`, one file per cluster and day with the whole
    document; `copy_plan` (see :func:`read_copy_plan`); and `quarantine`, the unreadable
    responses with the reason. Each run goes on where the last one stopped.
    """
    ship_package(spark)
    reason = payload_problem(F.col("payload"))
    bad = docs.select("fetch_id", "cluster_id", "fetched_at", reason.alias("reason")).filter("reason is not null")
    run_available(bad.writeStream.format("parquet").option("path", f"{work}/quarantine"), f"{work}/quarantine-checkpoint")
    with keyed_state(spark):
        changed = listed_files(docs).groupBy("cluster_id").transformWithState(SnapshotDays(), _CHANGED, "update", "None")
        query = changed.writeStream.outputMode("update").foreachBatch(BackupUpsert(work, root))
        run_available(query, f"{work}/checkpoint")
    return read_current(spark, f"{work}/history", SNAPSHOT, ["cluster_id", "snapshot_date"])


def read_copy_plan(spark: SparkSession, work: str) -> DataFrame:
    """The files that each snapshot newly needs copied, and where each copy goes."""
    return read_current(spark, f"{work}/copy_plan", _COPY, ["cluster_id", "snapshot_date"], tombstone="src")
