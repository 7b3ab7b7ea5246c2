"""Reading the fleet tables with declared schemas.

Each input is one Parquet table (a file or a folder of files) named after the
table. Declaring the schema keeps text such as `007` as text and lets a
projection prune columns down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "compute_clusters": "cluster_id string, cluster_name string, state string, created_at timestamp",
    "library_status_docs": ("fetch_id bigint, cluster_id string, fetched_at timestamp, "
                            "ingested_at timestamp, payload string"),
    "backup_manifests": ("manifest_path string, cluster_dir string, snapshot_date date, "
                         "cluster_id string, cluster_name string, payload string, "
                         "written_at timestamp"),
    "storage_objects": "uri string, size_bytes bigint, content_hash string, modified_at timestamp",
    "restore_requests": ("request_id bigint, requested_at timestamp, source_cluster string, "
                         "target_cluster string, import_date string"),
    "manual_specs": ("request_id bigint, submitted_at timestamp, target_cluster string, pos int, "
                     "raw_key string, raw_value string"),
    "install_polls": ("poll_id bigint, rollout_id bigint, cluster_id string, poll_ts timestamp, "
                      "received_at timestamp, statuses array<string>"),
    "poll_baselines": "rollout_id bigint, cluster_id string, baseline bigint, taken_at timestamp",
    "export_audit": ("unique_identifier string, record_timestamp timestamp, source_cluster string, "
                     "target_cluster string, export_date date, path string, type string, "
                     "message string, load_id timestamp, action string"),
    "import_audit": ("unique_identifier string, record_timestamp timestamp, source_cluster string, "
                     "target_cluster string, import_date date, path string, type string, "
                     "message string, load_id timestamp, action string"),
    "copy_outcomes": ("outcome_id bigint, load_id timestamp, cluster_id string, cluster_name string, pos int, "
                      "src string, dst string, outcome string, error string, finished_at timestamp"),
}
SCHEMAS["copy_audit"] = SCHEMAS["export_audit"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of newly arriving Parquet files."""
    return stream_parquet(spark, table_path(tables_dir, name), SCHEMAS[name], max_files_per_trigger)


def stream_parquet(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table. A table stored as a single file is streamed from
    its folder with a file-name filter, since the file source lists folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
