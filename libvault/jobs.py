"""Ready-to-run jobs: each reads the fleet tables from a folder and returns a result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per input (``compute_clusters.parquet``, ``library_status_docs.parquet``,
...), and returns a DataFrame without collecting it. Jobs that write (copies,
manifests, logs, streams) put their output under the session's work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from libvault import BACKUP_ROOT
from libvault.operators import audit, backup, inventory, progress, restore
from libvault.sources import status_docs
from libvault.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Status responses and the current fleet inventory.

def ingest_status_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from libvault.sources.ingest import ingest_status_docs as run
    return run(spark, _t(spark, tables_dir, "library_status_docs"))


def quarantine_status_docs(spark, tables_dir):
    return status_docs.quarantine_status_docs(_t(spark, tables_dir, "library_status_docs"))


def failed_libraries(spark, tables_dir):
    return inventory.failed_libraries(_t(spark, tables_dir, "library_status_docs"))


def latest_status_per_cluster(spark, tables_dir):
    return inventory.latest_status_per_cluster(_t(spark, tables_dir, "library_status_docs"),
                                               _t(spark, tables_dir, "compute_clusters"))


def fleet_library_inventory(spark, tables_dir):
    return inventory.fleet_library_inventory(_t(spark, tables_dir, "library_status_docs"))


def status_mix_by_type(spark, tables_dir):
    return inventory.status_mix_by_type(_t(spark, tables_dir, "library_status_docs"))


def scheme_breakdown(spark, tables_dir):
    return inventory.scheme_breakdown(_t(spark, tables_dir, "library_status_docs"))


def duplicate_libraries_on_cluster(spark, tables_dir):
    return inventory.duplicate_libraries_on_cluster(_t(spark, tables_dir, "library_status_docs"))


def failing_libraries_ranking(spark, tables_dir):
    return inventory.failing_libraries_ranking(_t(spark, tables_dir, "library_status_docs"))


def failure_reason_summary(spark, tables_dir):
    return inventory.failure_reason_summary(_t(spark, tables_dir, "library_status_docs"))


def missing_source_files(spark, tables_dir):
    return inventory.missing_source_files(_t(spark, tables_dir, "library_status_docs"),
                                          _t(spark, tables_dir, "storage_objects"))


def library_version_drift(spark, tables_dir):
    return inventory.library_version_drift(_t(spark, tables_dir, "library_status_docs"))


# Saved manifests and backups.

def flatten_manifests(spark, tables_dir):
    return backup.flatten_manifests(_t(spark, tables_dir, "backup_manifests"))


def classify_libraries(spark, tables_dir):
    return backup.classify_libraries(_t(spark, tables_dir, "backup_manifests"))


def plan_export(spark, tables_dir):
    return backup.plan_export(_t(spark, tables_dir, "backup_manifests"), BACKUP_ROOT)


def backup_verification(spark, tables_dir):
    return backup.backup_verification(_t(spark, tables_dir, "backup_manifests"),
                                      _t(spark, tables_dir, "storage_objects"))


def backup_bytes_by_snapshot(spark, tables_dir):
    return backup.backup_bytes_by_snapshot(_t(spark, tables_dir, "backup_manifests"),
                                           _t(spark, tables_dir, "storage_objects"))


def orphan_backup_files(spark, tables_dir):
    return backup.orphan_backup_files(_t(spark, tables_dir, "backup_manifests"),
                                      _t(spark, tables_dir, "storage_objects"))


def duplicate_artifact_content(spark, tables_dir):
    return backup.duplicate_artifact_content(_t(spark, tables_dir, "storage_objects"))


def snapshot_retention_plan(spark, tables_dir):
    return backup.snapshot_retention_plan(_t(spark, tables_dir, "backup_manifests"),
                                          _t(spark, tables_dir, "restore_requests"))


def clusters_without_backup(spark, tables_dir):
    return backup.clusters_without_backup(_t(spark, tables_dir, "compute_clusters"),
                                          _t(spark, tables_dir, "backup_manifests"))


def snapshot_catalog(spark, tables_dir):
    return backup.snapshot_catalog(_t(spark, tables_dir, "backup_manifests"))


def shared_folder_conflicts(spark, tables_dir):
    return backup.shared_folder_conflicts(_t(spark, tables_dir, "compute_clusters"))


def unsafe_cluster_dirs(spark, tables_dir):
    return backup.unsafe_cluster_dirs(_t(spark, tables_dir, "compute_clusters"))


def cluster_rename_tracking(spark, tables_dir):
    return backup.cluster_rename_tracking(_t(spark, tables_dir, "backup_manifests"),
                                          _t(spark, tables_dir, "compute_clusters"))


def quarantine_manifests(spark, tables_dir):
    return backup.quarantine_manifests(_t(spark, tables_dir, "backup_manifests"))


def snapshot_diff(spark, tables_dir):
    return backup.snapshot_diff(_t(spark, tables_dir, "backup_manifests"))


# Restore planning and install requests.

def plan_restore(spark, tables_dir):
    return restore.plan_restore(_t(spark, tables_dir, "backup_manifests"), BACKUP_ROOT)


def plan_restore_legacy(spark, tables_dir):
    return restore.plan_restore_legacy(_t(spark, tables_dir, "backup_manifests"), "/lib-backups")


def normalize_specs(spark, tables_dir):
    return restore.normalize_specs(_t(spark, tables_dir, "manual_specs"))


def spec_validation(spark, tables_dir):
    return restore.spec_validation(_t(spark, tables_dir, "manual_specs"))


def select_clusters(spark, tables_dir):
    return restore.select_clusters(_t(spark, tables_dir, "restore_requests"),
                                   _t(spark, tables_dir, "compute_clusters"))


def select_snapshot(spark, tables_dir):
    return restore.select_snapshot(_t(spark, tables_dir, "restore_requests"),
                                   _t(spark, tables_dir, "backup_manifests"))


def restore_readiness(spark, tables_dir):
    return restore.restore_readiness(_t(spark, tables_dir, "restore_requests"),
                                     _t(spark, tables_dir, "backup_manifests"),
                                     _t(spark, tables_dir, "compute_clusters"),
                                     _t(spark, tables_dir, "storage_objects"))


def cluster_library_diff(spark, tables_dir):
    return restore.cluster_library_diff(_t(spark, tables_dir, "restore_requests"),
                                        _t(spark, tables_dir, "backup_manifests"),
                                        _t(spark, tables_dir, "compute_clusters"),
                                        _t(spark, tables_dir, "library_status_docs"))


def target_conflicts(spark, tables_dir):
    return restore.target_conflicts(_t(spark, tables_dir, "restore_requests"),
                                    _t(spark, tables_dir, "manual_specs"))


# Install progress.

def dedupe_polls(spark, tables_dir):
    return progress.dedupe_polls(_t(spark, tables_dir, "install_polls"))


def install_progress(spark, tables_dir):
    return progress.install_progress(_t(spark, tables_dir, "install_polls"),
                                     _t(spark, tables_dir, "poll_baselines")).drop("size")


def rollout_summary(spark, tables_dir):
    return progress.rollout_summary(_t(spark, tables_dir, "install_polls"),
                                    _t(spark, tables_dir, "poll_baselines"),
                                    _t(spark, tables_dir, "restore_requests"),
                                    _t(spark, tables_dir, "manual_specs"))


def stalled_rollouts(spark, tables_dir):
    return progress.stalled_rollouts(_t(spark, tables_dir, "install_polls"),
                                     _t(spark, tables_dir, "poll_baselines"))


def late_poll_report(spark, tables_dir):
    return progress.late_poll_report(_t(spark, tables_dir, "install_polls"))


def baseline_drift(spark, tables_dir):
    return progress.baseline_drift(_t(spark, tables_dir, "install_polls"),
                                   _t(spark, tables_dir, "poll_baselines"))


def install_duration_percentiles(spark, tables_dir):
    return progress.install_duration_percentiles(_t(spark, tables_dir, "install_polls"),
                                                 _t(spark, tables_dir, "poll_baselines"),
                                                 _t(spark, tables_dir, "restore_requests"),
                                                 _t(spark, tables_dir, "manual_specs"))


# Audit logs.

def export_log_rows(spark, tables_dir):
    return audit.export_log_rows(_t(spark, tables_dir, "export_audit"))


def import_log_rows(spark, tables_dir):
    return audit.import_log_rows(_t(spark, tables_dir, "import_audit"))


def audit_run_summary(spark, tables_dir):
    return audit.audit_run_summary(_t(spark, tables_dir, "export_audit"),
                                   _t(spark, tables_dir, "import_audit"))


def audit_duplicate_rows(spark, tables_dir):
    return audit.audit_duplicate_rows(_t(spark, tables_dir, "export_audit"),
                                      _t(spark, tables_dir, "import_audit"))


def export_history_by_cluster(spark, tables_dir):
    return audit.export_history_by_cluster(_t(spark, tables_dir, "export_audit"))


def audit_reconciliation(spark, tables_dir):
    return audit.audit_reconciliation(_t(spark, tables_dir, "export_audit"),
                                      _t(spark, tables_dir, "storage_objects"))


def import_outcome_from_audit(spark, tables_dir):
    return audit.import_outcome_from_audit(_t(spark, tables_dir, "import_audit"))


def append_audit_log(spark, tables_dir):
    """Append both logs to fresh tables and return the export log read back."""
    from libvault.session import scratch_path
    export_loc = scratch_path(spark, "export_log")
    import_loc = scratch_path(spark, "import_log")
    audit.append_audit_log(_t(spark, tables_dir, "export_audit"), export_loc, "export")
    audit.append_audit_log(_t(spark, tables_dir, "import_audit"), import_loc, "import")
    return audit.read_audit_log(spark, export_loc, "export")


# Saved manifests, round trip.

def write_read_manifests(spark, tables_dir):
    """Save readable manifests in the partitioned layout and load them back."""
    from libvault.session import scratch_path
    from libvault.sources.manifests import manifest_rows, read_manifests, write_manifests
    path = scratch_path(spark, "manifests")
    write_manifests(_t(spark, tables_dir, "backup_manifests"), path)
    return manifest_rows(read_manifests(spark, path))


def manifest_file_layout(spark, tables_dir):
    """Save readable manifests as one file per folder and date, and load them from the files."""
    from libvault.session import scratch_path
    from libvault.sources.manifests import manifest_file_layout as run
    return run(_t(spark, tables_dir, "backup_manifests"), scratch_path(spark, "manifest-files"),
               scratch_path(spark, "refused-manifests"))


# Pipelines.

def restore_snapshot(spark, tables_dir):
    """Install requests for every restore request; IMPORT rows go to a new import log."""
    from libvault.plans.restore import restore_snapshot as run
    from libvault.session import scratch_path
    return run(_t(spark, tables_dir, "restore_requests"), _t(spark, tables_dir, "backup_manifests"),
               _t(spark, tables_dir, "compute_clusters"),
               polls=_t(spark, tables_dir, "install_polls"),
               baselines=_t(spark, tables_dir, "poll_baselines"),
               import_log=scratch_path(spark, "import_log"))


def install_from_specs(spark, tables_dir):
    """Install requests for every hand-written list; IMPORT rows go to a new import log."""
    from libvault.plans.restore import install_from_specs as run
    from libvault.session import scratch_path
    return run(_t(spark, tables_dir, "manual_specs"), _t(spark, tables_dir, "compute_clusters"),
               polls=_t(spark, tables_dir, "install_polls"),
               baselines=_t(spark, tables_dir, "poll_baselines"),
               import_log=scratch_path(spark, "import_log"))


def export_plan_only(spark, tables_dir):
    """Export for the newest run date without moving bytes: outcomes follow the listing."""
    from libvault.plans.export import export_snapshot as run
    return run(_t(spark, tables_dir, "compute_clusters"), _t(spark, tables_dir, "library_status_docs"),
               _t(spark, tables_dir, "storage_objects"))


def export_events(spark, tables_dir, run_date: str = "2026-11-30"):
    """The ordered audit messages of an export of every listed cluster (nothing is written)."""
    from libvault.plans.export import ExportRun
    run = ExportRun(_t(spark, tables_dir, "compute_clusters"),
                    _t(spark, tables_dir, "library_status_docs"),
                    _t(spark, tables_dir, "storage_objects"), BACKUP_ROOT, run_date, None)
    return run.events(run.outcomes()).select("seq", "message")


def import_events(spark, tables_dir):
    """The ordered audit messages of all restore and manual install runs."""
    from libvault.operators.common import with_sequence
    from libvault.operators.events import ORDER, import_events as events
    from libvault.plans.restore import manual_run, poll_counts, restore_run
    from libvault.session import materialize
    manifests = _t(spark, tables_dir, "backup_manifests")
    clusters = _t(spark, tables_dir, "compute_clusters")
    st = materialize(restore.restore_requests_status(_t(spark, tables_dir, "restore_requests"),
                                                     manifests, clusters))
    who, plan = restore_run(st, manifests, BACKUP_ROOT)
    manual = manual_run(restore.build_install_requests(_t(spark, tables_dir, "manual_specs"), clusters))
    served = st.filter("status = 'ok'").select("request_id").unionByName(manual.select("request_id"))
    counts = poll_counts(served, _t(spark, tables_dir, "install_polls"),
                         _t(spark, tables_dir, "poll_baselines"))
    ev = with_sequence(events(who.unionByName(manual), plan, counts), ORDER)
    return ev.selectExpr("seq", "o_group request_id", "source_cluster", "target_cluster", "message")


# Streams.

def _stream_paths(spark, name):
    from libvault.session import scratch_path
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_install_progress(spark, tables_dir):
    """Per-rollout install completion, computed by a stream over the polls."""
    from libvault.session import scratch_path
    from libvault.sources.tables import stream_table
    from libvault.streaming.progress import run_progress_stream
    return run_progress_stream(spark, stream_table(spark, tables_dir, "install_polls"),
                               _t(spark, tables_dir, "poll_baselines"),
                               scratch_path(spark, "install_progress_stream"))


def progress_per_minute(spark, tables_dir):
    """One-minute install activity per target cluster, computed by a stream."""
    from libvault.session import scratch_path
    from libvault.sources.tables import stream_table
    from libvault.streaming.progress import run_minute_stream
    return run_minute_stream(spark, stream_table(spark, tables_dir, "install_polls"),
                             scratch_path(spark, "progress_per_minute"))


def stream_rollout_alerts(spark, tables_dir):
    """First failing poll per rollout, raised by a stream over the polls."""
    from libvault.session import scratch_path
    from libvault.sources.tables import stream_table
    from libvault.streaming.progress import run_alert_stream
    return run_alert_stream(spark, stream_table(spark, tables_dir, "install_polls"),
                            scratch_path(spark, "rollout_alerts"))


def stream_current_inventory(spark, tables_dir):
    """Each cluster's current library list, upserted by a stream over status responses."""
    from libvault.sources.tables import stream_table
    from libvault.streaming.inventory import run_inventory_stream
    out, ck = _stream_paths(spark, "current_inventory")
    return run_inventory_stream(spark, stream_table(spark, tables_dir, "library_status_docs"), out, ck)


def continuous_backup(spark, tables_dir):
    """One snapshot per cluster and day, kept by a stream over status responses, with files newly needed."""
    from libvault.session import scratch_path
    from libvault.sources.tables import stream_table
    from libvault.streaming.backup import run_backup_stream
    return run_backup_stream(spark, stream_table(spark, tables_dir, "library_status_docs"),
                             scratch_path(spark, "continuous-backup"))


# Fleet analytics.

def library_presence_history(spark, tables_dir):
    """Presence intervals merged into a new history table, read back."""
    from libvault.operators.history import merge_presence_history
    from libvault.session import scratch_path
    base = scratch_path(spark, "presence")
    return merge_presence_history(spark, _t(spark, tables_dir, "library_status_docs"),
                                  f"{base}/fetch_log", f"{base}/history")


def approx_distinct_libraries(spark, tables_dir):
    from libvault.operators.sketches import approx_distinct_libraries as run
    return run(_t(spark, tables_dir, "library_status_docs"))


def heavy_hitter_libraries(spark, tables_dir):
    from libvault.operators.sketches import heavy_hitter_libraries as run
    return run(_t(spark, tables_dir, "library_status_docs"))


def identical_library_sets(spark, tables_dir):
    from libvault.operators.sets import identical_library_sets as run
    return run(_t(spark, tables_dir, "library_status_docs"))


def similar_cluster_pairs(spark, tables_dir):
    from libvault.operators.sets import similar_cluster_pairs as run
    return run(_t(spark, tables_dir, "library_status_docs"))


def cluster_library_groups(spark, tables_dir):
    from libvault.operators.sets import cluster_library_groups as run
    return run(_t(spark, tables_dir, "library_status_docs"))


def library_cooccurrence(spark, tables_dir):
    from libvault.operators.sets import library_cooccurrence as run
    return run(_t(spark, tables_dir, "library_status_docs"))


def frequent_library_sets(spark, tables_dir):
    from libvault.operators.sets import frequent_library_sets as run
    return run(_t(spark, tables_dir, "library_status_docs"))


def cluster_profile_clustering(spark, tables_dir):
    from libvault.operators.models import cluster_profile_clustering as run
    return run(_t(spark, tables_dir, "library_status_docs"))


def install_failure_model(spark, tables_dir):
    from libvault.operators.models import install_failure_model as run
    return run(_t(spark, tables_dir, "library_status_docs"))


def completion_time_forecast(spark, tables_dir):
    from libvault.operators.models import completion_time_forecast as run
    counted = progress.counted_polls(_t(spark, tables_dir, "install_polls"))
    return run(rollout_summary(spark, tables_dir),
               progress.rollout_baselines(counted, _t(spark, tables_dir, "poll_baselines")))


def canary_sample(spark, tables_dir):
    from libvault.operators.models import canary_sample as run
    return run(_t(spark, tables_dir, "compute_clusters"))


def restore_copy_coverage(spark, tables_dir):
    return restore.restore_copy_coverage(_t(spark, tables_dir, "restore_requests"),
                                         _t(spark, tables_dir, "backup_manifests"),
                                         _t(spark, tables_dir, "compute_clusters"),
                                         _t(spark, tables_dir, "export_audit"))


# Recovery and repair.

def recover_fleet(spark, tables_dir):
    """Rebuild every cluster from its newest readable backup; lost libraries go to a table of their own."""
    from libvault.operators.recovery import recover_fleet as run
    from libvault.session import scratch_path
    return run(_t(spark, tables_dir, "compute_clusters"), _t(spark, tables_dir, "backup_manifests"),
               _t(spark, tables_dir, "storage_objects"), scratch_path(spark, "lost-libraries"))


def install_preflight(spark, tables_dir):
    from libvault.operators.recovery import install_preflight as run
    return run(_t(spark, tables_dir, "manual_specs"), _t(spark, tables_dir, "compute_clusters"),
               _t(spark, tables_dir, "library_status_docs"))


def audit_rebuild_from_outcomes(spark, tables_dir):
    """Compare logged copies with persisted outcomes; missing log rows go to a table of their own."""
    from libvault.operators.audit_repair import audit_rebuild_from_outcomes as run
    from libvault.session import scratch_path
    return run(_t(spark, tables_dir, "copy_outcomes"), _t(spark, tables_dir, "copy_audit"),
               scratch_path(spark, "missing-log-rows"))


def restore_postmortem(spark, tables_dir):
    from libvault.operators.audit_repair import restore_postmortem as run
    return run(_t(spark, tables_dir, "import_audit"), _t(spark, tables_dir, "copy_outcomes"))
