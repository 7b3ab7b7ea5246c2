"""Restore and manual install: many install requests at once, with their audit trail.

A restore request names a source cluster, a snapshot date and a target
cluster. Every request becomes one row: an install request for the target's
id when it can be served, or a status saying why not (`bad_date`,
`no_snapshot`, `unreadable`, `unknown_target`, `ambiguous_target`). One bad
request never stops the others. Hand-written lists follow the same path
without a backup. Progress lines come from the install polls of each
request's rollout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libvault import BACKUP_ROOT
from libvault.operators.audit import append_audit_log, log_rows_from_events
from libvault.operators.common import with_sequence
from libvault.operators.events import ORDER, import_events
from libvault.operators.progress import install_progress
from libvault.operators.restore import (
    build_install_requests,
    install_requests_for,
    plan_restore,
    restore_requests_status,
)
from libvault.session import materialize


PLAN_SCHEMA = ("request_id bigint, pos int, lib_type string, from_backup boolean, "
               "restore_json string, restored string")
PROGRESS_SCHEMA = ("rollout_id bigint, poll_id bigint, poll_ts timestamp, installed bigint, "
                   "failed bigint, denominator bigint, complete boolean")


def append_import_log(events: DataFrame, import_log: str, run_date: str, table: str | None) -> None:
    """Append events of import runs to the log folder, in order, also under a table name if given."""
    events = with_sequence(events, ORDER)
    load_id = F.date_trunc("second", F.current_timestamp())
    rows = log_rows_from_events(events, "import", load_id, F.lit(run_date).cast("date"),
                                F.current_timestamp())
    append_audit_log(rows, import_log, "import", table=table)


def polls_of(requests: DataFrame, polls: DataFrame) -> DataFrame:
    """The polls of the requests' rollouts.

    Polls are wide once read, so the join looks up the requests' ids instead of sorting the polls.
    """
    wanted = requests.select(F.col("request_id").alias("rollout_id")).hint("shuffle_hash")
    return polls.join(wanted, "rollout_id", "left_semi")


def poll_counts(requests: DataFrame, polls: DataFrame | None, baselines: DataFrame | None) -> DataFrame:
    """The counts at each poll of the requests' rollouts, written once for all later steps."""
    if polls is None:
        return requests.sparkSession.createDataFrame([], PROGRESS_SCHEMA)
    return materialize(install_progress(polls_of(requests, polls), baselines).select(
        *[c.split()[0] for c in PROGRESS_SCHEMA.split(", ")]))


def restore_run(st: DataFrame, manifests: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The log's view of restore requests with a status: who restores what to where, and each library's source."""
    who = st.select("request_id", "source_cluster", "target_cluster", F.col("snapshot_date").alias("import_date"))
    ok = st.filter(F.col("status") == "ok").select("request_id", "manifest_path")
    used = manifests.join(ok.select("manifest_path").distinct(), "manifest_path", "left_semi")
    return who, plan_restore(used, root, keep_paths=True).join(ok, "manifest_path")


def manual_run(install_requests: DataFrame) -> DataFrame:
    """The log's view of hand-written install requests: they have no source and no snapshot date."""
    return install_requests.select("request_id", F.lit(None).cast("string").alias("source_cluster"),
                                   "target_cluster", F.lit(None).cast("date").alias("import_date"))


def restore_snapshot(requests: DataFrame, manifests: DataFrame, clusters: DataFrame, *,
                     root: str = BACKUP_ROOT, polls: DataFrame | None = None,
                     baselines: DataFrame | None = None, import_log: str | None = None,
                     log_table: str | None = None, run_date: str = "2026-11-30") -> DataFrame:
    """One install request (or failure status) per restore request.

    The per-request status (one row per request) is materialised once and
    shared by the requests and the audit trail; only manifests of servable
    requests are parsed, and only polls of those requests' rollouts counted.
    The trail goes to the folder ``import_log``, and is also registered as
    ``log_table`` if a name is given.
    """
    st = materialize(restore_requests_status(requests, manifests, clusters))
    result = install_requests_for(st, manifests, root)
    if import_log:
        who, plan = restore_run(st, manifests, root)
        served = st.filter(F.col("status") == "ok")
        events = import_events(who, plan, poll_counts(served, polls, baselines))
        append_import_log(events, import_log, run_date, log_table)
    return result


def install_from_specs(specs: DataFrame, clusters: DataFrame, *,
                       polls: DataFrame | None = None, baselines: DataFrame | None = None,
                       import_log: str | None = None, log_table: str | None = None,
                       run_date: str = "2026-11-30") -> DataFrame:
    """Normalize hand-written lists and address each to its target's id."""
    result = build_install_requests(specs, clusters)
    if import_log:
        result = materialize(result)
        plan = specs.sparkSession.createDataFrame([], PLAN_SCHEMA)
        events = import_events(manual_run(result), plan, poll_counts(result, polls, baselines))
        append_import_log(events, import_log, run_date, log_table)
    return result
