"""Mending the export log from persisted copy outcomes, and explaining failed restores by them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libvault import BACKUP_ROOT
from libvault.functions.text import rstrip_ws
from libvault.operators.audit import (
    EXPORT_LOG_SCHEMA,
    IMPORT_LOCATION,
    LIBRARY_EXPORT_FAILED,
    LIBRARY_EXPORTED,
    distinct_rows,
    export_columns,
)
from libvault.session import saved


def rebuilt_messages(outcomes: DataFrame) -> DataFrame:
    """`load_id`, `finished_at` and the log message of each copy that was made or failed."""
    name = F.col("cluster_name")
    message = (F.when(F.col("outcome") == "copied", F.concat(name, F.lit(LIBRARY_EXPORTED), "dst"))
               .when(F.col("outcome") == "failed", F.concat(name, F.lit(LIBRARY_EXPORT_FAILED),
                                                            F.coalesce("error", F.lit("")))))
    return outcomes.select("load_id", "finished_at", rstrip_ws(message).alias("message")).filter("message is not null")


def audit_rebuild_from_outcomes(outcomes: DataFrame, audit: DataFrame, missing_path: str) -> DataFrame:
    """Compare the copy messages that a run should have logged with those it did, as multisets.

    Per run and message: how often the outcomes give it and how often it was logged, and
    whether they `match`, rows are `missing` from the log, or it has `extra` ones. Missing
    rows are written to ``missing_path`` with the log's ten columns, ready to append:
    each has a fresh id, the time its last copy ended and the run's day.
    """
    rebuilt = rebuilt_messages(outcomes).groupBy("load_id", "message").agg(
        F.count(F.lit(1)).alias("n_rebuilt"), F.max("finished_at").alias("finished_at"))
    logged = (distinct_rows(audit.filter(F.col("message").contains(" : LIBRARY_EXPORT : ")))
              .groupBy("load_id", rstrip_ws(F.col("message")).alias("message")).agg(F.count(F.lit(1)).alias("n_logged")))
    zero = F.lit(0).cast("bigint")
    both = rebuilt.join(logged, ["load_id", "message"], "full").withColumns(
        {c: F.coalesce(c, zero) for c in ("n_rebuilt", "n_logged")})
    state = (F.when(F.col("n_rebuilt") == F.col("n_logged"), "match")
             .when(F.col("n_rebuilt") > F.col("n_logged"), "missing").otherwise("extra"))
    source, path, kind = export_columns(F.col("message"))
    found = saved(both.select("load_id", "message", source, path, "n_rebuilt", "n_logged", state.alias("state"),
                              kind, "finished_at"), "log-comparison")

    known = {"unique_identifier": F.replace(F.expr("uuid()"), F.lit("-")), "record_timestamp": F.col("finished_at"),
             "target_cluster": F.lit(None), "export_date": F.to_date("load_id"), "action": F.lit("EXPORT")}
    rows = found.filter("state = 'missing'").withColumn("copy", F.explode(F.sequence("n_logged", F.col("n_rebuilt") - 1)))
    rows.select(*[known.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
                  for f in EXPORT_LOG_SCHEMA.fields]).write.parquet(missing_path)
    return found.drop("type", "finished_at")


def restore_postmortem(audit: DataFrame, outcomes: DataFrame, root: str = BACKUP_ROOT) -> DataFrame:
    """Why the backup files that logged restores asked for were, or were not, there.

    Restores asked for names with spaces turned into `_`, so a copy belongs to a file if its
    own name does after the same change. The newest copy decides: `never_copied`,
    `copy_failed`, `renamed` (copied under a name that the restore did not ask for) or `available`.
    """
    prefix, message = f"{root.rstrip('/')}/", F.col("message")
    asked = distinct_rows(audit.filter(
        message.startswith(IMPORT_LOCATION) & ~message.startswith(IMPORT_LOCATION + "REMOTE_REPO") & message.contains(prefix)))
    at = F.instr(message, F.lit(prefix))
    files = (asked.select("load_id", F.substring(message, at, F.length(message)).alias("file"))
             .groupBy("load_id", "file").agg(F.count(F.lit(1)).alias("n_messages")))
    newest = outcomes.groupBy(F.replace("dst", F.lit(" "), F.lit("_")).alias("file")).agg(
        F.max(F.struct("finished_at", "outcome_id", "dst", "error", "outcome")).alias("copy"))
    cause = (F.when(F.col("copy").isNull(), "never_copied").when(F.col("copy.outcome") != "copied", "copy_failed")
             .when(F.col("copy.dst") != F.col("file"), "renamed").otherwise("available"))
    return files.join(newest, "file", "left").select("load_id", "file", "n_messages", "copy.dst", "copy.error",
                                                     cause.alias("cause"))
