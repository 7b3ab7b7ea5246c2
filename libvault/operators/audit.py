"""Audit logs: message parsing, run summaries, reconciliation and the log sink.

Both logs have ten fixed columns. Their `source_cluster`, `type` and `path`
columns are parsed out of the message text by fixed text rules, which are
kept exactly (a leading space in export paths, no colons in import paths) so
old history can be checked or rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from libvault.functions.text import rstrip_ws, strip_ws


def _log_schema(date_column: str) -> T.StructType:
    return T.StructType([
        T.StructField("unique_identifier", T.StringType(), False),
        T.StructField("record_timestamp", T.TimestampType(), False),
        T.StructField("source_cluster", T.StringType(), True),
        T.StructField("target_cluster", T.StringType(), True),
        T.StructField(date_column, T.DateType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("load_id", T.TimestampType(), True),
        T.StructField("action", T.StringType(), True),
    ])


EXPORT_LOG_SCHEMA = _log_schema("export_date")
IMPORT_LOG_SCHEMA = _log_schema("import_date")

# Message texts the export and import runs write (spelling kept as logged).
EXPORT_STARTED = " : Export of Libraries Started"
EXPORT_FINISHED = "Export of Libraries Finished"
LIBRARY_EXPORTED = " : LIBRARY_EXPORT : Library Exported to -> "
LIBRARY_EXPORT_FAILED = " : LIBRARY_EXPORT : Library Export Failed becuase of -> "
JSON_EXPORTED = " : JSON_EXPORT : Json Exported to -> "
STATUS_FAILED = " : Export of Jar Failed with reason:\n"
IMPORT_STARTED = "INSTALLATION STARTED"
IMPORT_LOCATION = "IMPORT_LOCATION : "
IMPORT_FINISHED = "Import Activity Finished"
COMPLETED = "COMPLETED"


def distinct_rows(audit: DataFrame) -> DataFrame:
    """One row per unique_identifier; repeated appends are identical copies."""
    return audit.dropDuplicates(["unique_identifier"])


def export_columns(message: Column) -> list[Column]:
    """`source_cluster`, `path` and `type` of an export message."""
    has_arrow = message.contains("->")
    source = F.when(message.contains(":"), strip_ws(F.substring_index(message, ":", 1)))
    path = F.when(has_arrow, F.get(F.split(message, "->"), 1))
    kind = F.when(has_arrow, F.when(message.contains("JSON_EXPORT"), "JSON")
                  .when(message.contains("LIBRARY_EXPORT"), "LIBRARY"))
    return [source.alias("source_cluster"), path.alias("path"), kind.alias("type")]


def import_columns(message: Column) -> list[Column]:
    """`type` and `path` of an import message (every `:` removed, then trimmed)."""
    rest = F.get(F.split(message, "IMPORT_LOCATION"), 1)
    parts = F.split(rest, "->")

    def clean(c):
        return strip_ws(F.replace(c, F.lit(":"), F.lit("")))

    has = message.contains("IMPORT_LOCATION")
    kind = F.when(has, clean(F.get(parts, 0)))
    path = F.when(has & rest.contains("->"), clean(F.get(parts, 1)))
    return [kind.alias("type"), path.alias("path")]


def export_log_rows(audit: DataFrame) -> DataFrame:
    """Export audit columns re-derived from each distinct logged message."""
    a = distinct_rows(audit)
    m = F.col("message")
    return a.select("unique_identifier", *export_columns(m), rstrip_ws(m).alias("message"))


def import_log_rows(audit: DataFrame) -> DataFrame:
    """Import audit type and path re-derived from each distinct logged message."""
    a = distinct_rows(audit)
    m = F.col("message")
    return a.select("unique_identifier", *import_columns(m), rstrip_ws(m).alias("message"))


def _both_logs(export_audit: DataFrame, import_audit: DataFrame) -> DataFrame:
    e = export_audit.withColumnRenamed("export_date", "run_date")
    i = import_audit.withColumnRenamed("import_date", "run_date")
    return e.unionByName(i)


def audit_run_summary(export_audit: DataFrame, import_audit: DataFrame) -> DataFrame:
    """Size, span, clusters touched, copies, failures and completion of each logged run."""
    a = _both_logs(export_audit, import_audit)
    per_id = (a.groupBy("action", "load_id", "unique_identifier")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.first("record_timestamp").alias("record_timestamp"),
                   F.first("source_cluster").alias("source_cluster"),
                   F.first("target_cluster").alias("target_cluster"),
                   F.first("message").alias("message")))
    m = F.col("message")
    cluster = F.when(F.col("action") == "EXPORT", F.col("source_cluster")).otherwise(
        F.col("target_cluster"))

    def n(cond):
        return F.count(F.when(cond, 1))

    return (per_id.groupBy("action", "load_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
                 F.min("record_timestamp").alias("first_ts"),
                 F.max("record_timestamp").alias("last_ts"),
                 F.countDistinct(cluster).alias("n_clusters"),
                 n(m.contains("Library Exported to")).alias("n_copied"),
                 n(m.contains("Library Export Failed")).alias("n_copy_failed"),
                 n(m.contains("Export of Jar Failed")).alias("n_status_failed"),
                 n(m.contains("IMPORT_LOCATION")).alias("n_locations"),
                 F.max(m.isin(EXPORT_FINISHED, IMPORT_FINISHED)).alias("finished")))


def audit_duplicate_rows(export_audit: DataFrame, import_audit: DataFrame) -> DataFrame:
    """Audit rows appended more than once, and whether the copies are identical."""
    def dups(audit: DataFrame, date_col: str) -> DataFrame:
        row = F.struct(*[F.col(c) for c in audit.columns])
        return (audit.groupBy("action", "unique_identifier")
                .agg(F.count(F.lit(1)).alias("n_copies"),
                     F.min("load_id").alias("load_id"),
                     F.min("record_timestamp").alias("record_timestamp"),
                     F.countDistinct(row).alias("n_variants"))
                .filter(F.col("n_copies") > 1))
    both = dups(export_audit, "export_date").unionByName(dups(import_audit, "import_date"))
    return both.select("action", "unique_identifier", "load_id", "record_timestamp", "n_copies",
                       (F.col("n_variants") == 1).alias("identical"))


def export_history_by_cluster(audit: DataFrame) -> DataFrame:
    """Per exported cluster: run count, first and last export, and the last run's copies."""
    a = distinct_rows(audit)
    m = F.col("message")
    suffix_len = len(EXPORT_STARTED)
    starts = (a.filter(m.endswith(EXPORT_STARTED))
              .select(F.expr(f"left(message, length(message) - {suffix_len})").alias("cluster_name"),
                      "load_id", "export_date"))
    runs = (starts.groupBy("cluster_name")
            .agg(F.countDistinct("load_id").alias("n_runs"),
                 F.min("export_date").alias("first_export_date"),
                 F.max("export_date").alias("last_export_date"),
                 F.max("load_id").alias("last_load_id")))
    copied = F.regexp_extract(m, r"(?s)^(.*) : LIBRARY_EXPORT : Library Exported to", 1)
    failed = F.regexp_extract(m, r"(?s)^(.*) : LIBRARY_EXPORT : Library Export Failed", 1)
    marks = a.select(F.col("load_id").alias("last_load_id"),
                     F.when(m.rlike(r"(?s) : LIBRARY_EXPORT : Library Exported to"), copied)
                     .alias("c_name"),
                     F.when(m.rlike(r"(?s) : LIBRARY_EXPORT : Library Export Failed"), failed)
                     .alias("f_name"))
    c_counts = (marks.filter(F.col("c_name").isNotNull())
                .groupBy("last_load_id", F.col("c_name").alias("cluster_name"))
                .agg(F.count(F.lit(1)).alias("last_copied")))
    f_counts = (marks.filter(F.col("f_name").isNotNull())
                .groupBy("last_load_id", F.col("f_name").alias("cluster_name"))
                .agg(F.count(F.lit(1)).alias("last_failed")))
    out = (runs.join(c_counts, ["cluster_name", "last_load_id"], "left")
           .join(f_counts, ["cluster_name", "last_load_id"], "left"))
    return out.select("cluster_name", "n_runs", "first_export_date", "last_export_date",
                      "last_load_id", F.coalesce("last_copied", F.lit(0)).alias("last_copied"),
                      F.coalesce("last_failed", F.lit(0)).alias("last_failed"))


def audit_reconciliation(audit: DataFrame, storage: DataFrame) -> DataFrame:
    """Every copy the export log reports, checked against the storage listing."""
    a = distinct_rows(audit).filter(F.col("message").contains(LIBRARY_EXPORTED))
    dst = strip_ws(F.regexp_extract("message", r"(?s)^.*?->(.*)$", 1))
    per = (a.select("load_id", dst.alias("dst")).groupBy("load_id", "dst")
           .agg(F.count(F.lit(1)).alias("n_messages")))
    s = storage.select(F.col("uri").alias("dst"), "size_bytes")
    j = per.join(s, "dst", "left")
    return j.select("load_id", "dst", "n_messages",
                    F.col("size_bytes").isNotNull().alias("in_storage"), "size_bytes")


def import_outcome_from_audit(audit: DataFrame) -> DataFrame:
    """Each import run's final installed and failed counts, from its progress lines."""
    a = distinct_rows(audit)
    m = F.col("message")
    inst_re, fail_re = r"^([0-9]+)/([0-9]+) have installed$", r"^([0-9]+)/([0-9]+) have failed$"
    is_inst, is_fail = m.rlike(inst_re), m.rlike(fail_re)

    def nums(pattern):
        return F.struct("record_timestamp",
                        F.regexp_extract(m, pattern, 1).cast("bigint").alias("a"),
                        F.regexp_extract(m, pattern, 2).cast("bigint").alias("b"))

    g = (a.groupBy("load_id")
         .agg(F.min(F.struct("record_timestamp", "source_cluster", "target_cluster",
                             "import_date")).alias("first"),
              F.max(F.when(is_inst, nums(inst_re))).alias("inst"),
              F.max(F.when(is_fail, nums(fail_re))).alias("fail"),
              F.count(F.when(is_inst, 1)).alias("n_polls"),
              F.max(m == COMPLETED).alias("completed"),
              F.max(m == IMPORT_FINISHED).alias("finished")))
    return g.select("load_id", "first.source_cluster", "first.target_cluster", "first.import_date",
                    F.col("inst.a").alias("installed"), F.col("inst.b").alias("installed_of"),
                    F.col("fail.a").alias("failed"), F.col("fail.b").alias("failed_of"),
                    "n_polls", "completed", "finished")


def append_audit_log(rows: DataFrame, location: str, kind: str = "export",
                     fmt: str = "parquet", table: str | None = None) -> None:
    """Append audit rows to a log table at ``location``, creating it when absent.

    The ten columns are projected in their fixed order and the rows sorted by
    record time before the append. The export and import logs are separate
    tables because their date columns differ.
    """
    schema = EXPORT_LOG_SCHEMA if kind == "export" else IMPORT_LOG_SCHEMA
    out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    writer = out.orderBy("record_timestamp").write.format(fmt).mode("append")
    if table:
        writer.option("path", location).saveAsTable(table)
    else:
        writer.save(location)


def read_audit_log(spark: SparkSession, location: str, kind: str = "export",
                   fmt: str = "parquet") -> DataFrame:
    schema = EXPORT_LOG_SCHEMA if kind == "export" else IMPORT_LOG_SCHEMA
    return spark.read.format(fmt).schema(schema).load(location)


def log_rows_from_events(events: DataFrame, kind: str, load_id: Column,
                         run_date: Column, run_time: Column) -> DataFrame:
    """Turn ordered events (`seq`, `message`, and for imports `source_cluster`,
    `target_cluster`) into audit rows with a fresh id and a time that keeps order."""
    m = F.col("message")
    record = F.timestamp_micros(F.unix_micros(run_time) + F.col("seq"))
    uid = F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))
    if kind == "export":
        cols = export_columns(m)
        return events.select(uid.alias("unique_identifier"), record.alias("record_timestamp"),
                             cols[0], F.lit(None).cast("string").alias("target_cluster"),
                             run_date.alias("export_date"), cols[1], cols[2],
                             rstrip_ws(m).alias("message"), load_id.alias("load_id"),
                             F.lit("EXPORT").alias("action"))
    cols = import_columns(m)
    return events.select(uid.alias("unique_identifier"), record.alias("record_timestamp"),
                         "source_cluster", "target_cluster",
                         F.coalesce(F.col("import_date"), run_date).alias("import_date"),
                         cols[1], cols[0], rstrip_ws(m).alias("message"),
                         load_id.alias("load_id"), F.lit("IMPORT").alias("action"))
