"""Restore planning: which libraries a restore installs, and install requests.

A restore points each backed-up file library at its copy and passes every
other library through whole. Requests that cannot be served are reported as
rows with a status instead of aborting the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libvault import BACKUP_ROOT
from libvault.functions.docs import is_valid_json, library_statuses
from libvault.functions.paths import backup_path, base_name, cluster_dir, is_file_value
from libvault.functions.text import strip_ws
from libvault.operators.common import later_differs, not_failed, strict_date
from libvault.session import shuffle_joined
from libvault.sources.status_docs import current_entries, flatten_statuses

JSON_NULLS = {"ignoreNullFields": "false"}
FILE_TYPES = ("jar", "whl", "egg", "requirements")
KNOWN_TYPES = FILE_TYPES + ("maven", "pypi", "cran")


def restorable_entries(manifests: DataFrame) -> DataFrame:
    """Every non-null library of each readable manifest, with its position and own JSON text."""
    readable = manifests.filter(is_valid_json(F.col("payload")))
    rows = readable.select("manifest_path", "cluster_dir", "snapshot_date",
                           F.posexplode(library_statuses(F.col("payload"))).alias("pos", "entry"))
    rows = shuffle_joined(rows).filter(F.col("entry.library").isNotNull())
    from libvault.functions.docs import entry_columns
    return rows.select("manifest_path", "cluster_dir", "snapshot_date",
                       F.col("pos").cast("int").alias("pos"), *entry_columns(F.col("entry")),
                       F.to_json(F.col("entry.library")).alias("library_json"))


def plan_restore(manifests: DataFrame, root: str = BACKUP_ROOT,
                 keep_paths: bool = False) -> DataFrame:
    """Libraries each snapshot's restore installs, in list order, duplicates kept.

    A file library that export copied (not failed, file-valued) is pointed at
    its backup copy with the export's own file name; failed files keep their
    original URI, and everything else passes through unchanged.
    """
    e = restorable_entries(manifests)
    from_backup = not_failed(F.col("status")) & is_file_value(F.col("lib_value"), F.col("is_string"))
    e = e.withColumn("from_backup", from_backup)
    e = e.withColumn("restored", F.when(from_backup, backup_path(
        root, F.col("cluster_dir"), F.col("snapshot_date"), F.col("lib_value"))))
    e = later_differs(e, ["manifest_path", "restored"], "pos", "lib_value", among=F.col("from_backup"))
    restore_json = F.when(F.col("from_backup"),
                          F.to_json(F.create_map(F.col("lib_type"), F.col("restored"))))
    out = e.select("manifest_path", "pos", "lib_type", "from_backup", "shadowed",
                   F.coalesce(restore_json, F.col("library_json")).alias("restore_json"),
                   "restored")
    return out if keep_paths else out.drop("restored")


def plan_restore_legacy(manifests: DataFrame, root: str = "/lib-backups") -> DataFrame:
    """The original restore paths, quirks kept: the source's scheme before the
    root, spaces in file names turned into `_`, and failed files pointed at a
    backup that was never written."""
    e = restorable_entries(manifests)
    v = F.col("lib_value")
    legacy = F.concat(F.substring_index(v, ":", 1), F.lit(":"), F.lit(root), F.lit("/"),
                      F.col("cluster_dir"), F.lit("/"),
                      F.date_format("snapshot_date", "yyyy-MM-dd"), F.lit("/"),
                      F.replace(base_name(v), F.lit(" "), F.lit("_")))
    is_file = is_file_value(v, F.col("is_string"))
    restore_json = F.when(is_file, F.to_json(F.create_map(F.col("lib_type"), legacy)))
    return e.select("manifest_path", "pos", "lib_type",
                    F.coalesce(restore_json, F.col("library_json")).alias("restore_json"))


def spec_key(raw_key: Column) -> Column:
    return F.lower(strip_ws(raw_key))


def spec_json(raw_key: Column, raw_value: Column) -> Column:
    """The install form of one hand-written entry, as JSON text."""
    k = spec_key(raw_key)
    maven = F.to_json(F.create_map(F.lit("maven"),
                                   F.named_struct(F.lit("coordinates"), raw_value)), JSON_NULLS)
    package = F.to_json(F.create_map(k, F.named_struct(F.lit("package"), raw_value)), JSON_NULLS)
    plain = F.to_json(F.create_map(raw_key, raw_value), JSON_NULLS)
    return F.when(k == "maven", maven).when(k.isin("pypi", "cran"), package).otherwise(plain)


def normalize_specs(specs: DataFrame) -> DataFrame:
    """Each distinct hand-written entry in the form the platform installs."""
    s = specs.dropDuplicates(["request_id", "pos"])
    k = spec_key(F.col("raw_key"))
    spec_type = F.when(k.isin("maven", "pypi", "cran"), k).otherwise(F.col("raw_key"))
    return s.select("request_id", "pos", spec_type.alias("spec_type"),
                    spec_json(F.col("raw_key"), F.col("raw_value")).alias("spec_json"))


def spec_validation(specs: DataFrame) -> DataFrame:
    """Entries the platform would reject or misread, with the first problem found."""
    s = specs.dropDuplicates(["request_id", "pos"])
    k = spec_key(F.col("raw_key"))
    v = F.col("raw_value")
    parts = F.split(v, ":")
    problem = (F.when(k == "", "empty_key")
               .when(~k.isin(*KNOWN_TYPES), "unknown_type")
               .when(v.isNull() | (strip_ws(v) == ""), "null_value")
               .when((k == "maven") & ((F.size(parts) < 3)
                                       | F.exists(parts, lambda p: p == "")), "bad_coordinates")
               .when(k.isin(*FILE_TYPES) & ~v.contains(":") & ~v.startswith("/"), "not_a_uri"))
    return (s.select("request_id", "pos", "raw_key", "raw_value", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def name_matches(clusters: DataFrame) -> DataFrame:
    """Per exact cluster name: how many listed clusters carry it, and the id when one does."""
    return shuffle_joined(clusters.groupBy(F.col("cluster_name").alias("name"))
                          .agg(F.count(F.lit(1)).alias("n_matches"), F.min("cluster_id").alias("any_id")))


def resolve(df: DataFrame, name_col: str, clusters: DataFrame) -> DataFrame:
    """Add `n_matches`, `resolution` (ok, unknown, ambiguous) and `cluster_id`."""
    m = name_matches(clusters).withColumnRenamed("name", name_col)
    j = df.join(m, name_col, "left")
    n = F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint")
    resolution = F.when(n == 1, "ok").when(n == 0, "unknown").otherwise("ambiguous")
    return (j.withColumn("n_matches", n).withColumn("resolution", resolution)
            .withColumn("cluster_id", F.when(n == 1, F.col("any_id"))).drop("any_id"))


def select_clusters(requests: DataFrame, clusters: DataFrame) -> DataFrame:
    """Resolve the source and target names of every restore request."""
    roles = requests.select(
        "request_id",
        F.explode(F.array(
            F.struct(F.lit("source").alias("role"), F.col("source_cluster").alias("name")),
            F.struct(F.lit("target").alias("role"), F.col("target_cluster").alias("name")),
        )).alias("r")).select("request_id", "r.role", "r.name")
    return resolve(roles, "name", clusters).select(
        "request_id", "role", "name", "n_matches", "resolution", "cluster_id")


def select_snapshot(requests: DataFrame, manifests: DataFrame) -> DataFrame:
    """Pair each request with the manifest of exactly its source folder and date."""
    r = requests.select("request_id", cluster_dir(F.col("source_cluster")).alias("cluster_dir"),
                        strict_date(F.col("import_date")).alias("snapshot_date"))
    m = manifests.select("cluster_dir", "snapshot_date", "manifest_path")
    j = r.join(m, ["cluster_dir", "snapshot_date"], "left")
    return j.select("request_id", "cluster_dir", "snapshot_date",
                    F.col("manifest_path").isNotNull().alias("found"), "manifest_path")


def restore_payload(manifests: DataFrame, root: str = BACKUP_ROOT) -> DataFrame:
    """Per readable manifest, the install list of its restore as one JSON array.

    Built with array functions on the manifest's own row, so no shuffle is
    needed to gather a list back together.
    """
    m = manifests.filter(is_valid_json(F.col("payload")))
    items = F.filter(library_statuses(F.col("payload")), lambda e: e["library"].isNotNull())

    def one(e):
        lib = e["library"]
        lib_type = F.get(F.map_keys(lib), 0)
        value = F.get(F.map_values(lib), 0)
        js = F.to_json(value)
        is_string = F.substring(js, 1, 1) == '"'
        text = value.cast("string")
        file_backup = (lib_type.isNotNull() & not_failed(e["status"])
                       & is_file_value(F.when(is_string, text), is_string))
        dst = backup_path(root, F.col("cluster_dir"), F.col("snapshot_date"), text)
        return F.when(file_backup, F.to_json(F.create_map(lib_type, dst))).otherwise(F.to_json(lib))

    specs = F.transform(items, one)
    return m.select("cluster_dir", "snapshot_date",
                    F.when(specs.isNotNull(), F.size(specs)).otherwise(F.lit(0))
                    .cast("int").alias("n_libraries"),
                    F.concat(F.lit("["), F.coalesce(F.array_join(specs, ","), F.lit("")),
                             F.lit("]")).alias("libraries_json"))


def restore_requests_status(requests: DataFrame, manifests: DataFrame,
                            clusters: DataFrame) -> DataFrame:
    """Per request: folder, date, whether a manifest and target resolve, and the status."""
    r = requests.select("request_id", "source_cluster", "target_cluster", "import_date",
                        cluster_dir(F.col("source_cluster")).alias("cluster_dir"),
                        strict_date(F.col("import_date")).alias("snapshot_date"))
    m = manifests.select("cluster_dir", "snapshot_date", "manifest_path",
                         is_valid_json(F.col("payload")).alias("readable"))
    j = r.join(shuffle_joined(m), ["cluster_dir", "snapshot_date"], "left")
    j = resolve(j, "target_cluster", clusters)
    status = (F.when(F.col("snapshot_date").isNull(), "bad_date")
              .when(F.col("manifest_path").isNull(), "no_snapshot")
              .when(~F.col("readable"), "unreadable")
              .when(F.col("resolution") == "unknown", "unknown_target")
              .when(F.col("resolution") == "ambiguous", "ambiguous_target")
              .otherwise("ok"))
    return j.withColumn("status", status).withColumnRenamed("cluster_id", "target_cluster_id")


def build_restore_requests(requests: DataFrame, manifests: DataFrame, clusters: DataFrame,
                           root: str = BACKUP_ROOT) -> DataFrame:
    """One install request per restore request; unservable ones carry only a status."""
    return install_requests_for(restore_requests_status(requests, manifests, clusters),
                                manifests, root)


def install_requests_for(st: DataFrame, manifests: DataFrame, root: str = BACKUP_ROOT) -> DataFrame:
    """Install requests from per-request statuses; only the manifests that
    servable requests name are parsed."""
    wanted = st.filter(F.col("status") == "ok").select("cluster_dir", "snapshot_date").distinct()
    payloads = restore_payload(manifests.join(wanted, ["cluster_dir", "snapshot_date"], "left_semi"),
                               root)
    j = st.join(payloads, ["cluster_dir", "snapshot_date"], "left")
    ok = F.col("status") == "ok"
    return j.select("request_id", F.when(ok, F.col("target_cluster_id")).alias("target_cluster_id"),
                    "status",
                    F.when(ok, F.col("n_libraries")).alias("n_libraries"),
                    F.when(ok, F.col("libraries_json")).alias("libraries_json"))


def build_install_requests(specs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Gather each hand-written list, in order, into one install request."""
    s = specs.dropDuplicates(["request_id", "pos"])
    s = s.select("request_id", "pos", "target_cluster",
                 spec_json(F.col("raw_key"), F.col("raw_value")).alias("spec"))
    lists = (s.groupBy("request_id")
             .agg(F.min(F.struct("pos", "target_cluster")).alias("first"),
                  F.array_sort(F.collect_list(F.struct("pos", "spec"))).alias("items")))
    lists = lists.select(
        "request_id", F.col("first.target_cluster").alias("target_cluster"),
        F.size("items").cast("int").alias("n_libraries"),
        F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["spec"]), ","),
                 F.lit("]")).alias("libraries_json"))
    r = resolve(lists, "target_cluster", clusters)
    return r.select("request_id", "target_cluster", F.col("cluster_id").alias("target_cluster_id"),
                    "resolution", "n_libraries", "libraries_json")


def restore_readiness(requests: DataFrame, manifests: DataFrame, clusters: DataFrame,
                      storage: DataFrame, root: str = BACKUP_ROOT) -> DataFrame:
    """Whether each request can be served and every backup file it installs exists."""
    st = restore_requests_status(requests, manifests, clusters)
    e = flatten_statuses(manifests.filter(is_valid_json(F.col("payload")))
                         .select("cluster_dir", "snapshot_date", "payload"))
    e = e.filter(F.col("lib_type").isNotNull() & not_failed(F.col("status"))
                 & is_file_value(F.col("lib_value"), F.col("is_string")))
    paths = e.select("cluster_dir", "snapshot_date",
                     backup_path(root, F.col("cluster_dir"), F.col("snapshot_date"),
                                 F.col("lib_value")).alias("uri"))
    present = storage.select("uri", F.lit(True).alias("present"))
    counted = (paths.join(present, "uri", "left")
               .groupBy("cluster_dir", "snapshot_date")
               .agg(F.count(F.lit(1)).alias("n_backup"),
                    F.count(F.when(F.col("present").isNull(), 1)).alias("n_missing")))
    j = st.join(counted, ["cluster_dir", "snapshot_date"], "left")
    counted_ok = F.col("status").isin("ok", "unknown_target", "ambiguous_target")
    n_backup = F.when(counted_ok, F.coalesce(F.col("n_backup"), F.lit(0)))
    n_missing = F.when(counted_ok, F.coalesce(F.col("n_missing"), F.lit(0)))
    return j.select("request_id", "status", n_backup.cast("bigint").alias("n_backup"),
                    n_missing.cast("bigint").alias("n_missing"),
                    ((F.col("status") == "ok") & (n_missing == 0)).alias("ready"))


def cluster_library_diff(requests: DataFrame, manifests: DataFrame, clusters: DataFrame,
                         docs: DataFrame) -> DataFrame:
    """For each servable request, the snapshot's libraries the target lacks now."""
    st = restore_requests_status(requests, manifests, clusters).filter(F.col("status") == "ok")
    snap = (flatten_statuses(manifests.filter(is_valid_json(F.col("payload")))
                             .select("cluster_dir", "snapshot_date", "payload"))
            .filter(F.col("lib_type").isNotNull())
            .select("cluster_dir", "snapshot_date", "lib_type", "lib_value").distinct())
    wanted = st.select("request_id", "target_cluster_id", "cluster_dir", "snapshot_date").join(
        snap, ["cluster_dir", "snapshot_date"])
    have = (current_entries(docs).filter(F.col("lib_type").isNotNull())
            .select(F.col("cluster_id").alias("target_cluster_id"), "lib_type", "lib_value")
            .distinct())
    return (wanted.join(have, ["target_cluster_id", "lib_type", "lib_value"], "left_anti")
            .select("request_id", "target_cluster_id", "lib_type", "lib_value"))


def target_conflicts(requests: DataFrame, specs: DataFrame) -> DataFrame:
    """Clusters targeted by two or more install requests on one UTC day."""
    restore = requests.select("request_id", "target_cluster",
                              F.to_date("requested_at").alias("day"),
                              F.lit(1).alias("is_restore"))
    manual = (specs.groupBy("request_id")
              .agg(F.min("submitted_at").alias("t"),
                   F.min(F.struct("pos", "target_cluster")).alias("first"))
              .select("request_id", F.col("first.target_cluster").alias("target_cluster"),
                      F.to_date("t").alias("day"), F.lit(0).alias("is_restore")))
    both = restore.unionByName(manual)
    return (both.groupBy("target_cluster", "day")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum("is_restore").cast("bigint").alias("n_restore"),
                 F.array_sort(F.collect_list("request_id")).alias("request_ids"))
            .filter(F.col("n_requests") >= 2)
            .select("target_cluster", "day", "n_requests", "n_restore",
                    (F.col("n_requests") - F.col("n_restore")).alias("n_manual"), "request_ids"))


def restore_copy_coverage(requests: DataFrame, manifests: DataFrame, clusters: DataFrame,
                          export_audit: DataFrame, root: str = BACKUP_ROOT) -> DataFrame:
    """Per servable restore request: how many backup paths it installs were logged as copied.

    A restore points file libraries at their backup copies; a copy the export
    log never reports as written (`... Library Exported to -> <path>`) is a
    path the install will likely fail on. Logged destinations are compared
    exactly, after trimming the leading space the log keeps.
    """
    from libvault.operators.audit import LIBRARY_EXPORTED, distinct_rows
    st = restore_requests_status(requests, manifests, clusters).filter(F.col("status") == "ok")
    used = manifests.join(st.select("manifest_path").distinct(), "manifest_path", "left_semi")
    plan = plan_restore(used, root, keep_paths=True).filter(F.col("from_backup"))
    paths = plan.select("manifest_path", F.col("restored").alias("dst")).distinct()
    logged = (distinct_rows(export_audit).filter(F.col("message").contains(LIBRARY_EXPORTED))
              .select(strip_ws(F.regexp_extract("message", r"(?s)^.*?->(.*)$", 1)).alias("dst"))
              .distinct().withColumn("logged", F.lit(True)))
    per_manifest = (paths.join(logged, "dst", "left").groupBy("manifest_path")
                    .agg(F.count(F.lit(1)).alias("n_backup_paths"),
                         F.count(F.col("logged")).alias("n_logged")))
    out = st.select("request_id", "manifest_path").join(per_manifest, "manifest_path", "left")
    n = F.coalesce(F.col("n_backup_paths"), F.lit(0))
    k = F.coalesce(F.col("n_logged"), F.lit(0))
    return out.select("request_id", "manifest_path", n.alias("n_backup_paths"), k.alias("n_logged"),
                      (n - k).alias("n_unlogged"), (n == k).alias("fully_logged"))
