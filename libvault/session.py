"""Session helpers: a sensible default session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "libvault",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Stream state (one row per poll or cluster) lives in RocksDB on local
               # disk with changelog checkpoints, not in executor memory.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                       "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder, kept for as long as
    the application runs and also registered for ``checkpoint()``.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    context = spark.sparkContext
    registered = context.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not context.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if context.applicationId not in _LOCAL_WORK:
        _LOCAL_WORK[context.applicationId] = tempfile.mkdtemp(prefix="libvault-")
        context.setCheckpointDir(_LOCAL_WORK[context.applicationId])
    return _LOCAL_WORK[context.applicationId]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the work folder, for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python code inside tasks need the package on every executor.
    The driver zips the package folder into its own temporary folder and hands
    it to ``addPyFile``, which serves it to the executors, as ``--py-files``
    would at submit time. The shared work folder is not involved, so it may
    be on any file system.
    """
    import libvault

    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(libvault.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="libvault-package-"), "libvault.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from there.

    Used for small intermediate tables (one row per cluster or set) that
    several later steps read, so the status documents are parsed once. The
    data lives in the shared work folder, so it survives lost executors.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_joined(df: DataFrame) -> DataFrame:
    """Ask that joins shuffle ``df`` instead of sending it whole to every executor.

    Spark's size estimates do not count how many rows an exploded list gives, and a
    checkpoint keeps the estimate of its plan. Library rows can then look a few MB large
    when they are GBs, which a broadcast would gather on the driver.
    """
    return df.hint("merge")


def saved(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the work folder and read it back.

    Unlike ``checkpoint()`` this computes ``df`` once, compresses the rows and
    lets later steps read only the columns they need.
    """
    path = path or scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made with :func:`scratch_path`."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
