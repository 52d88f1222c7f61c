"""Session construction and the shared folders jobs write to.

Jobs that persist results (repaired tables, models, stream progress) write
below one shared root.  The root is, in order of preference:

1. the ``estatelab.output.dir`` setting of the session,
2. a folder ``estatelab`` inside the session's ``spark.checkpoint.dir``.

On a cluster ``spark.checkpoint.dir`` must name a shared file system
(HDFS, S3, ...).  Only in local mode, and only when neither setting is
present, a fresh temporary folder is used.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "estatelab.output.dir"


def build_session(master: str = "local[*]", app_name: str = "estatelab",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so that shuffle partition counts, broadcast decisions and skewed
    join partitions are re-planned from runtime statistics.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Remove checkpoint files once the DataFrames that wrote them are unreachable.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # One BLAS thread per Python worker: tasks already use every core.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh temporary folder is used instead.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()  # set with setCheckpointDir
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="estatelab-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables, models and stream progress written by jobs."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    return os.path.join(checkpoint_root(spark), "estatelab")


def job_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """A new folder for the outputs of one run of a job.

    Every run gets its own, so a job never returns results of older source
    tables.  To resume a stream or reuse a model, pass the job its folder.
    """
    digest = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), digest, f"{job}-{uuid.uuid4().hex}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas UDFs).

    The package is zipped once per SparkContext and added with
    ``addPyFile``, as ``--py-files`` would; executors then import it from
    their working directory, wherever the job was launched from.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="estatelab-pkg-"), "estatelab.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
