"""Session helpers: shared scratch folders and sensible defaults.

Jobs that cut lineage or keep streaming progress write under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared storage
(HDFS, S3, ...) on a real cluster.  Only a local-mode session without the
setting gets a temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``.  When it is unset and Spark runs in local
    mode, a fresh temporary folder is created and recorded in the session so
    later calls agree.  On a cluster an unset value is an error: a machine-local
    folder would vanish with the executor that wrote it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs that keep state"
        )
    root = tempfile.mkdtemp(prefix="ledgerlake-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job's output under the checkpoint root.

    With ``key`` the folder is stable, so a restarted job finds its own
    progress; without it every call gets a new folder.
    """
    leaf = key if key is not None else uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/ledgerlake/{job}/{leaf}"


def stable_key(*parts: str) -> str:
    """A short, filesystem-safe key derived from input locations."""
    import hashlib

    text = "\x1f".join(os.path.abspath(p) if p.startswith("/") else p for p in parts)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Send rows to Python in batches of at most ``size``, unless the session already asks for less."""
    held = int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(BATCH_BYTES)))
    wanted = int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size))
    if not 0 < held <= wanted:
        spark.conf.set(BATCH_BYTES, size)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application.

    Python tasks (pandas UDFs, ``mapInPandas``) import ledgerlake on the
    executors; a zip added with ``addPyFile`` makes that work however the
    cluster's Python path is set up and from wherever the job was started.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-pkg-"), "ledgerlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)
