"""Spark session settings the jobs rely on, and the shared work folder.

All time arithmetic is on epoch microseconds, but text rendering and
``timestamp``/``timestamp_ntz`` casts follow the session time zone, so jobs
run with ``spark.sql.session.timeZone=UTC``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Keyed streaming state lives in RocksDB (off-heap, spills to local disk,
    # checkpointed incrementally) rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app: str = "cardpulse", **conf: str) -> SparkSession:
    """Create or fetch a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_session_conf(spark)
    return spark


def ensure_session_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session."""
    for k in ("spark.sql.session.timeZone", "spark.sql.mapKeyDedupPolicy"):
        spark.conf.set(k, RECOMMENDED_CONF[k])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh private folder,
    which becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        current = sc._jsc.sc().getCheckpointDir()
        found = current.get() if current.isDefined() else None
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        found = tempfile.mkdtemp(prefix="cardpulse-")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(found)
    return found


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under :func:`shared_dir` for one run of ``job``."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers.

    Installed deployments already have it on every executor; otherwise the
    package is zipped in memory, written once into the shared folder through
    the Hadoop file system (any scheme), and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_cardpulse_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    target = run_folder(spark, "python") + "/cardpulse.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        stream.write(bytearray(buf.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    sc._cardpulse_shipped = True
