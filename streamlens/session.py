"""Session helpers: shared scratch space and options some operators need.

Jobs that write intermediate tables (file sinks read back, streaming sinks and
checkpoints) put them under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting.  Only when that is unset (a laptop or a test)
is a private folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Functions that run Python on executors (caller functions, stateful processors,
    writers) are unpickled there by module name.  The package is zipped once per
    Spark application and added with ``addPyFile``, which copies it to every node.
    Python processes Spark starts next to the driver (the set-up step of stateful
    processors) see it through ``PYTHONPATH`` in the environment of new functions.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="streamlens-pkg-")
    archive = os.path.join(folder, "streamlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(pkg):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    paths = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    sc.environment["PYTHONPATH"] = os.pathsep.join([archive, *paths])
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a private one if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="streamlens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/streamlens/{name}-{uuid.uuid4().hex[:12]}"


def enable_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store, which custom stateful processors require.

    State lives on local disk instead of executor memory, and changelog
    checkpointing uploads only the changes of each batch at commit.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changelog, "false") != "true":
        spark.conf.set(changelog, "true")


def list_in_few_tasks(spark: SparkSession) -> None:
    """List folders of very many files in about two tasks per core.

    Spark's default is a task per file or folder, up to 10,000 in every listing, and each
    sends kilobytes of metrics to the driver.  A value that the caller has set is kept.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(2 * spark.sparkContext.defaultParallelism))


def use_utc(spark: SparkSession) -> None:
    """Render and truncate timestamps in UTC, the zone all millisecond fields use."""
    if spark.conf.get("spark.sql.session.timeZone", "") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
