"""Session helpers: shared work folders and the package shipping that
Python tasks need.

Work folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that every executor sees them and lineage can be
cut by writing a table there.  A folder is only set up here when the session
has none, which happens in local test sessions.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder that the cluster names in ``spark.checkpoint.dir``.

    The SparkContext's checkpoint folder wins; then the configuration key.  When
    neither is set and the master is local, a fresh folder is made and set, so
    that tests run without configuration.  On a cluster an unset folder is an
    error: a machine-local folder would be invisible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared root for one run of one job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, S3, ...)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local or mounted folder."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (UDFs, mapInArrow).

    The package is zipped in memory once per application, written to the
    shared folder and added with ``addPyFile``, so executors on any machine
    (and local workers started from any folder) can import it."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, root))
    target = f"{new_work_dir(spark, 'package')}/tessera.zip"
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(target)
    out = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(jpath)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)


def table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
