"""Session helpers: shared scratch space and a local session for tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for tables this library writes between steps.

    Uses the cluster's checkpoint directory (``spark.checkpoint.dir`` or the
    SparkContext checkpoint dir). A local session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="screenwise-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the scratch root for one run's output."""
    return f"{scratch_root(spark)}/screenwise/{name}/{uuid.uuid4().hex}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("screenwise")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if os.environ.get("SPARK_CHECKPOINT_DIR"):
        builder = builder.config("spark.checkpoint.dir", os.environ["SPARK_CHECKPOINT_DIR"])
    return builder.getOrCreate()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Grouped pandas functions are pickled by reference; executors on a cluster
    need the package on their path. It is zipped in memory, written to the
    shared scratch folder through the Hadoop file system, and added with
    ``addPyFile``, as ``--py-files`` would.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{new_location(spark, 'pyfiles')}/screenwise.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    out = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
