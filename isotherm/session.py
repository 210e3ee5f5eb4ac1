"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

import isotherm

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # NumPy in Python workers: one BLAS thread per task, Spark supplies the parallelism.
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}

WORK_DIR_CONF = "spark.isotherm.work.dir"


def build_session(master: str | None = None, app_name: str = "isotherm", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write checkpoints, stream state and intermediate tables below it, so it must
    be visible to every executor (HDFS, S3, ...). It is never invented here.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        # A single-machine session has no shared storage to name, so a fresh local
        # folder is the shared folder; it is recorded so every later job reuses it.
        value = tempfile.mkdtemp(prefix="isotherm-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for tables this library writes: ``spark.isotherm.work.dir`` or below the checkpoint folder."""
    root = spark.conf.get(WORK_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "isotherm")
    return os.path.join(root, *parts)


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the actions run inside the block, then restore them."""
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Rows holding model tensors can be megabytes each; the vectorized reader would buffer
# thousands of them per batch, so such tables are read row by row.
LARGE_ROW_READ = {"spark.sql.parquet.enableNestedColumnVectorizedReader": "false"}


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in every Python worker (once per application).

    The package is zipped in memory and added with ``addPyFile``: on a single machine
    from a fresh local folder, on a cluster from the shared work folder, so executors
    fetch it from shared storage.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(isotherm.__file__))
    parent = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for dirpath, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    archive.write(full, os.path.relpath(full, parent))
    payload = buffer.getvalue()
    if (sc.master or "").startswith("local"):
        target = os.path.join(tempfile.mkdtemp(prefix="isotherm-pyfiles-"), "isotherm.zip")
        with open(target, "wb") as fh:
            fh.write(payload)
    else:
        target = work_path(spark, "pyfiles", f"isotherm-{uuid.uuid4().hex}.zip")
        jvm = sc._jvm
        dest = jvm.org.apache.hadoop.fs.Path(target)
        out = dest.getFileSystem(sc._jsc.hadoopConfiguration()).create(dest, True)
        try:
            out.write(bytearray(payload))
        finally:
            out.close()
    sc.addPyFile(target)
    _shipped.add(sc.applicationId)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return a DataFrame reading it.

    Used where one expensive input feeds several branches of a plan (for example
    counting windows per model and then scoring them), so upstream scans and shuffles
    run once, and a lost executor never forces them to be recomputed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
