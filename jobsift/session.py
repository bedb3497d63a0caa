"""Session-level helpers: shipping the package, parallelism for parsing and shared folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def ensure_workers_can_import(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so that Python workers can
    import it wherever the driver was started from."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="jobsift-"), "jobsift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        root = os.path.dirname(package_dir)
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Pages spread over all cores when the scan itself would use fewer tasks (a few large files
    of small row groups). Large batch inputs already arrive in many splits and are left alone,
    so the page HTML is not shuffled at scale. A streaming micro-batch is bounded by its
    trigger limit and parsing costs far more than moving it, so it is always spread."""
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if pages.isStreaming:
        return pages.repartition(cores)
    if pages.rdd.getNumPartitions() >= cores:
        return pages
    return pages.repartition(cores * 2)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables, as named by
    ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: the jobs need a shared folder")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/jobsift/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back. Later steps read the
    files, so a lost executor costs no recomputation, and numbers that depend on row order (such
    as ``monotonically_increasing_id``) are settled."""
    path = new_run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
