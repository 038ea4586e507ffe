"""Cluster utilities for shared scratch space, reliable checkpoints and shipping code to executors."""

import io
import tempfile
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import RDD, SparkContext
from pyspark.sql import DataFrame, SparkSession

from spendprint.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.spendprint.output.dir"

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="spendprint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return files.join(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def get_output_dir(spark: SparkSession, name: str) -> str:
    """Return the default output directory for a job.

    The path is ``name`` under ``spark.spendprint.output.dir``, so later runs can find and overwrite it.
    If that setting is unset, the output is treated as temporary and the path comes from :func:`make_unique_path`.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    return files.join(root, name) if root else make_unique_path(spark, name)


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def discard_checkpoint(rdd: RDD) -> None:
    """Unpersist an RDD and delete its checkpoint files. It must belong to this run and no longer be in use."""
    rdd.unpersist()
    checkpoint_path = rdd.getCheckpointFile()
    if checkpoint_path is not None:
        sc = rdd.context
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(checkpoint_path)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table by ``key`` if it has fewer partitions than cores. Use before heavy per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    # When running from an archive, the package was submitted with the application and executors already have it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = make_unique_path(spark, package_dir.name) + ".zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
    _contexts_with_package.add(sc)
