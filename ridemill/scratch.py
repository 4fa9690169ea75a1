"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ridemill.session import CODEGEN_SETTINGS, using_defaults
from ridemill.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this setting, shuffle files stay on executor disks until the JVM runs garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    A cluster must name the folder. Only a local session falls back to a temporary one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            Folder(spark, configured_dir).uri + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridemill-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique URI for a scratch folder on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and return it with its lineage truncated."""
    get_shared_folder(df.sparkSession)
    with using_defaults(df.sparkSession, CODEGEN_SETTINGS):
        return df.checkpoint()


def materialize(df: DataFrame, prefix: str = "rows") -> DataFrame:
    """Write ``df`` to shared storage as compressed Parquet and read it back.

    Unlike ``checkpoint``, this allows column pruning downstream. Shuffle file cleanup is enabled
    because upstream shuffles are no longer needed once the data is written.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, prefix)
    with using_defaults(spark, {**CODEGEN_SETTINGS, **_SHUFFLE_CLEANUP_SETTINGS}):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)
