"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sparecast.sources.files import Folder

# All temporary data written by this process goes in one folder with this name.
_SCRATCH_FOLDER_NAME = f"sparecast-{uuid.uuid4().hex}"


def shared_scratch_folder(spark: SparkSession) -> str:
    """Return this run's scratch folder, which is accessible to all executors and survives executor loss.

    If no checkpoint directory is configured, it is created in the Spark warehouse, which executors also share. It is
    deleted on application exit, so persistent results must be written elsewhere.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    parent = (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).partition(
        _SCRATCH_FOLDER_NAME
    )[0]
    path = f"{parent.rstrip('/')}/{_SCRATCH_FOLDER_NAME}"
    Folder(spark, path).create_for_this_run()
    return path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{shared_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint, which survives executor loss.

    If the session has no checkpoint directory, it is set to `shared_scratch_folder`.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_scratch_folder(spark))
    return df.checkpoint()


def write_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Like `materialize`, but with accurate size statistics for joins."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
