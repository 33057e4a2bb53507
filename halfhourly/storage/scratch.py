"""Shared scratch storage that survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from halfhourly.session import is_single_machine

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only a single-machine session may leave it unset, in which case a temporary directory is used.
    """
    context = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_single_machine(context.master):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="halfhourly-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize like ``checkpointed``, but as Parquet, to allow column pruning on wide rows."""
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, prefix)
    df.write.parquet(scratch_path, compression="zstd")
    return spark.read.schema(df.schema).parquet(scratch_path)
