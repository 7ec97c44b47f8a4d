"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from turnpoint.storage.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="turnpoint-")
    if not active_dir:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its path."""
    return Folder(spark, get_checkpoint_root(spark)).create_temporary(
        f"turnpoint-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, so it is computed only once.

    Downstream queries get column pruning, plus partition pruning on the ``partition_by`` columns.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    # Most columns are computed doubles, which do not benefit from dictionary encoding.
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and the order within each partition."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()
