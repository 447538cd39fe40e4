"""Run-private folders under the cluster's shared checkpoint folder.

Jobs that must cut lineage or stage data write under the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster is shared storage that
survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Sets the session's checkpoint folder where nothing has: below its warehouse."""
    if not spark.sparkContext.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")


def shared_root(spark: SparkSession) -> str:
    ensure_checkpoint_dir(spark)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path for one run's staged data."""
    return f"{shared_root(spark)}/squadstats/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
