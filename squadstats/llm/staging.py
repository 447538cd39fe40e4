"""Intermediate tables on the cluster's shared storage.

A staged table cuts the lineage: executors lost later cost a re-read of files,
never a recomputation of expensive text passes. Everything is written under
the session's ``spark.checkpoint.dir``; a session without that setting (a
local one) uses a folder below its warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squadstats.scratch import new_folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh shared folder and read back."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
