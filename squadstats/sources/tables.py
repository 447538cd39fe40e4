"""Access to the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``.

    With ``spread``, a table stored as fewer splits than the cluster runs
    tasks at once (a single large row group, say) is spread round-robin, so
    CPU-heavy work such as JSON decoding uses every core. Large inputs already
    have more splits than cores and are returned as scanned, with no extra
    shuffle.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if spread:
        parallelism = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < parallelism:
            return df.repartition(parallelism)
    return df
