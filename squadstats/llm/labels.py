"""Labelled training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_column: str = "doc_id") -> DataFrame:
    """Up to ``most`` documents that have a label, with their label as ``label`` (double).

    The choice is by a hash of the id, so it does not depend on the order of
    rows. Ids labelled more than once count with their smallest label; null
    ids and null labels are left out. The chosen ids are few enough to be sent
    to every task, so that the texts stay where they are.
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(id_column).alias("labelled_id"))
        .agg(F.min(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(most)
    )
    return docs.join(F.broadcast(chosen), F.col(id_column) == F.col("labelled_id")).drop("labelled_id")
