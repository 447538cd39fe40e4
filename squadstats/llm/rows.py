"""Carrying whole rows through a job beside its working columns.

Working columns can then have plain names, whatever the columns of the input
are called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(docs: DataFrame, **working: Column) -> DataFrame:
    """Each row of ``docs`` as one struct ``row``, followed by the working columns."""
    return docs.select(F.struct("*").alias("row"), *(column.alias(name) for name, column in working.items()))


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """The packed rows' own columns and the results, which replace columns of the same name."""
    own = [name for name in packed.schema["row"].dataType.names if name not in results]
    return packed.select(
        *(F.col("row").getField(name).alias(name) for name in own),
        *(column.alias(name) for name, column in results.items()),
    )
