"""Mixing of sources to target weights by systematic sampling.

Every source gets a target size in proportion to its weight, limited to a
number of copies of its documents. Within a source, each document is expected
to be taken ``target / size`` times. Summing that up over the documents, in
order of their size, and adding one random offset, a document is taken once
for each whole number that the sum crosses at it. Neighbours in that order are
alike in size, so the words taken come very close to the target.

The running sums need no large sort: rank counts of small cells (source, size
band, chunk) are summed first, and rows are then ranked inside their cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadstats.llm.rows import pack, unpack
from squadstats.llm.staging import stage

BANDS_PER_DOUBLING = 4


def word_count(text: Column) -> Column:
    """Words separated by ASCII whitespace; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, max_copies: int = 3) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``, in the unit of the sizes.

    The targets share the total of all sizes by weight. No target exceeds
    ``max_copies`` times its source; the excess goes to the others by weight
    until all fit. Sources are filled in the order in which they reach their
    limit: from the first one that does not, all share the rest evenly by weight.
    """
    limit = F.col("source_size") * F.lit(float(max_copies))
    by_limit = Window.orderBy("_full_at")
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    per_weight = rest / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("_limit", limit)
        .withColumn("_full_at", F.col("_limit") / F.col("weight"))
        .withColumn("_per_weight", per_weight)
        .withColumn("_level", F.max(F.when(F.col("_per_weight") <= F.col("_full_at"), F.col("_per_weight"))).over(everything))
        .withColumn("target", F.coalesce(F.least("_limit", F.col("_level") * F.col("weight")), F.col("_limit")))
        .drop("_limit", "_full_at", "_per_weight", "_level")
    )


def copies_to_take(
    docs: DataFrame,
    size: Column,
    weights: DataFrame | None = None,
    source_column: str = "source",
    id_column: str = "doc_id",
    max_copies: int = 3,
    seed: int = 7,
    rows_per_cell: int = 400,
) -> DataFrame:
    """``docs`` with the struct ``mix``: ``size``, ``source_size``, ``target`` and ``copies`` of each row.

    ``copies`` is 0 to ``max_copies``. ``weights`` lists each ``source`` once
    with a positive ``weight``; other sources are left out. Without it,
    sources in code point order, null last, weigh 1, 2, 3, repeating. A null
    source is a source like any other; one of size zero is not taken. The same
    rows always give the same copies. A column ``mix`` of ``docs`` is
    replaced. ``docs`` is read three times.
    """
    sized = pack(docs, source=F.col(f"`{source_column}`"), id=F.col(f"`{id_column}`"), size=size.cast("bigint"))
    sized = sized.withColumn("band", F.floor(F.log2(F.col("size") + 1) * BANDS_PER_DOUBLING))
    bands = stage(sized.groupBy("source", "band").agg(F.count("*").alias("n"), F.sum("size").alias("band_size")), "bands")
    sources = bands.groupBy("source").agg(F.sum("band_size").alias("source_size"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sources = sources.withColumn("weight", (place - 1) % 3 + 1)
    else:
        given = weights.select(F.col("source").alias("named"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("named")))
    targets = source_targets(sources, max_copies).select(F.col("source").alias("of_source"), "source_size", "target")
    lower = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    strata = stage(
        bands.withColumn("before_band", F.coalesce(F.sum("n").over(lower), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .select(
            "of_source",
            F.col("band").alias("of_band"),
            F.ceil(F.col("n") / rows_per_cell).alias("chunks"),
            "before_band",
            "source_size",
            "target",
        ),
        "strata",
    )
    chunked = (
        sized.join(strata, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("band") == F.col("of_band")))
        .drop("of_source", "of_band")
        .withColumn("shuffled", F.xxhash64(F.lit(seed), "id", "size"))
        .withColumn("chunk", F.pmod("shuffled", "chunks"))
    )
    earlier = Window.partitionBy("source", "band").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    cells = stage(
        chunked.groupBy("source", "band", "chunk")
        .agg(F.count("*").alias("n"))
        .select(
            F.col("source").alias("of_source"),
            F.col("band").alias("of_band"),
            F.col("chunk").alias("of_chunk"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_chunk"),
        ),
        "cells",
    )
    in_cell = Window.partitionBy("source", "band", "chunk").orderBy("size", "shuffled", "id")
    ranked = chunked.join(
        cells,
        F.col("source").eqNullSafe(F.col("of_source"))
        & (F.col("band") == F.col("of_band"))
        & (F.col("chunk") == F.col("of_chunk")),
    ).withColumn("rank", F.col("before_band") + F.col("before_chunk") + F.row_number().over(in_cell))
    # A number in [0, 1), the same for all documents of a source.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    copies = F.floor(F.col("rank") * expected + offset) - F.floor((F.col("rank") - 1) * expected + offset)
    return unpack(ranked, mix=F.struct("size", "source_size", "target", copies.cast("int").alias("copies")))


def mix_sources(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``docs`` mixed by words to the weights of their sources.

    Each row is repeated as often as it is taken; the columns stay as they
    are. For the options see ``copies_to_take``.
    """
    packed = docs.select(
        F.struct("*").alias("doc"),
        word_count(F.col(f"`{text_column}`")).alias("words"),
        F.col(f"`{options.pop('source_column', 'source')}`").alias("source"),
        F.col(f"`{options.pop('id_column', 'doc_id')}`").alias("doc_id"),
    )
    taken = copies_to_take(packed, F.col("words"), **options)
    return taken.where("mix.copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "mix.copies"))).select("doc.*")
