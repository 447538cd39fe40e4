"""The corpus pipeline: from raw documents to evenly filled training shards.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``,
works on everything that the step before it kept, and returns documents with
unchanged columns; the last one adds ``shard`` and ``slot``. ``tables_dir``
holds the tables a stage needs beside the documents (labels, benchmark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadstats.llm.decontaminate import is_contaminated, mark_benchmark_passages
from squadstats.llm.mixing import mix_sources
from squadstats.llm.quality import fit_quality_rules, score_quality
from squadstats.llm.rows import pack, unpack
from squadstats.llm.sharding import assign_shards
from squadstats.llm.simhash import keep_one_per_group
from squadstats.llm.staging import stage
from squadstats.sources.tables import read_table

SHARDS = 8


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules, learnt from all labels, do not reject."""
    model = fit_quality_rules(docs, read_table(spark, tables_dir, "labels"))
    scored = score_quality(pack(docs, text=F.col("text")), model)
    return unpack(scored.where(F.col("quality_score") >= 0.5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints (three-word shingles) link at three bits or fewer."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    marked = mark_benchmark_passages(pack(docs, text=F.col("text")), read_table(spark, tables_dir, "benchmark"))
    return unpack(marked.where(~is_contaminated(F.col("passages"))))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mixture of their sources takes them."""
    return mix_sources(docs)


def put_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; every stage's result is written and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name)
    return docs
