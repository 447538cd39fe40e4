"""Corpus jobs over the stored tables, one ``(spark, tables_dir)`` function each."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadstats.llm import (
    alignment,
    decontaminate,
    language,
    licenses,
    mixing,
    pieces,
    quality,
    sharding,
    simhash,
    substrings,
    toxicity,
    vectors,
    whitening,
)
from squadstats.llm.labels import fold
from squadstats.llm.staging import stage
from squadstats.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards whose numbers of rows differ by one at most."""
    text = F.col("text")
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(documents, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items it repeats and whether it counts as contaminated."""
    marked = decontaminate.mark_benchmark_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")
    )
    found = F.col("passages")
    return marked.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", found["items"]), 256).alias("items_sha256"),
        decontaminate.is_contaminated(found).alias("contaminated"),
    )


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence that a document is or names in a line of its own."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture of the sources with weights 1, 2, 3 takes from every document."""
    documents = read_table(spark, tables_dir, "documents")
    sized = stage(documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("words")), "sizes")
    found = F.col("mix")
    return mixing.copies_to_take(sized, F.col("words")).select(
        "doc_id",
        found["size"].alias("size"),
        found["source_size"].alias("source_size"),
        found["target"].alias("target"),
        (found["copies"] * found["size"]).alias("taken"),
    )


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, by rules learnt from two thirds of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)
    scored = quality.score_quality(documents, quality.fit_quality_rules(documents, labels))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, by models learnt from four fifths of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def text_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models learnt from two thirds of the documents."""
    documents = read_table(spark, tables_dir, "documents")
    fitted = language.fit_languages(documents.where(fold(F.col("doc_id"), 3) != 1))
    found = F.col("language")
    return language.identify_language(documents.select("doc_id", "text"), fitted).select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        found["language"].alias("lang_pred"),
        found["score"].alias("score"),
        found["accepted"].alias("accepted"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.col("kept")
    return substrings.drop_repeated_passages(documents).select(
        "doc_id",
        kept["n_words"].alias("n_words"),
        kept["n_removed"].alias("n_removed"),
        F.sha2(kept["text"], 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with the number of near duplicates of its label and the group they form."""
    embeddings = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    found = F.col("links")
    return vectors.link_vectors(embeddings, least_cosine=0.93).select(
        "vec_id",
        found["n_links"].alias("n_links"),
        found["component_id"].alias("component_id"),
        (F.col("vec_id") == found["component_id"]).alias("kept"),
    )


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of SentencePiece ids, with digests of the ids and of the text they decode to."""
    documents, model = read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")
    ids = F.col("pieces")
    return pieces.decode_pieces(pieces.encode_texts(documents, model), model).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, and how widely its links are shared."""

    def digest(*groups: np.ndarray) -> str:
        text = alignment.write_groups(*groups)
        return hashlib.sha256(text.encode()).hexdigest() if text else ""

    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    return alignment.count_links(documents, *files, summary=digest).select(
        "doc_id", "links.*"
    ).withColumnRenamed("summary", "groups_sha256")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place along the four leading components, on a grid of 256 steps to the unit."""
    usable = whitening.usable_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    steps = usable.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("steps"))
    fitted = whitening.fit_whitening(steps.select("steps").distinct(), components=4)

    def off_centre(step: Column, total: Column) -> Column:
        return F.try_subtract(F.try_multiply(F.lit(fitted.count).cast("bigint"), step), total)

    differences = F.zip_with("steps", F.lit(fitted.sums), off_centre)
    # Null where the sum needs more than 64 bits.
    deviation = F.aggregate(differences, F.lit(0).cast("bigint"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    places = whitening.whiten(steps, fitted, "steps").select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    )
    shares = F.lit(fitted.variances / fitted.total_variance if fitted.total_variance else fitted.variances)
    return places.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
