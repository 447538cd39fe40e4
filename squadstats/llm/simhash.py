"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles. Fingerprints
that differ in few bits are found without comparing all pairs:

1. Fingerprints are cut into 32 segments of two bits, and each is mapped to
   its vector of bit counts per segment. A differing bit changes one count by
   one, so the Manhattan distance of two vectors never exceeds the number of
   differing bits.
2. With at most three differing bits, one half of the vector (16 segments)
   is at distance one at most. Each half is a grid cell; a fingerprint joins
   its own cell and the cells one step up, so every such pair meets.
3. Pairs that meet are checked by Manhattan distance over the whole vector,
   then exactly by differing bits.

Equal fingerprints are collapsed before the join, whatever the size of a
group of copies. Different fingerprints within three bits of each other are
few by nature (at most 128 can be so pairwise), so links stay in proportion
to the number of fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from squadstats.llm.components import connected_components
from squadstats.llm.rows import pack, unpack
from squadstats.llm.staging import stage

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
# The lower and upper bit of each two-bit segment.
LOW_BITS = 0x5555555555555555
SEGMENTS_PER_HALF = 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: bit i is set if over half of the shingle hashes have it set."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(words) - span] + 1]).tolist()
    ends = ends[span - 1 :].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        some = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.fromiter(
            (xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[some], ends[some])), np.uint64
        )
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * set_bits > len(starts)).tobytes()
    return int.from_bytes(packed, "big", signed=True)


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column (bigint) of a text column.

    Letters A-Z are lower-cased, words are split at ASCII whitespace. A text
    with fewer words than a shingle counts as one shingle; a null text or one
    without words has fingerprint zero.
    """

    @F.pandas_udf("bigint")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(text)


def _segment_counts(value: Column) -> Column:
    """The bit counts (0 to 2) of all two-bit segments, packed in place."""
    upper = F.shiftrightunsigned(value, 1)
    one = value.bitwiseXOR(upper).bitwiseAND(F.lit(LOW_BITS))
    two = value.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS))
    return one.bitwiseOR(F.shiftleft(two, 1))


def _manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two packed count vectors.

    Counts that differ by two differ in the upper bit only; those that differ
    by one differ in the lower bit.
    """
    differing = a.bitwiseXOR(b)
    odd = differing.bitwiseAND(F.lit(LOW_BITS))
    by_two = F.shiftrightunsigned(differing, 1).bitwiseAND(F.lit(LOW_BITS)).bitwiseAND(F.bitwise_not(odd))
    return F.bit_count(odd) + 2 * F.bit_count(by_two)


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints with at most ``max_bits`` differing bits.

    ``prints`` holds each fingerprint once, in its first column. A pair can be
    listed twice, once for each half in which it meets.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find pairs of up to three differing bits")
    vectors = prints.select(F.col(prints.columns[0]).alias("print")).withColumn("counts", _segment_counts(F.col("print")))
    halves = F.array(F.col("counts").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("counts", 32))
    own = vectors.select("print", "counts", F.posexplode(halves).alias("half", "cell"))
    # A count below two can rise by one: that is the next cell in its segment.
    raised = [
        F.when(F.shiftright("cell", 2 * i).bitwiseAND(F.lit(3)) < 2, F.col("cell") + F.lit(1 << (2 * i)))
        for i in range(SEGMENTS_PER_HALF)
    ]
    met = own.select(
        F.col("print").alias("b"),
        F.col("counts").alias("b_counts"),
        "half",
        F.explode(F.array_compact(F.array("cell", *raised))).alias("at"),
        (F.col("at") == F.col("cell")).alias("same_cell"),
    )
    return (
        own.select(F.col("print").alias("a"), F.col("counts").alias("a_counts"), "half", F.col("cell").alias("at"))
        .join(met, ["half", "at"])
        .where(
            (~F.col("same_cell") | (F.col("a") < F.col("b")))
            & (_manhattan(F.col("a_counts"), F.col("b_counts")) <= max_bits)
            & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        )
        .select("a", "b")
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document with its group of near duplicates.

    Returns the id, ``text_hash`` (tells apart rows that share an id),
    ``fingerprint`` (bigint), ``component_id`` (the smallest id in the group)
    and ``component_text_hash`` (with ``component_id``, the one document that
    stands for the group). Null texts and texts without words share
    fingerprint zero. Null ids belong to a group like any other but name it
    only if all its ids are null. Repeated rows are returned as often as they
    occur. Other columns of ``docs`` are not read.
    """
    prints = stage(
        docs.select(
            F.col(f"`{id_column}`").alias("id"),
            F.xxhash64(F.col(f"`{text_column}`")).alias("text_hash"),
            fingerprints(F.col(f"`{text_column}`"), shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    # The smallest id, null only if there is no other, and its smallest text hash.
    named = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    copies = stage(prints.groupBy("fingerprint").agg(F.min(named).alias("first")), "copies")
    components = connected_components(close_fingerprints(copies, max_bits))
    in_group = copies.join(components, copies["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    firsts = in_group.groupBy("group").agg(F.min("first").alias("group_first"))
    groups = stage(
        in_group.join(firsts, "group").select(
            "fingerprint",
            F.col("group_first.id").alias("component_id"),
            F.col("group_first.text_hash").alias("component_text_hash"),
        ),
        "groups",
    )
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), "text_hash", "fingerprint", "component_id", "component_text_hash"
    )


def keep_one_per_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged.

    The document with the smallest id stays. Of repeated rows (same id and
    text) one stays.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, max_bits)
    stay = groups.select(F.col("component_id").alias("stay_id"), F.col("component_text_hash").alias("stay_hash")).distinct()
    rows = pack(docs, id=F.col(f"`{id_column}`"), text_hash=F.xxhash64(F.col(f"`{text_column}`")))
    kept = rows.join(stay, F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("text_hash") == F.col("stay_hash")), "left_semi")
    return unpack(kept.dropDuplicates(["id", "text_hash"]))
