"""Alignment of two tokenizers' tokens of the same texts, and how widely their links are shared.

Both tokenizers cut the same bytes, so their tokens line up wherever a token of
each ends at the same byte. Those common ends are found by a galloping
intersection: the shorter list of ends drives; for each of its ends a search of
doubling steps, then halving ones, goes on in the longer list from where the
last one stopped. Common ends slice the tokens into groups, and the tokens of
one group overlap. All pairs across a group are links.

How many documents hold a link is counted over the corpus. Documents are read in
blocks that list each pair of ids once; the lists are joined with the counts and
return to their blocks, so that no single link of a document is shuffled.
"""

from __future__ import annotations

import base64
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadstats.llm.arrays import list_array, text_slices
from squadstats.llm.pieces import MARKER, PieceTable, load_pieces, read_model
from squadstats.llm.rows import unpack
from squadstats.llm.staging import stage

# How byte-level BPE cuts a text before it merges bytes: English endings, letters, digits,
# other characters, each with one space before them, and white space.
BYTE_BPE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Unicode's white space. Very long stretches of it exhaust the tokenizer's pattern matching.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(f"({SPACE}{{1000,}})(?!{SPACE.replace('[', '[^')})")
# Room for the ids of any vocabulary.
ID_BITS = 17

PARTS = ["a", "b", "a_sizes", "b_sizes"]
Alignment = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
ALIGNMENT = ", ".join(f"{part} array<int>" for part in PARTS)
KNOWN = ["n_a", "n_b", "n_groups", "summary"]
COUNTED = ["n_links", "n_best", "count_sum"]
CODED = "n_a bigint, n_b bigint, n_groups bigint, summary string, block string, codes array<int>, times array<bigint>, pairs array<bigint>, holders array<bigint>"


@lru_cache(maxsize=2)
def load_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class RankEncoder:
    """Byte-level BPE of whole texts."""

    def __init__(self, content: bytes):
        self.words, self.one_word = (
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=load_ranks(content), special_tokens={})
            for pattern in (BYTE_BPE_WORDS, r"[\s\S]+")
        )

    def encode(self, text: str) -> np.ndarray:
        # White space before the last of it is one word, so long stretches can be encoded as such.
        parts = LONG_SPACE.split(text)
        ids = [(self.one_word if i % 2 else self.words).encode_ordinary(part) for i, part in enumerate(parts)]
        return np.fromiter(chain.from_iterable(ids), np.int32)


def rank_sizes(content: bytes) -> np.ndarray:
    """How many bytes each id stands for."""
    ranks = load_ranks(content)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return sizes


def piece_sizes(model: bytes) -> np.ndarray:
    """How many bytes each id stands for: one for pieces such as ``<0x0A>``, and for a marker."""
    pieces = load_pieces(model)
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return np.array([1 if pieces.is_byte(i) else len(name.replace(MARKER, " ").encode()) for i, name in enumerate(names)])


def common_places(shorter: list[int], longer: list[int]) -> tuple[list[int], list[int]]:
    """The places, in each of two ascending lists, of the values that both hold."""
    in_shorter, in_longer = [], []
    low, size = 0, len(longer)
    longer = [*longer, float("inf")]
    for place, value in enumerate(shorter):
        if longer[low] < value:
            high, step = low + 1, 2
            while high < size and longer[high] < value:
                low = high
                high += step
                step *= 2
            low = bisect_left(longer, value, low + 1, min(high, size))
        if longer[low] == value:
            in_shorter.append(place)
            in_longer.append(low)
            low += 1
    return in_shorter, in_longer


def slice_groups(a_bytes: np.ndarray, b_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From the tokens' lengths in bytes: how many tokens of each side every group has."""
    a_stops, b_stops = a_bytes.cumsum().tolist(), b_bytes.cumsum().tolist()
    if len(a_stops) <= len(b_stops):
        a_places, b_places = common_places(a_stops, b_stops)
    else:
        b_places, a_places = common_places(b_stops, a_stops)
    return np.diff(a_places, prepend=-1), np.diff(b_places, prepend=-1)


class Aligner:
    """Both tokenizers, side by side."""

    def __init__(self, ranks: bytes, model: bytes):
        self.encoder, self.table = RankEncoder(ranks), PieceTable(model)
        self.a_bytes, self.b_bytes = rank_sizes(ranks), piece_sizes(model)
        self.unknown = load_pieces(model).unk_id()

    def align(self, texts: list[str]) -> list[Alignment]:
        return [self._align(text, b) for text, b in zip(texts, self.table.encode(texts))]

    def _align(self, text: str, b: np.ndarray) -> Alignment:
        # Byte-level BPE keeps every byte. SentencePiece keeps all but markers and what it has no piece for.
        if not text or MARKER in text or (b == self.unknown).any():
            return (np.array([], np.int32),) * 4
        a = self.encoder.encode(" " + text)
        return a, b, *slice_groups(self.a_bytes[a], self.b_bytes[b])


def _text(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`"), F.lit(""))


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the struct ``alignment``: ``a``, ``b``, ``a_sizes`` and ``b_sizes``.

    ``a`` are the byte-level BPE ids of a space and the text, ``b`` the
    SentencePiece ids of the text. The first group holds the first ``a_sizes[0]``
    and ``b_sizes[0]`` of them, the next group those that follow, and so on.
    Texts that are null or empty, or that either tokenizer does not give back
    byte by byte, have four empty arrays. A column ``alignment`` of ``docs`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((Path(ranks_file).read_bytes(), read_model(model_file)))

    @F.arrow_udf(ALIGNMENT)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(*shared.value)
        for texts in text_slices(batches):
            parts = zip(*aligner.align(texts))
            yield pa.StructArray.from_arrays([list_array(part, pa.int32()) for part in parts], PARTS)

    return docs.withColumn("alignment", align(_text(text_column)))


@lru_cache
def written_ids(after: str) -> np.ndarray:
    """Every id up to the largest possible as text, followed by ``after``."""
    return np.array([f"{i}{after}" for i in range(1 << ID_BITS)], object)


def write_groups(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """Groups as text, such as ``1,2|7;3|8,9``: ids of both sides, with ``;`` between groups."""
    written = np.empty(len(a) + len(b), object)
    a_ends, b_ends = a_sizes.cumsum(), b_sizes.cumsum()
    # Before a group's ids of one side stand that side's earlier ids and, of the other side, those of earlier groups.
    for ids, sizes, ends, others, after in ((a, a_sizes, a_ends, b_ends - b_sizes, "|"), (b, b_sizes, b_ends, a_ends, ";")):
        places = np.arange(len(ids)) + np.repeat(others, sizes)
        written[places] = written_ids(",")[ids]
        written[places[ends - 1]] = written_ids(after)[ids[ends - 1]]
    return "".join(written)[:-1]


def different(ids: list[np.ndarray], sizes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every group's different ids: numbers of the groups, the ids, and how often each occurs in its group."""
    sizes = np.concatenate(sizes)
    keys, times = np.unique(
        np.repeat(np.arange(len(sizes)), sizes) << ID_BITS | np.concatenate(ids).astype(np.int64), return_counts=True
    )
    return keys >> ID_BITS, keys & ((1 << ID_BITS) - 1), times


def code_block(aligned: list[Alignment]) -> dict[str, pa.Array]:
    """Links of some documents: ``pairs`` of ids and their numbers of ``holders`` in the first
    row, and for each document the ``codes`` of its pairs and how many ``times`` it links them."""
    a, b, a_sizes, b_sizes = zip(*aligned)
    groups = np.array(list(map(len, a_sizes)))
    a_group, a, a_times = different(a, a_sizes)
    b_group, b, b_times = different(b, b_sizes)
    # Each of a group's ids of one side meets each of the other side.
    partners = np.bincount(b_group, minlength=groups.sum())
    first = partners.cumsum() - partners
    meets = partners[a_group]
    left = np.repeat(np.arange(len(a)), meets)
    right = np.arange(len(left)) + np.repeat(first[a_group] - (meets.cumsum() - meets), meets)
    document = np.repeat(np.arange(len(groups)), groups)[a_group][left]
    keys = document << 2 * ID_BITS | a[left] << ID_BITS | b[right]
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], (a_times[left] * b_times[right])[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, times = keys[starts], np.add.reduceat(times, starts) if len(starts) else times
    pairs, codes, holders = np.unique(keys & ((1 << 2 * ID_BITS) - 1), return_inverse=True, return_counts=True)
    cuts = np.searchsorted(keys >> 2 * ID_BITS, np.arange(1, len(groups)))
    later = [[]] * (len(groups) - 1)
    return {
        "block": pa.array([uuid.uuid4().hex] * len(groups)),
        "codes": list_array(np.split(codes, cuts), pa.int32()),
        "times": list_array(np.split(times, cuts), pa.int64()),
        "pairs": list_array([pairs, *later], pa.int64()),
        "holders": list_array([holders, *later], pa.int64()),
    }


def count_links(
    docs: DataFrame,
    ranks_file: str,
    model_file: str,
    text_column: str = "text",
    summary: Callable[..., str] = lambda *alignment: "",
) -> DataFrame:
    """``docs`` with the struct ``links`` in place of the text.

    Texts are aligned as ``align_tokens`` does, and a pair of ids counts as many
    documents as hold it linked, repeated rows each time. The struct has the
    numbers of tokens ``n_a`` and ``n_b`` and of groups ``n_groups``; the number of
    linked tokens ``n_links``; how many of the links have the highest count that
    their ``a`` id has anywhere, ``n_best``; the sum of the links' counts,
    ``count_sum``; and what ``summary`` makes of the alignment's four arrays. All
    numbers are 0 for documents without tokens. An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((Path(ranks_file).read_bytes(), read_model(model_file)))

    @F.arrow_udf(CODED)
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(*shared.value)
        for texts in text_slices(batches):
            aligned = aligner.align(texts)
            a, b, groups, _ = ([len(row[part]) for row in aligned] for part in range(4))
            columns = {"n_a": a, "n_b": b, "n_groups": groups, "summary": [summary(*row) for row in aligned]}
            columns |= code_block(aligned)
            yield pa.StructArray.from_arrays(list(map(pa.array, columns.values())), list(columns))

    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_column)).alias("row")
    coded = stage(docs.select(others, code(_text(text_column)).alias("coded")), "links").select("row", "coded.*")
    listed = coded.select(
        "block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("code", "found")
    )
    same_pair = Window.partitionBy("found.pairs")
    counted = stage(
        listed.select(
            "block",
            "code",
            F.shiftright("found.pairs", ID_BITS).cast("int").alias("a"),
            F.sum("found.holders").over(same_pair).alias("count"),
        ),
        "link-counts",
    )
    # One row for each id of a vocabulary, whatever the size of the corpus.
    highest = counted.groupBy("a").agg(F.max("count").alias("highest"))
    answers = counted.join(F.broadcast(highest), "a").select(
        "block", "code", "count", (F.col("count") == F.col("highest")).cast("bigint").alias("best")
    )

    def answer(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs["code"].to_numpy().argsort()
        codes, times = (documents[name].combine_chunks() for name in ("codes", "times"))
        stops = np.concatenate([[0], np.asarray(codes.value_lengths()).cumsum()])
        found, weights = codes.flatten().to_numpy(), times.flatten().to_numpy()

        def total(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], values.cumsum()])[stops]), pa.int64())

        best, count = (pairs[name].to_numpy()[place][found] for name in ("best", "count"))
        known = {name: documents[name] for name in ("row", *KNOWN)}
        return pa.table(known | {"n_links": total(weights), "n_best": total(weights * best), "count_sum": total(weights * count)})

    result = T.StructType([coded.schema[name] for name in ("row", *KNOWN)])
    for name in COUNTED:
        result.add(name, T.LongType())
    documents = coded.drop("pairs", "holders").groupBy("block")
    summed = documents.cogroup(answers.groupBy("block")).applyInArrow(answer, result)
    return unpack(summed, links=F.struct(*KNOWN, *COUNTED))
