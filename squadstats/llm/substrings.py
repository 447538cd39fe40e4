"""Removal of long passages that occur more than once in a corpus.

A passage is repeated if a window of so many words starts at two places or
more. Windows are far too many to group them all, so a count-min sketch goes
first:

1. Short runs of words are sampled by their hash and counted in the cells of
   a sketch, by partition, then merged. The smallest count among the sampled
   runs inside a window is never below the window's own count.
2. Only windows estimated to be repeated, or without a sampled run, are
   grouped exactly, by 128 bits of hash. What turns out to be unique is an
   exception of the text that holds it; there are few.
3. Every text drops the words of its estimated windows but for exceptions.

The sketch has a fixed size and is the only thing sent to every task. If it is
small for a corpus, more windows are grouped exactly; none is ever lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from squadstats.llm.rows import pack, unpack
from squadstats.llm.staging import stage

# One run of words in so many is sampled.
SAMPLED = np.uint64(6)
BITMAP_BITS = 32768


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring parts combined, in order."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + (left >> np.uint64(29)))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def run_hashes(words: list[bytes], window_words: int) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """Hashes of all short runs, the length of a run, and two hashes of all windows.

    Lengths double until they reach the window; two overlapping halves cover the rest.
    """
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    length, run, runs = 1, 1, hashes
    while 2 * length <= window_words:
        hashes = _joined(hashes[:-length], hashes[length:])
        length *= 2
        if 4 * length <= window_words:
            run, runs = length, hashes
    windows = len(words) - window_words + 1
    shift = window_words - length
    return runs, run, _joined(hashes[:windows], hashes[shift : shift + windows]), hashes[:windows]


def estimated_repeated(runs: np.ndarray, run: int, window_words: int, repeated: np.ndarray) -> np.ndarray:
    """Whether no sampled run inside each window was counted only once."""
    cells = _cells(runs, len(repeated) * 8)
    single = (runs % SAMPLED == 0) & (repeated[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 == 0)
    seen = np.concatenate([[0], np.cumsum(single)])
    inside = window_words - run + 1
    return seen[inside:] == seen[: len(seen) - inside]


def _cells(runs: np.ndarray, width: int) -> np.ndarray:
    return ((runs >> np.uint64(20)) % np.uint64(width)).astype(np.int64)


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def repeated_cells(texts: DataFrame, window_words: int, width: int) -> np.ndarray:
    """The merged sketch: a bitmap of the cells in which more than one run was counted."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for text in batch["text"]:
                words = _split(text)
                if len(words) >= window_words:
                    runs = run_hashes(words, window_words)[0]
                    found.append(_cells(runs[runs % SAMPLED == 0], width))
            cells, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"cell": cells.astype(np.int32), "n": np.minimum(n, 2).astype(np.int8)})

    counted = texts.select("text").mapInPandas(sketch, "cell int, n tinyint").groupBy("cell").agg(F.sum("n").alias("n"))
    several = counted.where("n > 1").select((F.col("cell") + 1).cast("bigint").alias("cell"))
    parts = several.groupBy(F.expr("bitmap_bucket_number(cell)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(cell))").alias("bits")
    )
    bitmap = np.zeros(width // 8, np.uint8)
    for row in parts.toLocalIterator():
        start = (row["part"] - 1) * BITMAP_BITS // 8
        bitmap[start : start + BITMAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def drop_repeated_passages(
    docs: DataFrame, text_column: str = "text", window_words: int = 35, sketch_bits: int = 27
) -> DataFrame:
    """``docs`` with the struct ``kept``: ``text``, ``n_words`` and ``n_removed``.

    ``text`` has the words (separated by ASCII whitespace) that lie in no
    repeated window, joined by single spaces. Every occurrence is removed, the
    first one too, and repeats inside one text count. Null texts and texts
    shorter than a window keep all they have; null becomes empty. A column
    ``kept`` of ``docs`` is replaced. ``2 ** sketch_bits`` cells are one bit
    each.
    """
    if window_words < 1 or sketch_bits < 15:
        raise ValueError("windows need a word and the sketch 2 ** 15 cells")
    spark = docs.sparkSession
    text = F.col(f"`{text_column}`")
    texts = docs.select(F.xxhash64(text).alias("text_hash"), text.alias("text"))
    shared = spark.sparkContext.broadcast(repeated_cells(texts, window_words, 1 << sketch_bits))

    def estimated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text_hash, text in zip(batch["text_hash"], batch["text"]):
                words = _split(text)
                if len(words) < window_words:
                    continue
                runs, run, windows, halves = run_hashes(words, window_words)
                at = np.flatnonzero(estimated_repeated(runs, run, window_words, shared.value))
                if len(at):
                    found.append((windows[at], halves[at], np.full(len(at), text_hash), at))
            if found:
                window, half, text_hash, at = map(np.concatenate, zip(*found))
                order = np.lexsort((half, window))
                window, half = window[order], half[order]
                new = np.concatenate([[True], (window[1:] != window[:-1]) | (half[1:] != half[:-1])])
                first = np.flatnonzero(new)
                n = np.diff(np.append(first, len(window)))
                yield pd.DataFrame(
                    {
                        "window": window[first].view(np.int64),
                        "half": half[first].view(np.int64),
                        "text_hash": text_hash[order[first]],
                        "at": at[order[first]].astype(np.int32),
                        "n": np.minimum(n, 2).astype(np.int8),
                    }
                )

    windows = texts.mapInPandas(estimated, "window bigint, half bigint, text_hash bigint, at int, n tinyint")
    unique = (
        windows.groupBy("window", "half")
        .agg(F.sum("n").alias("n"), F.min("text_hash").alias("of_text"), F.min("at").alias("at"))
        .where("n = 1")
    )
    exceptions = stage(unique.groupBy("of_text").agg(F.collect_list("at").alias("unique_at")), "unique-windows")

    @F.pandas_udf("text string, n_words bigint, n_removed bigint")
    def keep(texts: pd.Series, unique_at: pd.Series) -> pd.DataFrame:
        rows = []
        for text, unique in zip(texts, unique_at):
            words = _split(text)
            kept = words
            if len(words) >= window_words:
                runs, run, _, _ = run_hashes(words, window_words)
                repeated = estimated_repeated(runs, run, window_words, shared.value)
                if unique is not None:
                    repeated[np.asarray(unique, np.int64)] = False
                edges = np.zeros(len(words) + 1, np.int64)
                edges[: len(repeated)] += repeated
                edges[window_words:] -= repeated
                covered = np.cumsum(edges[:-1]) > 0
                kept = [word for word, drop in zip(words, covered.tolist()) if not drop]
            rows.append((b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    rows = pack(docs, text=text, text_hash=F.xxhash64(text))
    rows = rows.join(exceptions, F.col("text_hash") == F.col("of_text"), "left")
    return unpack(rows, kept=keep(F.col("text"), F.col("unique_at")))
