"""Benchmark passages inside training documents, by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words. A document contains
a window only if it contains all of its words, so one word is a sufficient
prefix to join on, and the rarest one lets the fewest places through:

1. Word counts over the whole corpus order the benchmark's vocabulary by rarity.
2. Each window is filed under its rarest word and that word's position.
3. Documents look up their words; a match fixes where the window would start,
   which must lie inside the document with room for the window's length.
4. What remains is compared word by word.

The benchmark is taken in blocks of bounded size, each of which is small
enough to be sent to every task; the documents are never shuffled. Where it needs
several blocks, what one finds is written before the next is loaded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadstats.llm.rows import pack, unpack
from squadstats.llm.staging import stage

# Everything but digits, letters and non-ASCII bytes separates words; capitals become small letters.
WORD_BYTES = bytes(
    b if b > 127 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else ord(" ")
    for b in range(256)
)

RESULT = "n_words bigint, first array<bigint>, stop array<bigint>, items array<string>"


def split_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def item_windows(words: list[bytes], window_words: int) -> list[bytes]:
    """All windows of an item; a shorter item is one window, one without words none."""
    if not words:
        return []
    size = min(window_words, len(words))
    return [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]


def _word_counts(docs: DataFrame, text: Column, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in the whole corpus."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(filter(known.value.__contains__, split_words(text)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counted = docs.select(text.alias("text")).mapInPandas(count, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _file_by_rarest(windows: dict[bytes, list[str]], counts: dict[bytes, int]) -> dict:
    """rarest word -> (its position, window length) -> window -> item ids."""
    index: dict[bytes, dict[tuple[int, int], dict[bytes, list[str]]]] = {}
    for window, items in windows.items():
        words = window.split()
        at = min(range(len(words)), key=lambda i: (counts.get(words[i], 0), words[i], i))
        index.setdefault(words[at], {}).setdefault((at, len(words)), {})[window] = items
    return index


def find_windows(words: list[bytes], index: dict) -> tuple[list[int], list[int], list[str]]:
    """Merged word ranges covered by windows of the index, and the ids of their items."""
    ranges, items = [], set()
    for i, word in enumerate(words):
        if word in index:
            for (at, length), windows in index[word].items():
                start = i - at
                if start >= 0 and start + length <= len(words):
                    found = windows.get(b" ".join(words[start : start + length]))
                    if found is not None:
                        ranges.append((start, start + length))
                        items.update(found)
    first: list[int] = []
    stop: list[int] = []
    for a, b in sorted(ranges):
        if stop and a <= stop[-1]:
            stop[-1] = max(stop[-1], b)
        else:
            first.append(a)
            stop.append(b)
    return first, stop, sorted(items)


def _matches(text: Column, shared: Broadcast) -> Column:
    @F.pandas_udf(RESULT)
    def match(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = split_words(text)
            rows.append((len(words), *find_windows(words, shared.value)))
        return pd.DataFrame(rows, columns=["n_words", "first", "stop", "items"])

    return match(text)


def _covered(ranges: Column) -> Column:
    """Number of words that lie in any of the (first, stop) ranges, which may overlap."""
    start = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("total"))
    return F.aggregate(
        F.array_sort(ranges),
        start,
        lambda a, r: F.struct(
            F.greatest(a["upto"], r["stop"]).alias("upto"),
            (a["total"] + F.greatest(F.lit(0), r["stop"] - F.greatest(a["upto"], r["first"]))).alias("total"),
        ),
        lambda a: a["total"],
    )


def mark_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = 13,
    block_bytes: int = 32_000_000,
) -> DataFrame:
    """``docs`` with the column ``passages``: a struct of what was found in each text.

    ``n_words``: words of the text; ``n_hit``: those inside an occurring
    window; ``items``: sorted ids (as text) of the items with an occurring
    window; ``ranges``: the word ranges hit (``first`` to before ``stop``). A
    column ``passages`` of ``docs`` is replaced. Null texts have no words.
    Items without an id mark words but are not named. An empty benchmark hits
    nothing. ``block_bytes`` bounds the benchmark text whose windows are in memory
    at once; where there are several blocks, each costs a pass over the documents
    and a written copy of them.
    """
    text = F.col(f"`{text_column}`")
    items = benchmark.select(
        F.col(f"`{item_column}`").cast("string").alias("item"), F.col(f"`{item_text_column}`").alias("text")
    ).where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    marked, packed_text = pack(docs), F.col("row").getField(text_column)
    for block in range(blocks):
        windows: dict[bytes, list[str]] = {}
        for item, item_text in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect():
            for window in item_windows(split_words(item_text), window_words):
                windows.setdefault(window, [])
                if item is not None:
                    windows[window].append(item)
        counts = _word_counts(docs, text, {w for window in windows for w in window.split()}) if windows else {}
        shared = docs.sparkSession.sparkContext.broadcast(_file_by_rarest(windows, counts))
        marked = marked.withColumn(f"block_{block}", _matches(packed_text, shared))
        if blocks > 1:
            marked = stage(marked, "benchmark-passages")
            shared.unpersist()
    parts = [F.col(f"block_{i}") for i in range(blocks)]
    ranges = F.concat(*(F.arrays_zip(p["first"].alias("first"), p["stop"].alias("stop")) for p in parts))
    passages = F.struct(
        parts[0]["n_words"].alias("n_words"),
        _covered(ranges).alias("n_hit"),
        F.array_sort(F.array_distinct(F.concat(*(p["items"] for p in parts)))).alias("items"),
        ranges.alias("ranges"),
    )
    return unpack(marked, passages=passages)


def is_contaminated(passages: Column, share: float = 0.05) -> Column:
    """Whether at least ``share`` of a document's words, and at least one, come from the benchmark."""
    return (passages["n_hit"] > 0) & (passages["n_hit"] >= F.lit(share) * passages["n_words"])
