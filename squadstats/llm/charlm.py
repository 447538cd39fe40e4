"""Interpolated Kneser-Ney models over the characters of words.

A word is read letter by letter from the blanks before it to the blank behind
it. Words therefore score alone, and a text's log-likelihood is the sum over its
words, of which each distinct one is scored once.

N-grams are counted with Spark over every text given, by class. Shorter ones
have continuation counts: the number of different letters they follow. A model
keeps, for each length, sorted arrays of n-gram hashes with log-probabilities,
and of history hashes with the weight of their backoff. Its size depends on the
number of different letter sequences in words, not on the number of texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadstats.llm.staging import stage

DISCOUNT = 0.75
WORDS_AT_ONCE = 200_000
WORDS_KEPT = 500_000
LETTERS_AT_ONCE = 4_000_000
# ASCII characters that are no letters separate words. In UTF-8, all others have bytes from 128 only.
TO_BLANK = bytes(code if code >= 128 or chr(code).isalpha() else ord(" ") for code in range(256))


def letter_words(text: str | None) -> list[str]:
    """The words of a text in small letters, split at everything in ASCII that is no letter."""
    letters = (text or "").lower().encode("utf-8", "surrogatepass").translate(TO_BLANK)
    return letters.decode("utf-8", "surrogatepass").split()


def hashed(grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of code points."""
    keys = np.zeros(len(grams), np.uint64)
    for column in range(grams.shape[1]):
        keys = (keys ^ grams[:, column]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys


def word_ngrams(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams in ``words``, which of them stands at each letter, and the word of each letter.

    Every letter, and the blank behind each word, ends one n-gram.
    """
    gap = " " * (order - 1)
    codes = np.frombuffer(f"{gap}{gap.join(words)}{gap}".encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), lengths)
    ends = np.arange(len(word)) + order - 1 + word * (order - 2)
    windows = np.lib.stride_tricks.sliding_window_view(codes, order)[ends - order + 1]
    keys = hashed(windows)
    # Numbers are given in order of appearance, which is the order of the first windows, too.
    which, _ = pd.factorize(keys)
    return windows[~pd.Series(keys).duplicated().to_numpy()], which, word


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """``kind``, ``gram``, ``n``: all n-grams of the texts (columns ``kind``, ``text``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter[str]] = {}
        for batch in batches:
            for kind, text in zip(batch["kind"], batch["text"]):
                words.setdefault(kind, Counter()).update(letter_words(text))
            if sum(map(len, words.values())) > WORDS_AT_ONCE:
                yield from map(ngrams, words, words.values())
                words = {}
        yield from map(ngrams, words, words.values())

    def ngrams(kind: str, words: Counter[str]) -> pd.DataFrame:
        if not words:
            return pd.DataFrame({"kind": [], "gram": [], "n": []})
        grams, which, word = word_ngrams(list(words), order)
        times = np.fromiter(words.values(), np.int64, len(words))[word]
        n = np.bincount(which, times, minlength=len(grams)).astype(np.int64)
        text = np.ascontiguousarray(grams).view(f"<U{order}").ravel()
        return pd.DataFrame({"kind": kind, "gram": text.astype(object), "n": n})

    counted = texts.select("kind", "text").mapInPandas(count, "kind string, gram string, n bigint")
    return stage(counted.groupBy("kind", "gram").agg(F.sum("n").alias("n")), "ngrams")


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float | np.ndarray) -> np.ndarray:
    """The value of each wanted key in the sorted ``keys``, else ``missing``."""
    if not len(keys):
        return np.broadcast_to(missing, wanted.shape)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


@dataclass(frozen=True)
class Level:
    """N-grams of one length."""

    grams: np.ndarray
    log_p: np.ndarray
    histories: np.ndarray
    log_backoff: np.ndarray

    def extend(self, shorter: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Log-probabilities of the last letters, from those under one letter of history less."""
        backed_off = shorter + _lookup(self.histories, self.log_backoff, hashed(grams[:, :-1]), 0.0)
        return _lookup(self.grams, self.log_p, hashed(grams), backed_off)


def _level(grams: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> Level:
    """Counts of one length, discounted and interpolated with the probabilities under shorter histories."""
    histories, which = np.unique(hashed(grams[:, :-1]), return_inverse=True)
    total, kinds = np.bincount(which, n), np.bincount(which)
    backoff = DISCOUNT * kinds / total
    p = (n - DISCOUNT) / total[which] + backoff[which] * np.exp(shorter)
    keys = hashed(grams)
    order = np.argsort(keys)
    return Level(keys[order], np.log(p)[order].astype(np.float32), histories, np.log(backoff).astype(np.float32))


class WordScores:
    """Scores of the words met so far in a task, so that each is scored once."""

    def __init__(self, models: CharacterModels) -> None:
        self.models = models
        # A word that is looked up for the first time gets the next row.
        self.rows: dict[str, int] = defaultdict(count().__next__)
        self.scores = np.zeros((0, len(models.levels)))

    def of(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """For each text's words, one row of log-likelihoods per word."""
        if len(self.rows) > WORDS_KEPT:
            self.__init__(self.models)
        known = len(self.rows)
        rows = [np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words)) for words in texts]
        new = list(islice(self.rows, known, None))
        if new:
            self.scores = np.concatenate([self.scores, self.models.word_scores(new)])
        return (self.scores.take(row, axis=0) for row in rows)


def in_portions(texts: pd.Series) -> Iterator[list[list[str]]]:
    """The words of the texts, a limited number of texts' words at a time."""
    portion: list[list[str]] = []
    letters = 0
    for text in texts:
        portion.append(letter_words(text))
        letters += len(text or "")
        if letters > LETTERS_AT_ONCE:
            yield portion
            portion, letters = [], 0
    if portion:
        yield portion


@dataclass(frozen=True)
class CharacterModels:
    """One model for each kind of text; ``levels[kind]`` goes from single letters to the longest n-grams."""

    order: int
    log_unseen: float
    levels: dict[str, list[Level]]

    def score(self, grams: np.ndarray, levels: list[Level]) -> np.ndarray:
        log_p = np.full(len(grams), self.log_unseen)
        for length, level in enumerate(levels, 1):
            log_p = level.extend(log_p, grams[:, self.order - length :])
        return log_p

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word (rows) under each kind's model (columns, in the order of ``levels``)."""
        grams, which, word = word_ngrams(words, self.order)
        return np.stack(
            [np.bincount(word, self.score(grams, levels)[which], minlength=len(words)) for levels in self.levels.values()],
            axis=1,
        )


def fit_models(longest: DataFrame, order: int, shared_backoff: bool = False) -> CharacterModels:
    """Models from the table of ``count_ngrams``.

    With ``shared_backoff``, only the longest n-grams are counted by kind;
    shorter histories use the counts of all texts together.
    """
    tables = {order: longest}
    above = longest.select(F.lit("").alias("kind"), "gram").distinct() if shared_backoff else longest
    for length in range(order - 1, 0, -1):
        above = stage(
            above.groupBy("kind", F.substring("gram", 2, length).alias("gram")).agg(F.count("*").alias("n")), "shorter"
        )
        tables[length] = above
    letters = tables[1].select("gram").distinct().count()
    models = CharacterModels(order, -float(np.log(letters + 1)), {})
    lower: dict[str, list[Level]] = {}
    for length in range(1, order + 1):
        table = tables[length].toArrow().to_pandas()
        shared = lower.get("", []) if shared_backoff else []
        for kind, rows in sorted(table.groupby("kind")):
            grams = rows["gram"].to_numpy(f"<U{length}").view(np.uint32).reshape(-1, length)
            levels = shared if shared_backoff else lower.get(kind, [])
            padded = np.concatenate([np.zeros((len(grams), order - length), np.uint32), grams], axis=1)
            lower[kind] = [*levels, _level(grams, rows["n"].to_numpy(), models.score(padded, levels))]
    models.levels.update((kind, lower[kind]) for kind in sorted(lower) if len(lower[kind]) == order)
    return models
