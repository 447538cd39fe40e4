"""Language of a text by character models.

Each language has an interpolated Kneser-Ney model. A text is given the
language under which its letters have the lowest cross-entropy. How high that
may be is calibrated on known texts, so text in a language that was never learnt can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadstats.llm.charlm import CharacterModels, WordScores, count_ngrams, fit_models, in_portions
from squadstats.llm.rows import pack, unpack

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModels:
    """Character models by language, and the highest cross-entropy that is still accepted for each."""

    models: CharacterModels
    highest: dict[str, float]


def _guess(text: Column, models: CharacterModels, spark) -> Column:
    """Struct of the best language, its share among all and its cross-entropy per letter."""
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("language string, score double, cross_entropy double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordScores(shared.value)
        languages = list(shared.value.levels)
        for texts in batches:
            rows = []
            for portion in in_portions(texts):
                for found, scores in zip(portion, words.of(portion)):
                    if not found or not languages:
                        rows.append((UNDETERMINED, 0.0, None))
                        continue
                    per_letter = scores.sum(axis=0) / (sum(map(len, found)) + len(found))
                    best = int(per_letter.argmax())
                    share = 1.0 / np.exp(per_letter - per_letter[best]).sum()
                    rows.append((languages[best], float(share), float(-per_letter[best])))
            yield pd.DataFrame(rows, columns=["language", "score", "cross_entropy"])

    return guess(text)


def fit_languages(docs: DataFrame, order: int = 5, accepted: float = 0.999) -> LanguageModels:
    """Models from all texts of ``docs`` (``lang``, ``text``) whose language is not null.

    A language's bound of rejection is a quantile (``accepted``) of the
    cross-entropies of all its texts that are recognised. They are rounded up
    to four decimals, so that few different values have to be kept.
    """
    known = docs.where("lang is not null and text is not null").select(F.col("lang").alias("kind"), "text")
    models = fit_models(count_ngrams(known, order), order)
    scored = known.select("kind", _guess(F.col("text"), models, docs.sparkSession).alias("guess"))
    right = F.when(F.col("kind") == F.col("guess.language"), F.col("guess.cross_entropy"))
    quantile = F.expr(f"percentile_disc({accepted}) WITHIN GROUP (ORDER BY rounded)") / 10_000
    rounded = scored.select("kind", F.ceil(right * 10_000).alias("rounded"))
    bounds = rounded.groupBy("kind").agg(quantile.alias("highest")).where("highest is not null").collect()
    return LanguageModels(models, {r["kind"]: r["highest"] for r in bounds})


def identify_language(docs: DataFrame, fitted: LanguageModels, text_column: str = "text") -> DataFrame:
    """``docs`` with the struct ``language``: ``language``, ``score`` and ``accepted``.

    ``language`` is ``und`` for a null text, one without letters, or if
    nothing was learnt; its score is 0. ``score`` (0 to 1) compares the
    best language with the others. ``accepted`` is false where the text fits
    no learnt language well. A column ``language`` of ``docs`` is replaced.
    """
    text = F.col(f"`{text_column}`")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    guess = F.col("guess")
    highest = F.lit(None).cast("double")
    for language, bound in fitted.highest.items():
        highest = F.when(guess["language"] == language, F.lit(bound)).otherwise(highest)
    rows = pack(docs, lettered=lettered, guess=_guess(text, fitted.models, docs.sparkSession))
    return unpack(
        rows,
        language=F.struct(
            F.when(F.col("lettered"), guess["language"]).otherwise(UNDETERMINED).alias("language"),
            F.when(F.col("lettered"), guess["score"]).otherwise(0.0).alias("score"),
            F.coalesce(F.col("lettered") & (guess["cross_entropy"] <= highest), F.lit(False)).alias("accepted"),
        ),
    )
