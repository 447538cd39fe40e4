"""Toxicity of a text by class-conditional character models.

One Kneser-Ney model is learnt from texts labelled toxic and one from ordinary
ones. Both count long letter sequences on their own and share the counts of
shorter ones, so that rare expressions count neither way. Log-likelihoods are
compared per letter: over the whole text, and for its most toxic word, since a
single one can make a long text toxic. A logistic curve, fitted on labelled
texts that the models have not seen, turns the two into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadstats.llm.charlm import CharacterModels, WordScores, count_ngrams, fit_models, in_portions
from squadstats.llm.rows import pack, unpack
from squadstats.llm.staging import stage

FEATURES = ["whole_text", "worst_word"]


@dataclass(frozen=True)
class ToxicityModel:
    """The two models and the logistic curve; ``models`` is None where only one kind was known."""

    models: CharacterModels | None
    weights: tuple[float, float]
    intercept: float


def _compare(text: Column, models: CharacterModels, spark) -> Column:
    """Struct of the log-likelihood ratios per letter: of the whole text and of its most toxic word."""
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("whole_text double, worst_word double")
    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordScores(shared.value)
        for texts in batches:
            rows = []
            for portion in in_portions(texts):
                for found, scores in zip(portion, words.of(portion)):
                    letters = np.fromiter(map(len, found), np.int64, len(found)) + 1
                    ratios = scores[:, 1] - scores[:, 0]
                    rows.append((ratios.sum() / letters.sum(), (ratios / letters).max()) if found else (0.0, 0.0))
            yield pd.DataFrame(rows, columns=FEATURES)

    return compare(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", order: int = 5, calibration_rows: int = 10_000
) -> ToxicityModel:
    """Learns from the documents (``doc_id``, ``text``) that ``labels`` marks 0 or 1.

    The curve is fitted on texts of each kind, at most half of ``calibration_rows``
    and about a quarter of what there is, weighted by how common the kind is.
    Letter sequences are counted over all other labelled texts. Ids labelled
    both ways count as 0. If only one kind is known, every text gets its score.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).cast("double").alias("label"))
    )
    quarter = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    by_kind = (
        quarter.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(calibration_rows // 2)
        for kind in (0, 1)
    )
    chosen = stage(DataFrame.unionByName(*by_kind), "toxicity-calibration")
    common, drawn = (dict(found.groupBy("label").count().collect()) for found in (known, chosen))
    counted = known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti").select(
        "doc_id", F.col("label").cast("int").cast("string").alias("kind")
    )
    # The labels grow with the corpus, so they are never broadcast.
    ngrams = count_ngrams(docs.select("doc_id", "text").join(counted.hint("merge"), "doc_id"), order)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    models = fit_models(ngrams, order, shared_backoff=True)
    kinds = {float(kind) for kind in models.levels}
    if len(kinds) == 2:
        compared = _compare(F.col("text"), models, docs.sparkSession)
        rows = stage(sample.select("label", compared.alias("ratios")).select("label", "ratios.*"), "toxicity-sample")
        kinds = {r[0] for r in rows.select("label").distinct().collect()}
    if len(kinds) < 2:
        return ToxicityModel(None, (0.0, 0.0), 10.0 if kinds == {1.0} else -10.0)
    weight = F.when(F.col("label") == 1, common[1.0] / drawn[1.0]).otherwise(common[0.0] / drawn[0.0])
    features = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.withColumn("weight", weight))
    curve = LogisticRegression(regParam=0.001, maxIter=50, weightCol="weight").fit(features)
    return ToxicityModel(models, tuple(map(float, curve.coefficients)), float(curve.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), replacing a column of that name. Null texts score like empty ones."""
    if model.models is None:
        return unpack(pack(docs), toxicity=1.0 / (1.0 + F.exp(F.lit(-model.intercept))))
    rows = pack(docs, ratios=_compare(F.col(f"`{text_column}`"), model.models, docs.sparkSession))
    total = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.weights):
        total += F.col("ratios")[name] * weight
    return unpack(rows, toxicity=1.0 / (1.0 + F.exp(-total)))
