"""Text quality by a sparse ensemble of rules.

Small decision trees over statistics of the text propose rules: every path
from a root is a conjunction of comparisons. A logistic regression with an L1
penalty gives weights to the few rules that matter. What is left is a plain
column expression, so scoring runs inside Spark's generated code on every text
of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadstats.llm.labels import labelled_sample
from squadstats.llm.rows import pack, unpack
from squadstats.llm.staging import stage

# A rule: (statistic, whether it must exceed the bound, bound), all of which must hold.
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of one text by name, never null; all are zero for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    characters = F.char_length(text)
    lines = F.split(text, "\n")

    def share(pattern: str) -> Column:
        rest = F.char_length(F.regexp_replace(text, F.lit(pattern), F.lit("")))
        return F.coalesce(F.try_divide(characters - rest, characters), F.lit(0.0))

    return {
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"[0-9]+"),
        "spaces": share(r"\s+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]+"),
        # A word that the same word follows. Matched one at a time, since a loop could overflow the stack on long runs.
        "echoed_words": share(r"(?<!\S)(\S+)\s(?=\1(?!\S))"),
        "repeated_lines": 1.0 - F.size(F.array_distinct(lines)) / F.size(lines),
    }


def simplest(rule: Rule) -> Rule:
    """The same rule with only the tightest bound for each statistic and direction, in fixed order."""
    bounds: dict[tuple[str, bool], float] = {}
    for name, above, bound in rule:
        tightest = max if above else min
        bounds[name, above] = tightest(bound, bounds.get((name, above), bound))
    return tuple((name, above, bound) for (name, above), bound in sorted(bounds.items()))


def tree_rules(node, path: Rule, names: list[str]) -> set[Rule]:
    """The rules of all paths below a tree node, those that end inside the tree included."""
    found = {simplest(path)} if path else set()
    if node.numDescendants():
        name, bound = names[node.split().featureIndex()], node.split().threshold()
        found |= tree_rules(node.leftChild(), (*path, (name, False, bound)), names)
        found |= tree_rules(node.rightChild(), (*path, (name, True, bound)), names)
    return found


def holds(rule: Rule, statistics: Column) -> Column:
    """1.0 where all comparisons of the rule hold, else 0.0."""
    met = F.lit(True)
    for name, above, bound in rule:
        met &= statistics[name] > bound if above else statistics[name] <= bound
    return met.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` compiles them to a column expression."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """The score (0 to 1) of a struct of statistics.

        The struct goes through a one-element array, so that it is computed
        once and not again for every comparison.
        """

        def weigh(values: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.weights.items():
                total += holds(rule, values) * weight
            return 1.0 / (1.0 + F.exp(-total))

        return F.transform(F.array(statistics), weigh)[0]


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    most_rows: int = 20_000,
    trees: int = 12,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Rules learnt from at most ``most_rows`` labelled documents (``doc_id``, ``text``).

    With labels of one kind only, or none, there is nothing to tell apart:
    the ensemble has no rules and scores everything as that kind, or 1.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, label, most_rows)
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    sample = stage(sample.select("label", *(c.alias(n) for n, c in statistics.items())), "quality-sample")
    kinds = [r[0] for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return RuleEnsemble(-10.0 if kinds == [0.0] else 10.0, {})
    features = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(features)
    rules = sorted(set().union(*(tree_rules(t._java_obj.rootNode(), (), names) for t in forest.trees)))
    found = sample.select("label", F.struct(*names).alias("s"))
    found = found.select("label", *(holds(rule, F.col("s")).alias(f"rule_{i}") for i, rule in enumerate(rules)))
    met = VectorAssembler(inputCols=found.columns[1:], outputCol="features").transform(found)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50).fit(met)
    return RuleEnsemble(
        float(lasso.intercept), {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, null texts like empty ones), replacing a column of that name."""
    scored = pack(docs, statistics=F.struct(*(c.alias(n) for n, c in text_statistics(F.col(f"`{text_column}`")).items())))
    return unpack(scored, quality_score=model.score(F.col("statistics")))
