"""Text quality from a sparse ensemble of rules.

Small trees are grown on statistics of labelled texts; every path in them is a
rule, a conjunction of thresholds.  A logistic model with a lasso penalty
keeps few rules, and those are compiled into one Spark column expression.
"""

from __future__ import annotations

import math
import operator
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.llm.common import UPPER, documents_at, fold, free_name, labelled_sample, labels_at, text_of

#: At most this many labelled documents train the model.
TRAINING_ROWS = 12_000
FOLDS, HELD_OUT = 3, 1
TREES, DEPTH = 24, 3
PENALTY = 0.0005
#: Groups of characters whose share of a text is measured.
MARKS = [UPPER.encode(), b"#$%&*+<=>@\\^_`{|}~", b"|", b"!", b".,;:", b"0123456789", b"\n"]
LINE_ENDS = re.compile(r"[.!?\n]+")
#: A condition: feature position, threshold, and whether the value lies above it.
Rule = tuple[tuple[int, float, bool], ...]


def text_statistics(text: str) -> list[float]:
    """The statistics that rules may use; they read the whole text."""
    body, words, lines = text.encode(), text.split(), LINE_ENDS.split(text)
    n, count = max(1, len(body)), max(1, len(words))
    return [
        math.log1p(len(text)),
        *[(len(body) - len(body.translate(None, marks))) / n for marks in MARKS],
        len(text) / count,
        len(set(words)) / count,
        sum(map(operator.eq, words, words[1:])) / count,
        len(set(lines)) / len(lines),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


def with_statistics(df: DataFrame, name: str) -> DataFrame:
    """Add the statistics as a generated column, which is computed once however many rules read it."""
    return df.select("*", F.explode(F.array(statistics_of(text_of(df)))).alias(name))


def grow(x: np.ndarray, residual: np.ndarray, depth: int, path: Rule = ()) -> list[Rule]:
    """Paths of a least-squares tree on up to 32 quantile thresholds per feature."""
    if depth == 0 or len(x) < 40:
        return []
    best = (1e-9, 0, 0.0)
    base = residual.sum() ** 2 / len(x)
    for j in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, j], np.linspace(0.01, 0.99, 32))):
            high = x[:, j] > cut
            n = high.sum()
            if 10 <= n <= len(x) - 10:
                total = residual[high].sum()
                gain = total**2 / n + (residual.sum() - total) ** 2 / (len(x) - n) - base
                best = max(best, (gain, j, float(cut)))
    if best[0] <= 1e-9:
        return []
    _, j, cut = best
    high, rules = x[:, j] > cut, []
    for side, rows in ((True, high), (False, ~high)):
        rule = (*path, (j, cut, side))
        rules += [rule, *grow(x[rows], residual[rows], depth - 1, rule)]
    return rules


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, j] > cut) == side for j, cut, side in rule])


def lasso_logistic(z: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic model with an L1 penalty, by accelerated proximal steps."""
    z = np.column_stack([np.ones(len(z)), z])
    rate = 4 * len(z) / max(np.linalg.norm(z, 2) ** 2, 1e-9)
    weights = ahead = np.zeros(z.shape[1])
    for step in range(1, steps + 1):
        slope = z.T @ (1 / (1 + np.exp(-z @ ahead)) - y) / len(z)
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        weights, ahead = new, new + (step - 1) / (step + 2) * (new - weights)
    return float(weights[0]), weights[1:]


@dataclass
class RuleEnsemble:
    """An intercept and weighted rules; without any it scores 0.5."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, statistics: Column) -> Column:
        """Probability of label 1 as a column expression."""

        def row(rule: Rule, weight: float) -> Column:
            tests = [F.struct(F.lit(j).alias("at"), F.lit(cut).alias("cut"), F.lit(side).alias("side")) for j, cut, side in rule]
            return F.struct(F.lit(weight).alias("weight"), F.array(*tests).alias("tests"))

        def add(total: Column, rule: Column) -> Column:
            held = F.forall(rule["tests"], lambda t: (F.get(statistics, t["at"]) > t["cut"]) == t["side"])
            return total + F.when(held, rule["weight"]).otherwise(0.0)

        # The rules are one constant array: spelled out, they outgrow what the JVM takes as one method.
        total = F.lit(self.intercept)
        if self.rules:
            total = F.aggregate(F.array(*[row(*r) for r in self.rules]), total, add)
        return 1 / (1 + F.exp(-total))


def train_rules(sample: DataFrame) -> RuleEnsemble:
    """Fit the ensemble on (text, label) rows; the sample's size must be bounded."""
    rows = with_statistics(sample, "x").select("x", "label", "doc_id").orderBy("doc_id").collect()
    if not rows:
        return RuleEnsemble(0.0, [])
    x, y = np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows])
    score, found = np.full(len(y), np.log((y.mean() + 0.01) / (1.01 - y.mean()))), {}
    rng = np.random.default_rng(7)
    for _ in range(TREES):
        residual = y - 1 / (1 + np.exp(-score))
        part = rng.random(len(y)) < 0.6
        rules = grow(x[part], residual[part], DEPTH)
        for rule in rules:
            found.setdefault(rule)
        if rules:
            z = np.column_stack([holds(r, x) for r in rules]).astype(float)
            score += 0.3 * z @ np.linalg.lstsq(z.T @ z + np.eye(len(rules)), z.T @ residual, rcond=None)[0] * 4
    rules = list(found)
    if not rules:
        return RuleEnsemble(float(score[0]), [])
    intercept, weights = lasso_logistic(np.column_stack([holds(r, x) for r in rules]).astype(float), y, PENALTY)
    return RuleEnsemble(intercept, [(r, float(w)) for r, w in zip(rules, weights) if w])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    Only the text enters a score.  NULL texts are empty and scored like any
    text; repeated rows are all returned; extra columns are ignored; without
    labels every score is 0.5; an empty table gives an empty result.
    """
    model = train_rules(labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, TRAINING_ROWS))
    rows = with_statistics(docs.select("doc_id", text_of(docs).alias("text")), "x")
    rows = rows.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), model.score(F.col("x")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored below 0.5; columns unchanged.

    NULL texts are scored as empty ones; equal rows stay or go together; an
    empty table stays empty.
    """
    model = train_rules(labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, TRAINING_ROWS))
    x = free_name(docs, "x")
    return with_statistics(docs, x).where(model.score(F.col(x)) >= 0.5).drop(x)


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(documents_at(spark, data_dir), labels_at(spark, data_dir))
