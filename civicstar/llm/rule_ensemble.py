"""Quality classifier: a sparse ensemble of readable rules.

Shallow boosted trees over text statistics propose rules: every path from a
root to a node is a conjunction such as "symbols per word > 0.1 and capitals <=
0.2".  A logistic regression with a lasso penalty keeps the few rules that
matter and weighs them.  The kept rules become one Spark column expression, so
scoring a corpus is a single pass without Python.

Only the fit runs on the driver, on at most ``max_rows`` labelled rows of a few
numbers each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.text import statistics
from civicstar.session import written

MAX_TRAINING_ROWS = 20_000

# Inputs of the rules: ratios of two text statistics.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "odd_word_share": ("n_odd_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "shouts_per_word": ("n_shouts", "n_words"),
}

# A condition is (feature, True for "greater than" or False for "at most", threshold).
Rule = tuple[tuple[str, bool, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept on the log-odds scale."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of label 1 from columns named as the features."""
        odds = F.lit(float(self.intercept))
        for rule, weight in self.rules:
            holds = F.lit(True)
            for name, above, limit in rule:
                holds = holds & (F.col(name) > limit if above else F.col(name) <= limit)
            odds = odds + F.when(holds, float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def features(stats: Column) -> list[Column]:
    """The features as columns; 0 where a text has nothing to divide by."""
    return [
        (
            stats[top].cast("double")
            if bottom is None
            else F.coalesce(F.try_divide(stats[top].cast("double"), stats[bottom].cast("double")), F.lit(0.0))
        ).alias(name)
        for name, (top, bottom) in FEATURES.items()
    ]


def _split(x: np.ndarray, target: np.ndarray) -> tuple[int, float] | None:
    """The feature and threshold whose two sides differ most in the target, tried at 32 quantiles each."""
    best, found = 1e-9, None
    for j in range(x.shape[1]):
        for limit in np.unique(np.quantile(x[:, j], np.linspace(0.02, 0.98, 32))):
            above = x[:, j] > limit
            n = int(above.sum())
            if min(n, len(x) - n) < 5:
                continue
            gain = n * (len(x) - n) * (target[above].mean() - target[~above].mean()) ** 2 / len(x)
            if gain > best:
                best, found = gain, (j, float(limit))
    return found


def _grow(x: np.ndarray, target: np.ndarray, rows: np.ndarray, path: Rule, depth: int, out: list) -> np.ndarray:
    """Add the paths of one regression tree to ``out``; returns the tree's prediction for ``rows``."""
    predicted = np.full(len(rows), target[rows].mean())
    split = _split(x[rows], target[rows]) if depth and len(rows) >= 20 else None
    if split:
        feature, limit = split
        above = x[rows, feature] > limit
        for side, taken in ((True, above), (False, ~above)):
            longer = (*path, (list(FEATURES)[feature], side, limit))
            out.append(longer)
            predicted[taken] = _grow(x, target, rows[taken], longer, depth - 1, out)
    return predicted


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    names = list(FEATURES)
    held = np.ones(len(x), bool)
    for name, above, limit in rule:
        column = x[:, names.index(name)]
        held &= column > limit if above else column <= limit
    return held


def _lasso(rules: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty on all but the intercept, by accelerated proximal gradient."""
    design = np.column_stack([np.ones(len(y)), rules])
    rate = 4 * len(y) / max(np.linalg.norm(design, 2) ** 2, 1e-9)
    w = ahead = np.zeros(design.shape[1])
    for t in range(steps):
        gradient = design.T @ (1 / (1 + np.exp(-design @ ahead)) - y) / len(y)
        new = ahead - rate * gradient
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        ahead, w = new + t / (t + 3) * (new - w), new
    return float(w[0]), w[1:]


def fit(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Fit an ensemble to feature rows ``x`` and labels ``y`` (0 or 1).

    Without rows every text scores 0.5; with one label only, the score is that
    label's smoothed share.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    if len(y) == 0 or y.min() == y.max():
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    random, paths = np.random.default_rng(seed), []
    odds = np.full(len(y), np.log(share / (1 - share)))
    for _ in range(trees):
        residual = y - 1 / (1 + np.exp(-odds))
        rows = np.flatnonzero(random.random(len(y)) < 0.5)
        if len(rows):
            grown: list = []
            _grow(x, residual, rows, (), depth, grown)
            leaves = [_holds(p, x) for p in grown]
            for held in leaves:
                odds[held] += 0.2 * residual[held].mean() if held.any() else 0.0
            paths += grown
    # Rules that hold for the same rows say the same: keep the first, shortest one.
    distinct: dict[bytes, Rule] = {}
    for path in sorted(set(paths), key=lambda p: (len(p), p)):
        held = _holds(path, x)
        if held.any() and not held.all():
            distinct.setdefault(np.packbits(held).tobytes(), path)
    kept = list(distinct.values())
    if not kept:
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    intercept, weights = _lasso(np.column_stack([_holds(p, x) for p in kept]).astype(float), y, penalty)
    return RuleEnsemble(intercept, tuple((p, float(w)) for p, w in zip(kept, weights) if w))


def classify(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ``score`` and ``predicted``.

    Labels are read only where ``learn_from``, a condition on ``doc_id``, holds.
    Beyond ``max_rows`` labelled rows, those with the smallest hashed ids are
    used.  NULL and empty texts are scored like any other; NULL labels are
    ignored; nothing but the text enters a score.
    """
    table = written(
        docs.select("doc_id", statistics(F.col("text")).alias("stats")).select("doc_id", *features(F.col("stats")))
    )
    known = labels.where(learn_from & F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    rows = (
        table.join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id"), *FEATURES, "label")
        .limit(max_rows)
        .select(*FEATURES, F.col("label").cast("double"))
        .toPandas()
        .to_numpy(dtype=float)
    )
    score = fit(rows[:, :-1], rows[:, -1]).score()
    return table.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    scored = classify(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        spark.read.parquet(f"{data_dir}/labels.parquet"),
        learn_from=~held_out(F.col("doc_id")),
    )
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
