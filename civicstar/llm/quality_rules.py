"""Quality rules combined by weak supervision.

Each rule looks at one statistic of a text and votes to keep it, to reject it,
or abstains.  No rule is trusted outright: expectation-maximisation over how
often the rules agree estimates how accurate each one is, and a text is kept
when the votes, weighted by those accuracies, make good quality at least as
likely as bad.  Two limits are absolute: fewer than 50 words, or more than half
of the words inside repeated three-word runs.

The estimate needs only the number of texts per combination of votes, at most
3^rules rows whatever the corpus holds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.text import statistics
from civicstar.session import written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Statistic per text, as (numerator, denominator); the value up to which a rule
# votes to keep and the value above which it votes to reject.  Between both it
# abstains, as it does for texts without words.
CEILINGS = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.10),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.05, 0.30),
    "repeated_words": ("n_repeat_words", "n_words", 0.10, 0.30),
    "capitals": ("n_upper", "word_chars", 0.08, 0.25),
    "digits": ("n_digits", "word_chars", 0.05, 0.20),
    "shouting": ("n_shouts", "n_words", 0.05, 0.20),
    "word_length": ("word_chars", "n_words", 7.0, 10.0),
    "odd_words": ("n_odd_words", "n_words", 0.20, 0.40),
}


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and per rule how often it is right on good and on bad texts."""

    prior: float
    right_on_good: dict[str, float]
    right_on_bad: dict[str, float]


def votes(stats: Column) -> dict[str, Column]:
    """Per rule: 1 to keep, 0 to reject, NULL to abstain."""
    found = {}
    for rule, (top, bottom, keep, reject) in CEILINGS.items():
        share = F.try_divide(stats[top].cast("double"), stats[bottom].cast("double"))
        found[rule] = F.when(share <= keep, F.lit(1)).when(share > reject, F.lit(0))
    return found


def base_failed(stats: Column) -> Column:
    """True for texts that are too short or mostly repetition."""
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
    )


def fit(stats_table: DataFrame, rounds: int = 100) -> VoteModel:
    """Estimate the rules' accuracies from a table whose column ``stats`` holds text statistics.

    The first guess is the strict one, that any vote to reject means a bad text;
    each round then re-estimates the accuracies from the texts' probabilities and
    the probabilities from the accuracies.  Beta priors (a rule errs on one
    good text in 50 and on every other bad one, nine texts in ten are good) keep rules that never vote, and
    empty tables, at their prior values.
    """
    named = votes(F.col("stats"))
    combinations = (
        stats_table.select(*[vote.alias(rule) for rule, vote in named.items()])
        .groupBy(*named)
        .count()
        .collect()
    )
    ballots = [(row["count"], {r: row[r] for r in named}) for row in combinations]
    good = [0.05 if 0 in ballot.values() else 0.95 for _, ballot in ballots]
    model = _accuracies(ballots, good, list(named))
    for _ in range(rounds):
        previous, good = model, [_posterior(model, ballot) for _, ballot in ballots]
        model = _accuracies(ballots, good, list(named))
        if abs(previous.prior - model.prior) < 1e-9:
            break
    return model


def _accuracies(ballots: list, good: list[float], rules: list[str]) -> VoteModel:
    """The model that best explains the votes when each combination is good with the given probability."""
    right_on_good, right_on_bad = {}, {}
    for r in rules:
        cast = [(n, ballot[r], p) for (n, ballot), p in zip(ballots, good) if ballot[r] is not None]
        right_on_good[r] = _bounded(
            (9.8 + sum(n * p * vote for n, vote, p in cast)) / (10 + sum(n * p for n, _, p in cast))
        )
        right_on_bad[r] = _bounded(
            (5 + sum(n * (1 - p) * (1 - vote) for n, vote, p in cast))
            / (10 + sum(n * (1 - p) for n, _, p in cast))
        )
    total = sum(n for n, _ in ballots)
    return VoteModel((9 + sum(n * p for (n, _), p in zip(ballots, good))) / (10 + total), right_on_good, right_on_bad)


def _bounded(share: float) -> float:
    """Keeps a rule's accuracy off certainty, so that no single vote decides alone."""
    return min(max(share, 0.001), 0.999)


def _weights(model: VoteModel) -> tuple[float, dict[str, tuple[float, float]]]:
    """Log odds of the prior, and per rule those of a vote to keep and a vote to reject."""
    prior = _bounded(model.prior)
    return math.log(prior / (1 - prior)), {
        r: (math.log(g / (1 - model.right_on_bad[r])), math.log((1 - g) / model.right_on_bad[r]))
        for r, g in model.right_on_good.items()
    }


def _posterior(model: VoteModel, row: dict[str, int | None]) -> float:
    start, weights = _weights(model)
    odds = start + sum(weights[r][0 if vote else 1] for r, vote in row.items() if vote is not None)
    return 1 / (1 + math.exp(-odds))


def quality_probability(stats: Column, model: VoteModel) -> Column:
    """Probability that a text is good, given its rules' votes."""
    start, weights = _weights(model)
    odds = F.lit(start)
    for rule, vote in votes(stats).items():
        keep, reject = weights[rule]
        odds = odds + F.when(vote == 1, keep).when(vote == 0, reject).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def kept(stats: Column, model: VoteModel) -> Column:
    """True for texts that pass both limits and are at least as likely good as bad."""
    return ~base_failed(stats) & (quality_probability(stats, model) >= 0.5)


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, its text's statistics, ``base_failed``, the probability and ``kept``.

    NULL and empty texts have zero in every count and fail the length limit.
    Repeated rows and repeated ids are judged row by row.  Other columns of
    ``docs`` are neither read nor returned.
    """
    table = written(docs.select(F.col(doc_id).alias("doc_id"), statistics(F.col(text)).alias("stats")))
    model, stats = fit(table), F.col("stats")
    return table.select(
        "doc_id",
        "stats.*",
        base_failed(stats).alias("base_failed"),
        quality_probability(stats, model).alias("quality_probability"),
        kept(stats, model).alias("kept"),
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns.

    Rows are stored once beside their statistics, which cost far more to compute than to read.
    """
    table = written(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), statistics(F.col(text)).alias("stats")))
    return table.where(kept(F.col("stats"), fit(table))).select("doc.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document, with the counts behind it."""
    verdicts = judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )
