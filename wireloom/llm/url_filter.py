"""Classify URLs by rule, falling back to character-level Markov models of allowed and blocked URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.llm.markov import (
    MAX_LOCAL_GRAMS,
    MarkovModel,
    MarkovTable,
    fit_markov_model,
)

ALLOW, BLOCK = "allow", "block"
CALIBRATION_FOLDS = 5

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SCORE_DECIMALS = 2
_NEWTON_STEPS = 50
_RIDGE = 1e-3


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and the longest matching ``rule`` with its ``verdict``.

    Ties go to the first rule. Host and path are empty for a null URL or one without ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    parsed = pages.select(
        "page_id", "url", lower_host.alias("host"), path.alias("path")
    )
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def _fit_platt_scaling(
    scores: np.ndarray, n_blocked: np.ndarray, n_allowed: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of the log odds of blocking from class counts per score (Platt, 1999)."""
    targets = n_blocked * (n_blocked.sum() + 1) / (n_blocked.sum() + 2) + n_allowed / (
        n_allowed.sum() + 2
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    totals = n_blocked + n_allowed
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probability = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (totals * probability - targets) + _RIDGE * weights
        hessian = design.T * (
            totals * probability * (1 - probability)
        ) @ design + _RIDGE * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])


def _with_score(
    df: DataFrame, url_col: str, models: Sequence[MarkovModel | MarkovTable]
) -> DataFrame:
    likelihood_cols = ("if_rejected", "if_accepted")
    for model, output_col in zip(models, likelihood_cols):
        df = model.with_likelihood(df, url_col, output_col)
    return df.withColumn("score", F.col("if_rejected") - F.col("if_accepted")).drop(
        *likelihood_cols
    )


@dataclass(frozen=True)
class UrlClassifier:
    """Markov models of blocked and allowed URLs, with Platt scaling from their score difference to log odds."""

    models: Sequence[MarkovModel | MarkovTable]
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, examples: DataFrame, max_local_grams: int = MAX_LOCAL_GRAMS
    ) -> UrlClassifier:
        """Fit on distinct ``url`` and ``verdict`` pairs, holding out one in CALIBRATION_FOLDS for calibration."""
        examples = (
            examples.select(F.col("url").alias("text"), "verdict").dropna().distinct()
        )
        is_held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
        class_filters = [F.col("verdict") == verdict for verdict in (BLOCK, ALLOW)]
        training_sets = (
            examples.filter(~is_held_out & class_filter)
            for class_filter in class_filters
        )
        models = [
            fit_markov_model(texts, max_local_grams=max_local_grams)
            for texts in training_sets
        ]
        # Mean log probabilities are bounded, so rounding bounds the size of the collected histogram.
        rounded_score = F.round("score", _SCORE_DECIMALS)
        scored = _with_score(examples.filter(is_held_out), "text", models).withColumn(
            "score", rounded_score
        )
        histogram = (
            scored.groupBy("score")
            .agg(*map(F.count_if, class_filters))
            .toArrow()
            .sort_by("score")
        )
        return cls(
            models,
            *_fit_platt_scaling(*(column.to_numpy() for column in histogram.columns)),
        )

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the blocked-to-allowed log-likelihood ratio of ``url`` in nats per byte."""
        return _with_score(df, "url", self.models)

    def block_probability(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * score + self.intercept)))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability`` per row.

    A URL that matches no rule is blocked if its probability exceeds ``threshold``. If no ``classifier`` is given, one
    is trained on the URLs that match a rule; without training data, every probability is 0.5.

    Null URLs are treated as empty, and long URLs are not truncated. Duplicate rows and null ids are preserved.
    Other columns are ignored.
    """
    labeled = apply_rules(pages, rules)
    classifier = classifier or UrlClassifier.fit(labeled)
    probability = classifier.block_probability(F.col("score"))
    return classifier.with_score(labeled).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(
            "verdict", F.when(probability > threshold, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )
