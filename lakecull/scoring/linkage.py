"""Unsupervised record linkage using the Fellegi-Sunter (1969) model, fitted by expectation-maximization (EM).

Candidate pairs are a mixture of matches and non-matches, with agreement indicators that are conditionally independent
given the class. Pairs with the same agreement pattern are indistinguishable to the model, so Spark counts the pairs
per pattern in one full pass, and each EM iteration uses those counts instead of rescanning the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.functions.columns import as_column
from lakecull.operators.frames import create_literal_df

# Limits the agreement patterns collected to the driver to 65,536.
MAX_INDICATORS = 16
# Probabilities are clipped to [epsilon, 1 - epsilon] so that no single indicator is conclusive.
PROBABILITY_EPSILON = 0.001

_PARAMETER_SCHEMA = {
    "sign": "string",
    "match_share": "double",
    "in_matches": "double",
    "in_non_matches": "double",
}


@dataclass(frozen=True)
class LinkageModel:
    """The prior match probability, and each indicator's probability among matches (m) and non-matches (u).

    ``signs`` names the indicators: boolean columns of the candidate pairs, with null treated as false.
    """

    signs: Sequence[str]
    match_share: float
    in_matches: Sequence[float]
    in_non_matches: Sequence[float]

    @classmethod
    def fit(
        cls, pairs_df: DataFrame, indicators: Sequence[str], num_iterations: int = 50
    ) -> LinkageModel:
        """Fit by EM, starting from equal priors, m = 0.9 and u = 0.1. Empty input returns the initial model."""
        if not 1 <= len(indicators) <= MAX_INDICATORS:
            raise ValueError(f"name between 1 and {MAX_INDICATORS} signs")
        model = cls(
            tuple(indicators), 0.5, [0.9] * len(indicators), [0.1] * len(indicators)
        )
        if pattern_counts := sorted(
            pairs_df.groupBy(*map(_agrees, indicators)).count().collect()
        ):
            frequency_table = np.array(pattern_counts, float)
            for _ in range(num_iterations):
                model = model._improved(frequency_table[:, :-1], frequency_table[:, -1])
        return model

    def agreement(self) -> Column:
        """Return a pair's agreement pattern as a string with one binary digit per indicator."""
        return F.concat(
            *(
                F.when(_agrees(indicator), "1").otherwise("0")
                for indicator in self.signs
            )
        )

    def probability(self) -> Column:
        """Return the posterior probability that a pair is a match."""

        def joint_probability(prior: float, indicator_probs: Sequence[float]) -> Column:
            factors = (
                F.when(_agrees(indicator), prob).otherwise(1 - prob)
                for indicator, prob in zip(self.signs, indicator_probs)
            )
            return math.prod(factors, start=F.lit(prior))

        joint_match = joint_probability(self.match_share, self.in_matches)
        return joint_match / (
            joint_match + joint_probability(1 - self.match_share, self.in_non_matches)
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return one row per indicator (``sign``), with its agreement and disagreement weights in bits."""
        rows = [
            (indicator, self.match_share, *probs)
            for indicator, *probs in zip(
                self.signs, self.in_matches, self.in_non_matches
            )
        ]
        return create_literal_df(spark, rows, _PARAMETER_SCHEMA).selectExpr(
            "*",
            "log2(in_matches / in_non_matches) AS weight_if_present",
            "log2((1 - in_matches) / (1 - in_non_matches)) AS weight_if_absent",
        )

    def _improved(self, patterns: np.ndarray, counts: np.ndarray) -> LinkageModel:
        """Run one EM iteration: compute expected class counts per pattern, then re-estimate the parameters."""
        indicator_probs = np.array([self.in_matches, self.in_non_matches])[:, None, :]
        priors = np.array([[self.match_share], [1 - self.match_share]])
        joint_probs = priors * np.where(
            patterns, indicator_probs, 1 - indicator_probs
        ).prod(axis=2)
        expected_counts = counts * joint_probs / joint_probs.sum(axis=0)
        class_sizes = expected_counts.sum(axis=1, keepdims=True)
        estimates = class_sizes[0, 0] / counts.sum(), *(
            expected_counts @ patterns / class_sizes
        )
        return LinkageModel(
            self.signs,
            *(
                np.clip(estimate, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON).tolist()
                for estimate in estimates
            ),
        )


def _agrees(sign: str) -> Column:
    return as_column(sign).eqNullSafe(True)
