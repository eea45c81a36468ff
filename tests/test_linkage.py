"""Test match probabilities against a pure-Python expectation-maximization (EM) fit over individual pairs."""

import math

import pytest

from lakecull.queries import scores
from lakecull.queries.defaults import default_request
from lakecull.scoring.key_matches import doubtful_targets
from lakecull.scoring.linkage import LinkageModel
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.registries import read_registry


def fit_reference_model(patterns: list[str], iterations: int = 50) -> list[float]:
    def posterior(pattern):
        match, non_match = (
            prior
            * math.prod(
                prob if bit == "1" else 1 - prob for bit, prob in zip(pattern, probs)
            )
            for prior, probs in ((match_prior, m_probs), (1 - match_prior, u_probs))
        )
        return match / (match + non_match)

    def estimate_probs(weights):
        agreement_totals = (
            sum(
                weight
                for weight, pattern in zip(weights, patterns)
                if pattern[i] == "1"
            )
            for i in range(4)
        )
        return [clamp(total / sum(weights)) for total in agreement_totals]

    def clamp(value):
        return min(max(value, 0.001), 0.999)

    match_prior, m_probs, u_probs = 0.5, [0.9] * 4, [0.1] * 4
    for _ in range(iterations if patterns else 0):
        weights = list(map(posterior, patterns))
        match_prior = clamp(sum(weights) / len(weights))
        m_probs, u_probs = estimate_probs(weights), estimate_probs(
            [1 - weight for weight in weights]
        )
    return list(map(posterior, patterns))


@pytest.mark.parametrize("query", [scores.score_key_matches])
@pytest.mark.parametrize("setting", ["supplied", "tangled", "shuffled", "empty"])
def test_pairs_match_sql_and_probabilities_match_reference_model(
    query, setting, settings, run_ahead
):
    result = run_ahead(query, setting)
    assert_matches_sql(
        result.drop("match_probability"),
        scores.CANDIDATE_PAIRS_SQL,
        settings[setting][1],
    )
    rows = result.collect()
    assert [row.match_probability for row in rows] == pytest.approx(
        fit_reference_model([row.agreement for row in rows]), 1e-9
    )


def test_flags_targeting_errors_where_model_and_purge_disagree(spark, data_dirs):
    data_dir = data_dirs["supplied"]
    targets = {
        target["id"]: target["vendornumber"]
        for target in brute_force.targets(read_registry(data_dir))
    }
    pairs = scores.score_key_matches(spark, data_dir).collect()

    def expected_errors(threshold):
        for row in pairs:
            if (
                row.match_probability < threshold
                and targets.get(row.vendor_id) == row.listed_number
            ):
                yield *row, "unlikely_target"
            elif row.match_probability >= threshold and row.vendor_id not in targets:
                yield *row, "likely_but_spared"

    assert_same_rows(
        scores.suspected_targeting_errors(spark, data_dir), expected_errors(0.5)
    )
    assert_same_rows(
        doubtful_targets(default_request(spark, data_dir), threshold=1),
        expected_errors(1),
    )
    assert {row[-1] for row in (*expected_errors(0.5), *expected_errors(1))} == {
        "unlikely_target",
        "likely_but_spared",
    }


def test_fit_recovers_known_mixture_parameters(spark):
    true_probs = {"a": (0.95, 0.2), "b": (0.8, 0.05), "c": (0.7, 0.4), "d": (0.9, 0.1)}
    feature_exprs = (
        f"nullif(rand({seed}00) < if(id % 10 < 3, {m_prob}, {u_prob}), false) AS {feature}"
        for seed, (feature, (m_prob, u_prob)) in enumerate(true_probs.items())
    )
    model = LinkageModel.fit(
        spark.range(0, 200_000, numPartitions=4).selectExpr(*feature_exprs),
        list(true_probs),
    )
    for row in model.parameters(spark).collect():
        assert row[1:4] == pytest.approx((0.3, *true_probs[row.sign]), abs=0.01)
        assert row.weight_if_present > 0 > row.weight_if_absent
