"""Scoring queries that rank vendors and groups for manual review."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from lakecull.plans.registry import open_registry
from lakecull.queries import shared_sql as sql
from lakecull.queries.defaults import default_request
from lakecull.scoring import key_matches, registry_models
from lakecull.scoring.cross_fit import ScoringResult
from lakecull.sources.files import FileSystem, join_path
from lakecull.workspace import new_scratch_path


def _report_quality(scores: ScoringResult, output_dir: str) -> DataFrame:
    FileSystem(scores.rows.sparkSession, output_dir).write_record(
        join_path(output_dir, "quality.json"), asdict(scores.quality)
    )
    return scores.rows


def score_mistaken_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score in-scope vendors by similarity to the listed vendors, and save the model and its holdout metrics."""
    output_dir = new_scratch_path(spark, "mistaken-vendors")
    scores = registry_models.score_mistaken_vendors(
        default_request(spark, data_dir), join_path(output_dir, "model")
    )
    return _report_quality(scores, output_dir)


def predict_trashed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each group is trashed, including unlabeled groups, and save the holdout metrics."""
    scores = registry_models.predict_trashed_groups(open_registry(spark, data_dir))
    return _report_quality(scores, new_scratch_path(spark, "trashed-groups"))


def score_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match probabilities for each listed number's candidate vendors, and save the fitted parameters."""
    pairs_df, model = key_matches.score_key_matches(default_request(spark, data_dir))
    model.parameters(spark).write.json(new_scratch_path(spark, "linkage-parameters"))
    return pairs_df


# Covers all output columns except the match probability.
CANDIDATE_PAIRS_SQL = f"""
SELECT listed_number, v.id AS vendor_id, count(*) OVER (PARTITION BY listed_number) AS candidate_count,
    if(listed_number = vendornumber, '1', '0') || if(v.client_id = 1509, '1', '0')
    || if(v.createtime > TIMESTAMP '2023-08-14' AND v.createtime < TIMESTAMP '2023-08-16', '1', '0')
    || if(trashed, '1', '0') AS agreement
FROM (SELECT DISTINCT vendornumber AS listed_number FROM key_list)
JOIN clientownedvendor v ON {sql.normalized_key_sql("listed_number")} = nullif({sql.normalized_key_sql("vendornumber")}, '')
LEFT JOIN clientownedvendorgroup g ON g.id = v.vendorgroup_id
"""


def suspected_targeting_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely false positives (unintended targets) and false negatives (vendors the purge would miss)."""
    return key_matches.doubtful_targets(default_request(spark, data_dir))
