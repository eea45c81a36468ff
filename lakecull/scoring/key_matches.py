"""Score matches between listed numbers and vendors for review. The scores do not affect purge target selection."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.functions.text import normalize_key
from lakecull.functions.times import in_open_window
from lakecull.jobs.request import VENDOR_NUMBER, Request
from lakecull.operators.filters import filter_flag
from lakecull.operators.frozen import freeze
from lakecull.operators.joins import mark_members
from lakecull.operators.keys import distinct_keys, freeze_keys
from lakecull.operators.lookup import lookup
from lakecull.plans.registry import GROUP, VENDOR
from lakecull.scoring.linkage import LinkageModel


class KeyMatches(NamedTuple):
    """Pairs of ``listed_number`` and ``vendor_id`` with ``candidate_count``, ``agreement`` and ``match_probability``."""

    pairs: DataFrame
    model: LinkageModel


def score_key_matches(request: Request, num_iterations: int = 50) -> KeyMatches:
    """Score each distinct listed number against vendors with the same normalized number, in any tenant or period.

    The match indicators are an exact number match, the request's tenant, its time window, and a trashed group.
    """
    numbers_df = distinct_keys(request.numbers, VENDOR_NUMBER).toDF("listed_number")
    listed_numbers, trashed_group_ids = run_concurrently(
        request.spark,
        partial(
            freeze,
            numbers_df.withColumn("plain", normalize_key("listed_number")).where(
                "plain <> ''"
            ),
        ),
        partial(
            freeze_keys, filter_flag(request.source[GROUP], "trashed").select("id")
        ),
    )
    vendors_df = request.source[VENDOR].select(
        "id", VENDOR_NUMBER, "client_id", "createtime", "vendorgroup_id"
    )
    candidates_df = lookup(
        vendors_df.withColumn("plain", normalize_key(VENDOR_NUMBER)),
        listed_numbers,
        "plain",
        "inner",
    )
    indicators = {
        "same_text": F.col(VENDOR_NUMBER) == F.col("listed_number"),
        "same_tenant": F.col("client_id") == request.scope.tenant,
        "in_window": in_open_window(
            "createtime", request.scope.after, request.scope.before
        ),
        "trashed_group": F.col("trashed_group"),
    }
    comparisons_df = mark_members(
        candidates_df, "vendorgroup_id", trashed_group_ids, "trashed_group"
    ).withColumns(indicators)
    pairs_df = freeze(
        comparisons_df.selectExpr("listed_number", "id AS vendor_id", *indicators)
    ).rows
    model, candidate_counts = run_concurrently(
        request.spark,
        partial(LinkageModel.fit, pairs_df, list(indicators), num_iterations),
        partial(
            freeze,
            pairs_df.groupBy("listed_number").agg(
                F.count("*").alias("candidate_count")
            ),
        ),
    )
    score_columns = {
        "agreement": model.agreement(),
        "match_probability": model.probability(),
    }
    return KeyMatches(
        lookup(pairs_df, candidate_counts, "listed_number")
        .withColumns(score_columns)
        .drop(*indicators),
        model,
    )


def doubtful_targets(request: Request, threshold: float = 0.5) -> DataFrame:
    """Return the pairs on which the model and the purge disagree, with the reason in ``doubt``.

    The reason is ``unlikely_target`` for a target below the threshold, and ``likely_but_spared`` for a non-target at
    or above it, such as a vendor with a duplicate number or one whose leading zeros were dropped from the key list.
    """
    pairs_df = mark_members(
        score_key_matches(request).pairs, "vendor_id", request.target_ids(), "is_target"
    )
    is_likely_match = F.col("match_probability") >= threshold
    is_exact_match = F.col("agreement").startswith("1")
    reason = F.when(
        F.col("is_target") & is_exact_match & ~is_likely_match, "unlikely_target"
    )
    reason = reason.when(~F.col("is_target") & is_likely_match, "likely_but_spared")
    return (
        pairs_df.withColumn("doubt", reason)
        .where("doubt IS NOT NULL")
        .drop("is_target")
    )
