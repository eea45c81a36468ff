"""Reports that reconcile the uploaded key list against the vendor table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.functions.text import normalize_key
from lakecull.jobs.request import VENDOR_NUMBER, Request
from lakecull.operators.filters import filter_not_null
from lakecull.operators.frames import sum_by
from lakecull.operators.frozen import freeze
from lakecull.operators.joins import mark_members
from lakecull.operators.keys import KEY, distinct_keys
from lakecull.operators.lookup import lookup
from lakecull.operators.near_matches import find_one_edit_pairs
from lakecull.plans.registry import VENDOR


def reconcile_key_list(request: Request) -> DataFrame:
    """Return each listed number's match ``outcome`` and its in-scope, out-of-window and other-tenant vendor counts."""
    in_scope = request.scope.contains().eqNullSafe(True)
    is_same_tenant = F.col("client_id").eqNullSafe(request.scope.tenant)
    vendors = request.source[VENDOR].select(
        VENDOR_NUMBER,
        in_scope.cast("int").alias("in_scope_vendors"),
        (is_same_tenant & ~in_scope).cast("int").alias("outside_window_vendors"),
        (~is_same_tenant).cast("int").alias("other_tenant_vendors"),
    )
    listed_numbers = filter_not_null(request.numbers, VENDOR_NUMBER).selectExpr(
        VENDOR_NUMBER, "1 AS times_listed"
    )
    outcome = (
        F.when(F.col("in_scope_vendors") == 1, "resolved")
        .when(F.col("in_scope_vendors") > 1, "ambiguous")
        .when(F.col("outside_window_vendors") > 0, "outside_window")
        .when(F.col("other_tenant_vendors") > 0, "other_tenant")
        .otherwise("unknown")
    )
    return (
        sum_by([VENDOR_NUMBER], listed_numbers, vendors)
        .where("times_listed > 0")
        .withColumn("outcome", outcome)
    )


def missed_scope_vendors(request: Request) -> DataFrame:
    """Return in-scope vendors that are not purged, with the ``reason`` and whether their group is removed."""
    vendors = mark_members(
        request.vendors_in_scope(),
        "vendorgroup_id",
        request.keys["group"],
        "loses_group",
    )
    missed_df = lookup(
        vendors,
        request.targets.select(VENDOR_NUMBER, "covid AS target_id"),
        VENDOR_NUMBER,
    ).where("NOT id <=> target_id")
    reason = (
        F.when(F.isnull(VENDOR_NUMBER), "no_number")
        .when(F.isnull("target_id"), "unlisted")
        .otherwise("lost_tie")
    )
    return missed_df.select(
        F.col("id").alias("vendor_id"),
        VENDOR_NUMBER,
        reason.alias("reason"),
        "target_id",
        "loses_group",
    )


def _get_vendors_with_numbers(request: Request) -> DataFrame:
    return filter_not_null(request.vendors_in_scope(), VENDOR_NUMBER).selectExpr(
        "id AS vendor_id", VENDOR_NUMBER
    )


def _find_unmatched_numbers(request: Request) -> DataFrame:
    in_scope_numbers = distinct_keys(request.vendors_in_scope(), VENDOR_NUMBER)
    return (
        distinct_keys(request.numbers, VENDOR_NUMBER)
        .join(in_scope_numbers, KEY, "anti")
        .toDF("listed_number")
    )


def key_format_mismatches(request: Request) -> DataFrame:
    """Join unmatched numbers to in-scope vendors, ignoring padding, quotes, case and leading zeros."""
    vendors = _get_vendors_with_numbers(request).withColumn(
        "plain", normalize_key(VENDOR_NUMBER)
    )
    normalized_numbers = _find_unmatched_numbers(request).withColumn(
        "plain", normalize_key("listed_number")
    )
    unmatched_numbers = freeze(normalized_numbers.where("plain <> ''"))
    pairs = freeze(
        lookup(vendors, unmatched_numbers, "plain", "inner").select(
            "listed_number", "vendor_id", VENDOR_NUMBER
        )
    ).rows
    candidate_counts = freeze(
        pairs.groupBy("listed_number").agg(F.count("*").alias("candidate_count"))
    )
    return lookup(pairs, candidate_counts, "listed_number", "inner")


def key_typo_candidates(request: Request) -> DataFrame:
    """Pair each unmatched number with the in-scope vendors whose number is at edit distance 1."""
    vendors = _get_vendors_with_numbers(request)
    pairs = find_one_edit_pairs(
        _find_unmatched_numbers(request), vendors.select(VENDOR_NUMBER)
    ).toDF("listed_number", VENDOR_NUMBER)
    length_diff = F.length("listed_number") - F.length(VENDOR_NUMBER)
    edit_type = (
        F.when(length_diff > 0, "extra")
        .when(length_diff < 0, "missing")
        .otherwise("replaced")
        .alias("edit_type")
    )
    return lookup(vendors, freeze(pairs), VENDOR_NUMBER, "inner").select(
        "listed_number", "vendor_id", VENDOR_NUMBER, edit_type
    )
