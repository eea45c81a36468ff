"""Features and classifiers for detecting incorrectly imported vendors and trashed groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.functions.times import month_label
from lakecull.jobs.request import VENDOR_NUMBER, Request
from lakecull.operators.frozen import freeze
from lakecull.operators.joins import mark_members, semi_join
from lakecull.operators.keys import freeze_keys
from lakecull.operators.lookup import lookup
from lakecull.plans.registry import GROUP, OWNED_RECORD, VENDOR
from lakecull.scoring.cross_fit import FeatureColumns, ScoringResult, cross_fit
from lakecull.sources.tables import Tables

# Suffixes that identify a company name. Personal names are usually formatted as "Last, First".
_COMPANY_SUFFIX_PATTERN = r"(?i)\b(co|corp|inc|llc|ltd)\.?\s*$"

# Features that indicate an active vendor, as SQL expressions over the vendor table.
_ACTIVITY_FEATURES = {
    "spend": "log10(1 + abs(annual_spend))",
    "spend_unknown": "annual_spend IS NULL",
    "tags": "ln(1 + array_size(tag_list))",
    "tags_unknown": "tag_list IS NULL",
    "has_contact": "contact IS NOT NULL",
    "has_email": "contact.email IS NOT NULL",
    "has_phone": "contact.phone IS NOT NULL",
    "has_service": "monitorservice_id IS NOT NULL",
}


def _build_name_features(column: str) -> dict[str, Column]:
    return {
        f"{column}_of_person": F.col(column).contains(","),
        f"{column}_of_company": F.col(column).rlike(_COMPANY_SUFFIX_PATTERN),
        f"{column}_unknown": F.isnull(column),
    }


def _with_features(
    df: DataFrame,
    passthrough_cols: list[Column | str],
    numeric: Mapping[str, Column],
    categorical: Mapping[str, Column],
) -> tuple[DataFrame, FeatureColumns]:
    """Select passthrough and feature columns, filling null features with 0 (numeric) or ``unknown`` (categorical)."""
    features_df = df.select(
        *passthrough_cols,
        *(value.cast("double").alias(name) for name, value in numeric.items()),
        *(value.cast("string").alias(name) for name, value in categorical.items()),
    )
    imputed_df = features_df.fillna(0.0, list(numeric)).fillna(
        "unknown", list(categorical)
    )
    return imputed_df, FeatureColumns(list(numeric), list(categorical))


def _build_vendor_features(
    tables: Tables, vendors_df: DataFrame
) -> tuple[DataFrame, FeatureColumns]:
    names, groups = run_concurrently(
        tables.spark,
        lambda: freeze(
            semi_join(tables[OWNED_RECORD], "id", vendors_df.select("name_id"))
            .groupBy("id")
            .agg(F.min("detail").alias("name"))
        ),
        lambda: freeze(
            semi_join(tables[GROUP], "id", vendors_df.select("vendorgroup_id")).select(
                "id", "trashed", "group_name"
            )
        ),
    )
    joined_df = lookup(
        lookup(vendors_df, names, {"name_id": "id"}), groups, {"vendorgroup_id": "id"}
    )
    numeric = (
        {name: F.expr(sql) for name, sql in _ACTIVITY_FEATURES.items()}
        | _build_name_features("name")
        | _build_name_features("group_name")
    )
    categorical = {
        "number_shape": F.regexp_replace(VENDOR_NUMBER, "[0-9]+", "9"),
        "group_trashed": F.col("trashed"),
    }
    return _with_features(
        joined_df, [F.col("id").alias("vendor_id"), VENDOR_NUMBER], numeric, categorical
    )


def score_mistaken_vendors(
    request: Request, model_path: str | None = None
) -> ScoringResult:
    """Return each in-scope vendor's ``listed`` label and an out-of-fold ``score`` predicting it.

    High-scoring unlisted vendors are the most likely omissions from the key list. Vendors with the same number share
    a label, so they are assigned to the same fold to prevent leakage.
    """
    (vendors_df, features), listed_numbers = run_concurrently(
        request.spark,
        lambda: _build_vendor_features(request.source, request.vendors_in_scope()),
        lambda: freeze_keys(request.numbers.select(VENDOR_NUMBER)),
    )
    fold_key = F.coalesce(VENDOR_NUMBER, F.col("vendor_id").cast("string"))
    scores = cross_fit(
        mark_members(vendors_df, VENDOR_NUMBER, listed_numbers, "listed"),
        "listed",
        features,
        fold_key,
        model_path,
    )
    return ScoringResult(
        scores.rows.select("vendor_id", "listed", "score"), scores.quality
    )


def score_later_import(
    tables: Tables, vendors_df: DataFrame, model_path: str
) -> DataFrame:
    """Score vendors that have no key list yet, using a model saved by ``score_mistaken_vendors``."""
    features_df, _ = _build_vendor_features(tables, vendors_df)
    return (
        PipelineModel.load(model_path)
        .transform(features_df)
        .select("vendor_id", "score")
    )


def predict_trashed_groups(tables: Tables) -> ScoringResult:
    """Return each group's ``trashed`` flag and an out-of-fold ``score`` predicting it, even if the flag is null."""
    groups_df, vendors_df = tables.fetch(GROUP, VENDOR)
    member_stats_df = vendors_df.groupBy(F.col("vendorgroup_id").alias("id")).agg(
        F.count("*").alias("members"),
        *(
            F.expr(f"avg(double({sql})) AS {name}")
            for name, sql in _ACTIVITY_FEATURES.items()
        ),
    )
    numeric = {
        **{name: F.col(name) for name in _ACTIVITY_FEATURES},
        **_build_name_features("group_name"),
        "size": F.log1p("members"),
        "is_empty": F.isnull("members"),
        "has_collection": F.isnotnull("vendorownercollection_id"),
    }
    categorical = {"tenant": F.col("client_id"), "month": month_label("createtime")}
    passthrough_cols = [F.col("id").alias("group_id"), "trashed"]
    features_df, features = _with_features(
        groups_df.join(member_stats_df, "id", "left"),
        passthrough_cols,
        numeric,
        categorical,
    )
    scores = cross_fit(features_df, "trashed", features, F.col("group_id"))
    return ScoringResult(
        scores.rows.select("group_id", "trashed", "score"), scores.quality
    )
