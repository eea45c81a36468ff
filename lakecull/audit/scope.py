"""Reports that help choose the tenant and time window for a purge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecull.functions.columns import choice_at
from lakecull.jobs.request import Request, resolve_targets_per_scope
from lakecull.jobs.worklist import GROUP_DELETE_FLAG
from lakecull.operators.filters import filter_flag
from lakecull.operators.frames import create_literal_df, sum_by


def detect_import_bursts(vendors: DataFrame, factor: float = 10) -> DataFrame:
    """Find days when a tenant's new vendor count was at least ``factor`` times its median across active days."""
    daily_counts = (
        vendors.dropna(subset=["client_id", "createtime"])
        .groupBy("client_id", F.col("createtime").cast("date").alias("created_day"))
        .agg(
            F.count("*").alias("vendors_created"),
            F.min("createtime").alias("first_created"),
            F.max("createtime").alias("last_created"),
        )
    )
    # Each window partition has at most one row per calendar day, regardless of the tenant's vendor count.
    daily_stats = daily_counts.withColumn(
        "median_per_day",
        F.median("vendors_created").over(Window.partitionBy("client_id")),
    )
    return daily_stats.where(
        F.col("vendors_created") >= factor * F.col("median_per_day")
    ).select(
        "client_id",
        "created_day",
        "vendors_created",
        "median_per_day",
        "first_created",
        "last_created",
    )


def compute_window_sensitivity(request: Request, margins: Sequence[int]) -> DataFrame:
    """Compute how targets and flagged groups change when both window bounds are extended by each margin, in hours."""
    all_margins = list(dict.fromkeys([0, *margins]))
    scopes = [request.scope.widened(hours) for hours in all_margins]
    targets = resolve_targets_per_scope(request.source, request.numbers, scopes).rows
    targets = targets.withColumn(
        "margin_hours", choice_at(F.col("request_no") - 1, all_margins)
    )

    margins_by_vendor = targets.groupBy("covid").agg(
        F.collect_set("margin_hours").alias("target_at")
    )
    target_counts = (
        margins_by_vendor.withColumn("margin_hours", F.explode(F.lit(all_margins)))
        .selectExpr(
            "*",
            "array_contains(target_at, margin_hours) AS now",
            "array_contains(target_at, 0) AS at_zero",
        )
        .selectExpr(
            "margin_hours",
            "int(now) AS target_count",
            "int(now AND NOT at_zero) AS targets_gained",
            "int(at_zero AND NOT now) AS targets_lost",
        )
    )
    flagged_groups = (
        filter_flag(targets, GROUP_DELETE_FLAG)
        .select("margin_hours", "covgid")
        .distinct()
    )
    group_counts = flagged_groups.selectExpr("margin_hours", "1 AS flagged_groups")
    margins_df = create_literal_df(
        request.spark, [(hours,) for hours in all_margins], {"margin_hours": "int"}
    )
    return (
        sum_by(["margin_hours"], margins_df, target_counts, group_counts)
        .where(F.col("margin_hours").isin(list(margins)))
        .select(
            "margin_hours",
            "target_count",
            "flagged_groups",
            "targets_gained",
            "targets_lost",
        )
    )
