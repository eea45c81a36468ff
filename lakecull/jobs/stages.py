"""Individual vendor purge stages, each evaluated against its input tables and published as a new snapshot."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.functions.text import cast_key
from lakecull.jobs import checks
from lakecull.jobs.request import Request
from lakecull.operators.cascade import RULE_NAME
from lakecull.operators.frames import sum_by
from lakecull.operators.frozen import freeze
from lakecull.operators.joins import semi_join
from lakecull.operators.keys import KEY, count_surviving_references, explode_keys
from lakecull.operators.lookup import lookup
from lakecull.operators.summaries import summarize_changed_ids
from lakecull.plans.registry import CONTENT, FILE, OWNED_RECORD, ROLE_COLUMNS
from lakecull.plans.vendor import ATTACHMENT_PLAN, Stage, build_stage_plan
from lakecull.sources.tables import ChangeSet


def run_stage(request: Request, stage: Stage, destination: str) -> ChangeSet:
    """Run one stage and report the ``change_type`` and ``row_count`` for each affected table and id."""
    purge = request.purge(build_stage_plan(stage))
    if stage is Stage.SUBJECTS:
        run_concurrently(
            request.spark,
            purge.freeze_keys,
            lambda: checks.warn_about_vendor_subjects(purge),
        )
    published = purge.publish(destination)
    return ChangeSet(summarize_changed_ids(published), published.changed_tables())


def purge_roles(request: Request, destination: str) -> ChangeSet:
    """Run the role stage and report each removed role's rule and the number of other vendors still referencing it."""
    publish = partial(request.purge(build_stage_plan(Stage.ROLES)).publish, destination)
    purge, role_keys, other_vendors = run_concurrently(
        request.spark, publish, lambda: request.keys["role"], request.other_vendors
    )
    role_counts = (
        purge.removed(OWNED_RECORD).groupBy(F.col("id").alias(KEY), RULE_NAME).count()
    )
    report = role_counts.join(
        count_surviving_references(
            role_keys, explode_keys(other_vendors, *ROLE_COLUMNS)
        ),
        KEY,
    ).selectExpr(
        f"{KEY} AS role_id",
        f"{RULE_NAME} AS rule_name",
        "count AS row_count",
        "holders AS other_vendors",
    )
    return ChangeSet(report, purge.changed_tables())


def purge_attachments(
    request: Request, destination: str, strict: bool = False
) -> ChangeSet:
    """Remove the response files of purged services and their content, and report the storage freed per file.

    Shared content is counted once for each file. ``still_used`` flags removed content that a surviving file also
    references. With ``strict``, raise if a removed file has an unparseable stream key.
    """
    purge = request.purge(ATTACHMENT_PLAN)
    if strict:
        checks.raise_if_unreadable(checks.unreadable_stream_keys(purge.removed(FILE)))
    # Record only the size of the removed content; the snapshot must not retain the content itself.
    purge = purge.publish(destination, recorded=["streamid"], sized=["chunk_bytes"])
    removed_chunks = purge.removed(CONTENT).selectExpr(
        f"streamid AS {KEY}",
        "1 AS chunk_count",
        "bigint(string(chunk_bytes)) AS content_bytes",
    )
    surviving_refs = semi_join(
        explode_keys(purge.survivors(FILE), cast_key("streamid")),
        KEY,
        purge.keys["content"],
    )
    content_stats = freeze(
        sum_by([KEY], removed_chunks, surviving_refs.selectExpr(KEY, "1 AS users"))
    )
    removed_files = purge.removed(FILE).select(
        F.col("id").alias("file_id"), cast_key("streamid").alias("stream_key")
    )
    report = lookup(removed_files, content_stats, {"stream_key": KEY}).fillna(
        0, ["chunk_count", "content_bytes", "users"]
    )
    return ChangeSet(
        report.withColumn("still_used", F.col("users") > 0).drop("users"),
        purge.changed_tables(),
    )
