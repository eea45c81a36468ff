"""Validation checks that run before a purge is published."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import for_each
from lakecull.errors import UnreadableKeyError
from lakecull.functions.text import is_unreadable_key
from lakecull.operators.cascade import RULE_NAME, Purge
from lakecull.operators.frames import create_literal_df, union_all
from lakecull.operators.joins import semi_join
from lakecull.plans.normalized import OWNER_LINK
from lakecull.plans.registry import MONITOR_CHILD, SUBJECT
from lakecull.sources.tables import Tables

log = logging.getLogger(__name__)

# Expected counts if the listed vendors were imported by mistake and never used.
UNUSED_IMPORT_EXPECTATIONS = {
    "owner_collections": 0,
    "owner_links": 0,
    "vendor_subjects": 0,
    "group_subjects_again": 0,
}


def _get_owner_links(tables: Tables) -> DataFrame:
    return (
        tables[OWNER_LINK]
        if OWNER_LINK in tables
        else tables[MONITOR_CHILD].where("kind = 'owner_link'")
    )


def _get_rows_for_check(purge: Purge, check_name: str) -> DataFrame | None:
    """Return the rows to count for a check, or None if the check is not defined for this purge."""
    match check_name.split("."):
        case ["owner_collections"]:
            return purge.keys["collection"].rows
        case ["owner_links"]:
            return semi_join(
                _get_owner_links(purge.tables),
                "monitorservice_id",
                purge.keys["service"],
            )
        case ["vendor_subjects"]:
            return semi_join(purge.tables[SUBJECT], "vendor_id", purge.keys["target"])
        case ["group_subjects_again"]:
            return semi_join(
                purge.survivors(SUBJECT), "vendorgroup_id", purge.keys["group"]
            )
        case ["keys", key_set] if key_set in purge.keys:
            return purge.keys[key_set].rows
        case [table, rule_name] if any(
            (table, rule_name, None) == (r.table, r.name, r.clears)
            for r in purge.plan.rules
        ):
            return purge.removed(table).where(F.col(RULE_NAME) == rule_name)
    return None


def check_expectations(purge: Purge, expected_counts: Mapping[str, int]) -> DataFrame:
    """Compare counts of a vendor purge with the expected ones. A check whose count does not exist fails.

    A check is named ``keys.<set>`` for the size of a key set, ``<table>.<rule>`` for the rows that a rule removes,
    or by one of the names in ``UNUSED_IMPORT``. Only what is named is computed.
    """
    check_dfs = for_each(
        purge.spark, expected_counts, lambda name: _get_rows_for_check(purge, name)
    )
    schema = {"check_name": "string", "expected": "bigint", "actual": "bigint"}
    default_rows = [
        (name, count, None if check_dfs[name] is None else 0)
        for name, count in expected_counts.items()
    ]
    count_dfs = [create_literal_df(purge.spark, default_rows, schema)]
    for name, df in check_dfs.items():
        if df is not None:
            count_dfs.append(
                df.select(F.lit(name), F.lit(expected_counts[name]), F.lit(1)).toDF(
                    *schema
                )
            )
    totals_df = (
        union_all(count_dfs)
        .groupBy("check_name", "expected")
        .agg(F.sum("actual").alias("actual"))
    )
    return totals_df.withColumn("passed", F.expr("actual <=> expected"))


def warn_about_vendor_subjects(purge: Purge) -> None:
    """Warn if a subject references a target vendor, since it is deleted even when its service is retained."""
    if not _get_rows_for_check(purge, "vendor_subjects").isEmpty():
        log.warning(
            "Some subjects are removed through vendor_id; a service that stays may lose its subject."
        )


def unreadable_stream_keys(files_df: DataFrame) -> DataFrame:
    """Return the files whose content cannot be looked up because their stream key is not numeric."""
    return files_df.where(is_unreadable_key("streamid")).selectExpr(
        "id AS file_id", "streamid"
    )


def raise_if_unreadable(unreadable_df: DataFrame) -> None:
    """Raise ``UnreadableKeyError`` if ``unreadable_stream_keys`` returned any rows."""
    if first_row := unreadable_df.first():
        raise UnreadableKeyError(
            f"file {first_row.file_id} has the unreadable stream key {first_row.streamid!r}"
        )
