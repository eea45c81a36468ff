"""Reports on the personal data of purged vendors, covering both erased and retained data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.functions.text import tokens
from lakecull.jobs.request import VENDOR_NUMBER, Request
from lakecull.operators.anonymity import AnonymizationResult, anonymize
from lakecull.operators.filters import filter_not_null
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import semi_join
from lakecull.operators.keys import explode_keys
from lakecull.operators.lookup import lookup
from lakecull.operators.shared_bytes import find_shared_bytes
from lakecull.plans.registry import (
    ADDRESS_COLUMNS,
    CONTENT,
    MONITOR_DETAIL,
    OWNED_RECORD,
    OWNER,
    VENDOR_CHILD,
)
from lakecull.plans.vendor import VENDOR_PLAN
from lakecull.sources.files import check_no_path_overlap

# Personal data fields in rows that the purge retains, mapped to (table, column, key set name).
RETAINED_FIELDS = {
    "owner_name": (OWNER, "full_name", "owner"),
    "owner_email": (OWNER, "email", "owner"),
    "role_detail": (OWNED_RECORD, "detail", "role"),
    "name_detail": (OWNED_RECORD, "detail", "name"),
}

TABLES_WITH_NOTES = (MONITOR_DETAIL, VENDOR_CHILD)


def retained_report(
    request: Request, fields: Mapping[str, tuple[str, str, str]] = RETAINED_FIELDS
) -> DataFrame:
    """Count the intentionally retained rows, non-null values and non-blank values for each personal data field."""
    request.keys.fetch(*(key_set for _, _, key_set in fields.values()))
    return union_all(
        semi_join(request.source[table], "id", request.keys[key_set]).selectExpr(
            f"'{name}' AS personal_field",
            "count(*) AS rows_kept",
            f"count({column}) AS non_null_values",
            f"count_if(trim({column}) <> '') AS non_blank_values",
        )
        for name, (table, column, key_set) in fields.items()
    )


def anonymize_retained_vendors(request: Request, k: int = 5) -> AnonymizationResult:
    """Apply k-anonymity to the retained vendors, using tenant, creation date and spend as quasi-identifiers."""
    quasi_identifiers = {
        "client": "client_id",
        "day": F.col("createtime").cast("date"),
        "spend": "annual_spend",
    }
    return anonymize(request.other_vendors(), "id", quasi_identifiers, k)


def surviving_content(request: Request, shortest: int = 48) -> DataFrame:
    """Find retained content that duplicates purged content or shares ``shortest`` consecutive bytes with it."""
    chunks = request.source[CONTENT].select("streamid", "chunk_no", "chunk_bytes")
    return find_shared_bytes(
        chunks, request.keys["content"], shortest
    ).withColumnRenamed("content_id", "streamid")


def residual_mentions(request: Request) -> DataFrame:
    """Count whole-token mentions of each target's vendor number in each retained note.

    Texts are tokenized map-side and the tokens are then filtered, so matching never shuffles the full texts.
    """
    purge = request.purge(
        VENDOR_PLAN.with_rules(
            rule for rule in VENDOR_PLAN.rules if rule.table in TABLES_WITH_NOTES
        )
    )
    tokens_df = union_all(
        table_result.survivors.select(
            F.lit(table), "id", F.posexplode(tokens("detail"))
        ).toDF("table_name", "row_id", "position", VENDOR_NUMBER)
        for table, table_result in purge.changed().items()
    )
    target_numbers = request.targets.select(VENDOR_NUMBER, "covid AS vendor_id")
    if not target_numbers.broadcastable:
        # Prefilter by length: few words are as long as a vendor number, and the distinct lengths can be broadcast.
        tokens_df = semi_join(
            tokens_df.withColumn("size", F.length(VENDOR_NUMBER)),
            "size",
            target_numbers.rows.select(F.length(VENDOR_NUMBER)),
        )
    mentions = lookup(tokens_df, target_numbers, VENDOR_NUMBER, "inner").groupBy(
        "table_name", "row_id", "vendor_id"
    )
    return mentions.agg(F.count_distinct("position").alias("mention_count"))


def get_personal_texts(request: Request) -> DataFrame:
    """Return the ``detail`` column of the targets' name and address line records."""
    records, (name_ids, address_ids) = request.source[OWNED_RECORD], request.keys.fetch(
        "name", "address"
    )
    address_lines = semi_join(records.where("kind = 'address_line'"), "id", address_ids)
    return union_all([semi_join(records, "id", name_ids), address_lines]).select(
        "detail"
    )


def build_target_profiles(request: Request) -> DataFrame:
    """Build one nested profile per target, with its names, address lines and event ids in chronological order."""
    targets = request.targets
    records = filter_not_null(request.source[OWNED_RECORD], "detail")

    def aggregate_texts(df: DataFrame, *columns: str) -> Materialized:
        referenced_df = semi_join(df, "id", explode_keys(targets.rows, *columns))
        return freeze(
            referenced_df.groupBy("id").agg(F.collect_set("detail").alias("texts"))
        )

    names, address_lines = run_concurrently(
        request.spark,
        partial(aggregate_texts, records, "name_id"),
        partial(
            aggregate_texts, records.where("kind = 'address_line'"), *ADDRESS_COLUMNS
        ),
    )
    profiles = lookup(
        targets.rows, names.select("id", "texts AS names"), {"name_id": "id"}
    )
    for alias, column in zip(("mailing", "designated"), ADDRESS_COLUMNS):
        profiles = lookup(
            profiles, address_lines.select("id", f"texts AS {alias}"), {column: "id"}
        )

    profiles = profiles.selectExpr(
        "covid AS vendor_id",
        VENDOR_NUMBER,
        "sort_array(coalesce(names, array())) AS vendor_names",
        "sort_array(array_union(coalesce(mailing, array()), coalesce(designated, array()))) AS address_lines",
    )
    # Concatenate the event chunks only in the final aggregation to avoid sorting or joining large arrays.
    grouped = profiles.unionByName(
        _chunk_event_ids(request), allowMissingColumns=True
    ).groupBy("vendor_id")
    profile_aggs = (
        F.first(name, ignorenulls=True).alias(name) for name in profiles.columns[1:]
    )
    return grouped.agg(
        *profile_aggs,
        F.expr("flatten(sort_array(collect_list(piece)).ids) AS event_ids"),
    )


def _chunk_event_ids(request: Request) -> DataFrame:
    """Return each target's event ids in numbered, chronological chunks. Range partitioning parallelizes the sort."""
    events = request.source[VENDOR_CHILD].where("kind = 'vendor_event'")
    events = semi_join(events, "clientownedvendor_id", request.target_ids())
    events = events.selectExpr(
        "clientownedvendor_id AS vendor_id",
        "isnull(createtime) AS undated",
        "createtime",
        "id",
    )
    partitioned_df = freeze(events.distinct()).rows.repartitionByRange(*events.columns)
    sorted_ids = F.expr(
        "sort_array(collect_list(struct(undated, createtime, id))).id AS ids"
    )
    chunks = (
        partitioned_df.withColumn("number", F.spark_partition_id())
        .groupBy("vendor_id", "number")
        .agg(sorted_ids)
    )
    return chunks.selectExpr("vendor_id", "struct(number, ids) AS piece")


def export_target_profiles(request: Request, destination: str) -> DataFrame:
    """Write the output of ``build_target_profiles`` to a new folder as JSON Lines, then read it back and return it."""
    check_no_path_overlap(request.spark, destination, request.source.folders())
    profiles = build_target_profiles(request)
    profiles.write.json(destination)
    return request.spark.read.json(destination, profiles.schema, mode="FAILFAST")
