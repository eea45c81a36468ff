"""Checks for registry integrity problems that can interfere with a purge."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.functions.text import cast_key
from lakecull.operators.frozen import freeze
from lakecull.operators.joins import mark_members
from lakecull.operators.keys import KEY, distinct_keys
from lakecull.operators.lookup import lookup
from lakecull.operators.propagation import find_cycles
from lakecull.plans.registry import CONTENT, FILE, SERVICE, SUBJECT, VENDOR
from lakecull.sources.tables import Tables


def get_stream_key_status(tables: Tables) -> DataFrame:
    """Return each file's numeric stream key and its status: ``missing``, ``unreadable``, ``no_content`` or ``ok``."""
    files, chunks = tables.fetch(FILE, CONTENT)
    files = files.select(
        F.col("id").alias("file_id"),
        "streamid",
        cast_key("streamid").alias("stream_key"),
    )
    # Keys without content are rare, so joining against them is cheaper than joining against all valid keys.
    dangling_keys = freeze(
        distinct_keys(files, "stream_key").join(
            distinct_keys(chunks, "streamid"), KEY, "anti"
        )
    )
    status = (
        F.when(F.isnull("streamid"), "missing")
        .when(F.isnull("stream_key"), "unreadable")
        .when(F.col("dead_end"), "no_content")
        .otherwise("ok")
    )
    flagged_df = mark_members(files, "stream_key", dangling_keys, "dead_end")
    return flagged_df.select("file_id", "stream_key", status.alias("status"))


def find_reference_cycles(tables: Tables) -> DataFrame:
    """Return vendors in a vendor -> service -> subject -> vendor reference cycle, with the cycle id and length."""
    vendors, services, subjects = tables.fetch(VENDOR, SERVICE, SUBJECT)
    service_to_subject, subject_to_vendor = run_concurrently(
        tables.spark,
        partial(freeze, services.select("id", "monitorsubject_id").dropna()),
        partial(freeze, subjects.select("id", "vendor_id").dropna()),
    )
    edges = lookup(
        vendors.select("id", "monitorservice_id"),
        service_to_subject,
        {"monitorservice_id": "id"},
        "inner",
    )
    edges = lookup(edges, subject_to_vendor, {"monitorsubject_id": "id"}, "inner")
    cycles = find_cycles(
        edges.selectExpr(
            "id AS row_id", "0 AS table_no", "vendor_id AS next_id", "0 AS next_table"
        )
    )
    cycle_lengths = freeze(
        cycles.rows.groupBy("cycle_id").agg(F.count("*").alias("cycle_length"))
    )
    return lookup(
        cycles.rows.selectExpr("row_id AS vendor_id", "cycle_id"),
        cycle_lengths,
        "cycle_id",
    )
