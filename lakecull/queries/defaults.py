"""Default purge request and output helpers for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecull.jobs.request import Request, Scope
from lakecull.plans.registry import KEY_LIST, open_registry
from lakecull.sources.snapshot import write_snapshot
from lakecull.sources.tables import ChangeSet, Tables
from lakecull.workspace import new_scratch_path

# On these two days, this tenant imported many records that are not vendors.
ERRONEOUS_IMPORT_SCOPE = Scope(1509, "2023-08-14", "2023-08-16")


def default_request(spark: SparkSession, data_dir: str) -> Request:
    """Build a purge request from the uploaded key list in ``data_dir``, scoped to the erroneous import."""
    tables = open_registry(spark, data_dir)
    return Request(tables, tables[KEY_LIST], ERRONEOUS_IMPORT_SCOPE)


def new_snapshot_path(spark: SparkSession) -> str:
    """Return an unused directory path for a snapshot."""
    return new_scratch_path(spark, "snapshot")


def publish(tables: Tables) -> Tables:
    """Write the tables to a new snapshot directory and read them back."""
    return write_snapshot(tables, new_snapshot_path(tables.spark))


def publish_changes(changes: ChangeSet) -> DataFrame:
    """Publish the tables that a job changed, and return its report."""
    publish(changes.tables)
    return changes.report
