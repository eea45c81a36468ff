"""Scoped, cascading record purges across related tables, on Apache Spark."""

from lakecull.errors import (
    DestinationError,
    PlanError,
    PurgeError,
    SchemaError,
    UnreadableKeyError,
    UploadError,
)
from lakecull.jobs.request import Request, Scope
from lakecull.jobs.store_purge import StorePurge
from lakecull.jobs.vendor_purge import (
    Gates,
    PurgeOptions,
    VendorPurge,
    purge_vendors,
    sweep_residuals,
)
from lakecull.operators.cascade import Purge, cascade_purge
from lakecull.operators.summaries import impact_report
from lakecull.plans.model import Hop, KeySet, Mode, Plan, Reference, Rule, Turn
from lakecull.plans.registry import open_registry
from lakecull.session import build_session
from lakecull.sources.folders import adopt_tables, open_catalog, open_tables
from lakecull.sources.snapshot import read_snapshot, write_snapshot
from lakecull.sources.tables import Tables
from lakecull.workspace import scratch_scope

__all__ = [
    "DestinationError",
    "Gates",
    "Hop",
    "KeySet",
    "Mode",
    "Plan",
    "PlanError",
    "Purge",
    "PurgeError",
    "PurgeOptions",
    "Reference",
    "Request",
    "Rule",
    "SchemaError",
    "Scope",
    "StorePurge",
    "Tables",
    "Turn",
    "UnreadableKeyError",
    "UploadError",
    "VendorPurge",
    "adopt_tables",
    "build_session",
    "cascade_purge",
    "impact_report",
    "open_catalog",
    "open_registry",
    "open_tables",
    "purge_vendors",
    "read_snapshot",
    "scratch_scope",
    "sweep_residuals",
    "write_snapshot",
]
