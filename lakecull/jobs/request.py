"""Define purge requests and resolve the vendors and groups they select."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import LazyCache, run_concurrently
from lakecull.functions.times import TimestampLike, in_open_window, parse_timestamp
from lakecull.operators.cascade import Purge, cascade_purge
from lakecull.operators.filters import filter_flag
from lakecull.operators.frames import create_literal_df, project_rename
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import anti_join, semi_join
from lakecull.operators.key_sets import KeySetResolver
from lakecull.operators.keys import freeze_keys, explode_keys
from lakecull.operators.lookup import lookup
from lakecull.operators.mutations import find_best_matches, first_per_key
from lakecull.plans.model import Mode, Plan
from lakecull.plans.registry import GROUP, VENDOR
from lakecull.plans.vendor import FLAGGED_TARGETS, TARGETS, VENDOR_PLAN
from lakecull.sources.tables import Tables

VENDOR_NUMBER = "vendornumber"

# Ids captured from each target before deletion: worklist column -> vendor column.
CAPTURED_IDS = {
    "covid": "id",
    "name_id": "name_id",
    "secondaryrepresentative_id": "secondaryrepresentative_id",
    "primaryrepresentative_id": "primaryrepresentative_id",
    "mailingaddress_id": "mailingaddress_id",
    "designatedaddress_id": "designatedaddress_id",
    "covgid": "vendorgroup_id",
    "monitorservice_id": "monitorservice_id",
}


@dataclass(frozen=True)
class Scope:
    """A filter on vendors and groups by tenant and creation time, with both time bounds exclusive."""

    tenant: int
    after: TimestampLike
    before: TimestampLike

    def __post_init__(self) -> None:
        object.__setattr__(self, "after", parse_timestamp(self.after))
        object.__setattr__(self, "before", parse_timestamp(self.before))

    def contains(self) -> Column:
        """Return a predicate that matches the rows in scope."""
        return (F.col("client_id") == self.tenant) & in_open_window(
            "createtime", self.after, self.before
        )

    def widened(self, hours: int) -> Scope:
        """Return a copy with the time window extended by ``hours`` at each end. Negative values narrow it."""
        return Scope(
            self.tenant,
            self.after - timedelta(hours=hours),
            self.before + timedelta(hours=hours),
        )


def as_targets(vendors_df: DataFrame) -> DataFrame:
    """Select and rename vendor columns to match the target schema."""
    return project_rename(
        vendors_df, {column: alias for alias, column in CAPTURED_IDS.items()}
    )


def trashed_groups(tables: Tables, scope: Scope) -> Materialized:
    """Return the ids of the in-scope groups that a user has trashed (soft-deleted)."""
    return freeze(
        explode_keys(
            filter_flag(tables[GROUP].where(scope.contains()), "trashed"), "id"
        )
    )


class Request:
    """A list of vendor numbers to purge within a scope, evaluated against one snapshot of the registry.

    Each number's *target* is the in-scope vendor with the lowest id among exact matches. A target's group is
    *flagged* if it is in scope and trashed. All lookups are evaluated lazily and cached.

    Attributes:
        source: the registry's tables.
        numbers: any DataFrame with a ``vendornumber`` column; duplicates and nulls are ignored.
        tables: ``source`` plus the vendor plan's two seed tables.
        keys: the key sets of the vendor plan, by name.
    """

    def __init__(self, source: Tables, numbers: DataFrame, scope: Scope):
        self.spark = source.spark
        self.source = source
        self.numbers = numbers
        self.scope = scope
        self._selected = LazyCache(
            self.spark,
            {
                "targets": self._find_targets,
                "trashed": partial(trashed_groups, source, scope),
            },
        )
        self.tables = source.updated(
            {TARGETS: lambda: self.targets.rows, FLAGGED_TARGETS: self._flagged_targets}
        )
        self.keys = KeySetResolver(self.tables, VENDOR_PLAN)

    def _find_targets(self) -> Materialized:
        return find_best_matches(
            self.numbers,
            self.vendors_in_scope(),
            VENDOR_NUMBER,
            CAPTURED_IDS,
            tie_break="id",
        )

    def _flagged_targets(self) -> DataFrame:
        targets, trashed_group_ids = self.selection()
        return semi_join(targets.rows, "covgid", trashed_group_ids)

    @property
    def targets(self) -> Materialized:
        """One row per target, with its vendor number and captured ids."""
        return self._selected["targets"]

    def selection(self) -> list[Materialized]:
        """Return the targets and the ids of all trashed groups in scope."""
        return self._selected.fetch("targets", "trashed")

    def target_ids(self) -> Materialized:
        """Return the target vendor ids as a key set."""
        return self.targets.select("covid AS key")

    def vendors_in_scope(self) -> DataFrame:
        return self.source[VENDOR].where(self.scope.contains())

    def other_vendors(self) -> DataFrame:
        """Return the non-target vendors across all tenants."""
        return anti_join(self.source[VENDOR], "id", self.keys["target"])

    def purge(self, plan: Plan = VENDOR_PLAN, mode: Mode = Mode.SNAPSHOT) -> Purge:
        """Build the purge that ``plan`` produces for this request, without publishing it."""
        return cascade_purge(self.tables, plan, mode)


def resolve_targets_per_scope(
    tables: Tables, numbers: DataFrame, scopes: Sequence[Scope]
) -> Materialized:
    """Resolve all scopes' targets in one scan, returning ``request_no`` (1-based), captured ids and ``covgtodelete``."""
    schema = {
        "request_no": "int",
        "client_id": "bigint",
        "after": "timestamp_ntz",
        "before": "timestamp_ntz",
    }
    scope_rows = [
        (request_no, scope.tenant, scope.after, scope.before)
        for request_no, scope in enumerate(scopes, start=1)
    ]
    scope_windows, vendor_numbers = run_concurrently(
        tables.spark,
        partial(freeze, create_literal_df(tables.spark, scope_rows, schema)),
        partial(freeze_keys, numbers.select(VENDOR_NUMBER)),
    )

    def join_scopes(df: DataFrame) -> DataFrame:
        filtered_df = df.where(
            F.col("client_id").isin(list({scope.tenant for scope in scopes}))
        )
        return lookup(filtered_df, scope_windows, "client_id", "inner").where(
            "createtime > after AND createtime < before"
        )

    trashed_df = join_scopes(filter_flag(tables[GROUP], "trashed")).selectExpr(
        "id AS covgid", "request_no", "trashed"
    )
    matches_df = join_scopes(semi_join(tables[VENDOR], VENDOR_NUMBER, vendor_numbers))
    targets_df = first_per_key(
        matches_df, ["request_no", VENDOR_NUMBER], CAPTURED_IDS, tie_break="id"
    ).drop(VENDOR_NUMBER)
    flagged_df = lookup(targets_df, freeze(trashed_df), ["covgid", "request_no"])
    return freeze(
        flagged_df.withColumn("covgtodelete", F.col("trashed").isNotNull()).drop(
            "trashed"
        )
    )
