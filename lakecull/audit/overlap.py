"""Estimate the overlap between purge requests from stored theta sketches, without scanning the tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.errors import DestinationError, PurgeError
from lakecull.functions.columns import choice_at
from lakecull.jobs.bulk import trace_requests
from lakecull.jobs.request import Scope
from lakecull.operators.cascade import Purge
from lakecull.operators.frames import create_literal_df, union_all
from lakecull.operators.summaries import select_with_table_name
from lakecull.plans.registry import DATA_TABLES
from lakecull.sources.files import check_no_path_overlap
from lakecull.sources.tables import Tables
from lakecull.sources.versions import Append, open_version

# A sketch keeps the 2**14 smallest id hashes (about 128 KiB) and is exact up to that cardinality. Above it, the
# standard error is 0.8% of the union's size for a union, and at most that for an intersection.
SKETCH_BITS = 14

_SKETCHES_TABLE = "sketches"


class RequestSketches:
    """Folder-backed store with one theta sketch of removed ids per request and table. Raw ids are not stored.

    Requests can be added at any time, and the stored sketches are never rebuilt.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._version = open_version(spark, folder)

    @property
    def requests(self) -> list[str]:
        """The request names, in insertion order."""
        return self._version.notes.get("requests", [])

    @property
    def rows(self) -> DataFrame:
        """The stored sketches, with columns ``request``, ``table_name`` and ``sketch``."""
        return self._version.tables[_SKETCHES_TABLE]

    def add_scopes(
        self, tables: Tables, vendor_numbers: DataFrame, scopes: Mapping[str, Scope]
    ) -> None:
        """Add sketches for the vendor purge of one key list in each named scope, in a single pass over the tables."""
        self._refuse_known(scopes, tables)
        removals = trace_requests(
            tables, vendor_numbers, list(scopes.values())
        ).removals()
        request_col = choice_at(F.col("request_no") - 1, list(scopes)).alias("request")
        self._add(
            removals.select(request_col, "table_name", "row_id"), scopes, DATA_TABLES
        )

    def add_purge(self, request_name: str, purge: Purge) -> None:
        """Add sketches for any purge. Ids are aggregated map-side, so the aggregation shuffles only sketches."""
        self._refuse_known([request_name], purge.tables)
        removed_ids = union_all(
            select_with_table_name(table, df.toDF("row_id"), "row_id")
            for table, df in purge.removed_keys().items()
        )
        self._add(
            removed_ids.withColumn("request", F.lit(request_name)),
            [request_name],
            purge.plan.tables,
        )

    def overlap(self, request_sets: Iterable[Sequence[str]]) -> DataFrame:
        """Estimate the union and intersection sizes of the removed ids for each table and set of requests.

        The columns are ``table_name``, ``request_set`` (e.g. ``a+b``), ``approx_any`` and ``approx_all``.
        """
        members = {
            ("+".join(names), len(set(names)), name)
            for names in request_sets
            for name in names
        }
        if unknown_requests := {name for _, _, name in members} - set(self.requests):
            raise PurgeError(f"there is no sketch of {sorted(unknown_requests)}")
        members_df = create_literal_df(
            self._spark,
            members,
            {"request_set": "string", "size": "int", "request": "string"},
        )
        estimates = (
            self.rows.join(F.broadcast(members_df), "request")
            .groupBy("table_name", "request_set", "size")
            .agg(
                F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                    "approx_any"
                ),
                F.theta_sketch_estimate(F.theta_intersection_agg("sketch")).alias(
                    "shared"
                ),
                F.count("*").alias("sketched"),
            )
        )
        # A request with no sketch for a table removes nothing from it, so the intersection is empty.
        intersection_sql = (
            "if(sketched < size, 0, least(shared, approx_any)) AS approx_all"
        )
        return estimates.selectExpr(
            "table_name", "request_set", "approx_any", intersection_sql
        )

    def _refuse_known(self, request_names: Iterable[str], tables: Tables) -> None:
        check_no_path_overlap(self._spark, self._version.folder, tables.folders())
        if existing_requests := set(request_names) & set(self.requests):
            raise DestinationError(
                f"{self._version.folder} already has sketches of {sorted(existing_requests)}"
            )

    def _add(
        self,
        removed_ids: DataFrame,
        request_names: Iterable[str],
        table_names: Sequence[str],
    ) -> None:
        pairs = [(request, table) for request in request_names for table in table_names]
        pairs_df = create_literal_df(
            self._spark, pairs, {"request": "string", "table_name": "string"}
        )
        sketch = F.theta_sketch_agg("row_id", SKETCH_BITS).alias("sketch")
        sketches = (
            removed_ids.unionByName(pairs_df, allowMissingColumns=True)
            .groupBy(*pairs_df.columns)
            .agg(sketch)
        )
        self._version = self._version.commit(
            {_SKETCHES_TABLE: Append(sketches)},
            requests=[*self.requests, *request_names],
        )
