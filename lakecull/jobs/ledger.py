"""Purge vendors in daily batches and record the deletions per vendor number in a ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.jobs.request import VENDOR_NUMBER, Scope
from lakecull.operators.frozen import freeze
from lakecull.operators.joins import anti_join
from lakecull.operators.keys import KEY, distinct_keys
from lakecull.operators.mutations import find_best_matches
from lakecull.plans.registry import VENDOR
from lakecull.sources.files import check_no_path_overlap
from lakecull.sources.tables import Tables
from lakecull.sources.versions import Append, Replace, Upsert, open_version

LEDGER_SCHEMA = {
    VENDOR_NUMBER: "string",
    "first_day": "date",
    "last_day": "date",
    "batch_count": "bigint",
    "vendors_removed": "bigint",
    "last_vendor_id": "bigint",
}

_LEDGER, _LISTINGS = "ledger", "listings"
_LISTINGS_SCHEMA = {VENDOR_NUMBER: "string", "day": "date"}


class PurgeLedger:
    """Stores the vendor table and ledger in one folder. A batch commits both atomically with its vendor numbers."""

    def __init__(self, source: Tables, scope: Scope, folder: str):
        check_no_path_overlap(source.spark, folder, source.folders())
        self._source = source
        self._scope = scope
        self._version = open_version(source.spark, folder)

    @property
    def vendors(self) -> DataFrame:
        """The vendors remaining after all batches applied so far."""
        return self._source.updated(self._version.tables)[VENDOR]

    @property
    def entries(self) -> DataFrame:
        """The ledger, with one row per vendor number processed so far."""
        return self._version.table_or_empty(_LEDGER, LEDGER_SCHEMA)

    def apply_uploads(self, uploads_df: DataFrame) -> DataFrame:
        """Apply one batch per ``received_at`` date in chronological order and return the ledger."""
        dated_df = uploads_df.withColumn("day", F.col("received_at").cast("date"))
        for (batch_date,) in sorted(dated_df.select("day").distinct().collect()):
            self.apply_batch(batch_date, dated_df.where(F.col("day") == batch_date))
        return self.entries

    def apply_batch(self, batch_date: date, batch_df: DataFrame) -> None:
        """Delete each vendor number's target from the remaining vendors, at most once per number and date.

        A later upload for the same date applies only the unprocessed numbers, so replays are idempotent.
        """
        processed_df = (
            self._version.table_or_empty(_LISTINGS, _LISTINGS_SCHEMA)
            .where(F.col("day") == batch_date)
            .select(VENDOR_NUMBER)
        )
        new_numbers = freeze(
            anti_join(
                distinct_keys(batch_df, VENDOR_NUMBER).toDF(VENDOR_NUMBER),
                VENDOR_NUMBER,
                processed_df,
            )
        )
        if not new_numbers.count:
            return
        vendors_df = self.vendors
        listings_df = new_numbers.rows.withColumn("day", F.lit(batch_date))
        targets = find_best_matches(
            listings_df,
            vendors_df.where(self._scope.contains()),
            VENDOR_NUMBER,
            {"taken_id": "id"},
            tie_break="id",
        )
        joined_df = listings_df.join(targets.as_side, VENDOR_NUMBER, "left").join(
            self.entries.hint("merge"), VENDOR_NUMBER, "left"
        )
        entries_df = joined_df.selectExpr(
            VENDOR_NUMBER,
            "least(first_day, day) AS first_day",
            "greatest(last_day, day) AS last_day",
            "coalesce(batch_count, 0) + 1 AS batch_count",
            "coalesce(vendors_removed, 0) + int(taken_id IS NOT NULL) AS vendors_removed",
            "coalesce(taken_id, last_vendor_id) AS last_vendor_id",
        )
        changes = {
            _LEDGER: Upsert(entries_df, [VENDOR_NUMBER]),
            _LISTINGS: Append(listings_df),
        }
        if targets.count:
            changes[VENDOR] = Replace(
                anti_join(vendors_df, "id", targets.select(f"taken_id AS {KEY}"))
            )
        self._version = self._version.commit(changes)
