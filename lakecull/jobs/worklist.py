"""Build and store the worklist: one row per uploaded vendor number, with its target's ids and a group delete flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.functions.text import csv_record_status, decode_csv_field
from lakecull.jobs.request import VENDOR_NUMBER, Request, Scope
from lakecull.operators.frames import create_staging_table, fill_defaults
from lakecull.operators.mutations import apply_matches, update_flag
from lakecull.sources.key_files import load_key_csv, validate_uploads
from lakecull.sources.tables import ChangeSet, Tables
from lakecull.sources.versions import Append, Replace, open_version

GROUP_DELETE_FLAG = "covgtodelete"

KEY_FILE_SCHEMA = {VENDOR_NUMBER: "string"}
WORKLIST_SCHEMA = {
    VENDOR_NUMBER: "string",
    "covid": "bigint",
    "name_id": "bigint",
    "secondaryrepresentative_id": "bigint",
    "primaryrepresentative_id": "bigint",
    "mailingaddress_id": "bigint",
    "designatedaddress_id": "bigint",
    "covgid": "bigint",
    GROUP_DELETE_FLAG: "boolean",
    "monitorservice_id": "bigint",
}
WORKLIST_DEFAULTS = {GROUP_DELETE_FLAG: False}

_TABLE_NAME = "worklist"


def as_worklist(df: DataFrame) -> DataFrame:
    """Add any missing worklist columns. Columns outside the worklist schema come first."""
    extra_columns = {
        name: sql_type
        for name, sql_type in df.dtypes
        if name.lower() not in WORKLIST_SCHEMA
    }
    return fill_defaults(df, {**extra_columns, **WORKLIST_SCHEMA}, WORKLIST_DEFAULTS)


def resolve_targets(request: Request) -> DataFrame:
    """Build the request's worklist. Matched target ids overwrite existing values; flags are set but never cleared."""
    targets, trashed_groups = request.selection()
    return update_flag(
        apply_matches(as_worklist(request.numbers), targets, VENDOR_NUMBER),
        GROUP_DELETE_FLAG,
        "covgid",
        trashed_groups,
    )


class StoredWorklist:
    """A versioned worklist stored in a folder. Each change commits a new version; a failed change commits nothing."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._version = open_version(spark, folder)

    @property
    def rows(self) -> DataFrame:
        return self._version.tables[_TABLE_NAME]

    def create(self) -> DataFrame:
        """Create an empty worklist, replacing any existing rows."""
        return self.save(create_staging_table(self._spark, WORKLIST_SCHEMA))

    def save(self, df: DataFrame) -> DataFrame:
        self._version = self._version.commit({_TABLE_NAME: Replace(df)})
        return self.rows

    def load(self, key_files: str | Sequence[str]) -> DataFrame:
        """Append vendor numbers from CSV files without deduplicating. Any malformed record fails the whole load."""
        self._append(load_key_csv(self._spark, key_files, KEY_FILE_SCHEMA))
        return self.rows

    def load_accepted(self, key_files: str | Sequence[str]) -> DataFrame:
        """Append vendor numbers from well-formed files only, and return the validation report for all files."""
        uploads = validate_uploads(self._spark, key_files, KEY_FILE_SCHEMA)
        self._append(uploads.rows)
        return uploads.report

    def _append(self, numbers: DataFrame) -> None:
        new_rows = fill_defaults(numbers, self.rows.schema, WORKLIST_DEFAULTS)
        self._version = self._version.commit({_TABLE_NAME: Append(new_rows)})

    def resolve(self, source: Tables, scope: Scope) -> DataFrame:
        """Populate or refresh the worklist by resolving its targets in the given scope."""
        return self.save(resolve_targets(Request(source, self.rows, scope)))


def quarantine_malformed_records(records: DataFrame) -> ChangeSet:
    """Quarantine malformed CSV records instead of failing the upload.

    ``records`` has ``file_name``, ``record_no`` and the raw text in ``vendornumber``. The report lists each record's
    ``status`` and ``parsed_number``; the output tables are ``accepted_keys`` and ``quarantine``.
    """
    parsed_df = records.withColumn("status", csv_record_status(VENDOR_NUMBER))
    parsed_df = parsed_df.withColumn(
        "parsed_number",
        F.when(F.col("status") == "ok", decode_csv_field(VENDOR_NUMBER)),
    )
    position_columns = ("file_name", "record_no")
    tables = {
        "accepted_keys": parsed_df.where("status = 'ok'").selectExpr(
            f"parsed_number AS {VENDOR_NUMBER}", *position_columns
        ),
        "quarantine": parsed_df.where("status <> 'ok'").selectExpr(
            *position_columns, f"{VENDOR_NUMBER} AS raw_text", "status AS reason"
        ),
    }
    return ChangeSet(
        parsed_df.select(*position_columns, "status", "parsed_number"),
        Tables.of(tables),
    )
