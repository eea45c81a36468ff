"""Privacy risk checks for the rows and files retained after a purge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecull.audit import personal_data
from lakecull.queries import shared_sql as sql
from lakecull.queries.defaults import default_request, new_snapshot_path
from lakecull.sources.snapshot import write_snapshot


def anonymize_retained_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tenant, day and spend generalized to k-anonymous ranges (k=5).

    Return each retained vendor's re-identification risk and equivalence class.
    """
    equivalence_classes = personal_data.anonymize_retained_vendors(
        default_request(spark, data_dir), k=5
    )
    write_snapshot({"release": equivalence_classes.release()}, new_snapshot_path(spark))
    return equivalence_classes.rows.withColumnRenamed("row_id", "vendor_id")


# Only the columns that do not depend on how anonymization partitions the vendors.
EQUIVALENCE_CLASS_SIZES_SQL = f"""
WITH {sql.SELECTION}
SELECT id AS vendor_id, count(*) OVER (PARTITION BY client_id, createtime::DATE, annual_spend) AS look_alikes,
    look_alikes < 5 AS at_risk
FROM clientownedvendor ANTI JOIN targets USING (id)
"""


def find_surviving_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retained content that duplicates purged content or shares at least 48 consecutive bytes with it."""
    return personal_data.surviving_content(
        default_request(spark, data_dir), shortest=48
    )


RETAINED_CONTENT_SQL = f"""
WITH {sql.PURGE},
contents AS (
    SELECT streamid, {sql.among("streamid", "doomed_contents")} AS purged, digits FROM (
        SELECT streamid, string_agg(hex(chunk_bytes), '' ORDER BY chunk_no NULLS LAST, hex(chunk_bytes)) AS digits
        FROM (SELECT DISTINCT * FROM stream_content) GROUP BY streamid)
    WHERE digits <> ''),
bytes AS (
    SELECT streamid, purged, unnest(regexp_extract_all(digits, '..')) AS byte, unnest(range(len(digits) // 2)) AS place
    FROM contents),
windows AS (
    SELECT streamid, purged, place,
        string_agg(byte, '')
            OVER (PARTITION BY streamid ORDER BY place ROWS BETWEEN CURRENT ROW AND 47 FOLLOWING) AS digits
    FROM bytes QUALIFY len(digits) = 96),
matches AS (
    SELECT streamid, source, false AS is_copy, unnest(range(place, place + 48)) AS place
    FROM windows JOIN (SELECT digits, min(streamid) AS source FROM windows WHERE purged GROUP BY digits) USING (digits)
    UNION ALL
    SELECT streamid, source, true, unnest(range(len(digits) // 2))
    FROM contents JOIN (SELECT digits, min(streamid) AS source FROM contents WHERE purged GROUP BY 1) USING (digits))
SELECT streamid, len(digits) // 2 AS content_bytes, shared_bytes, first_source, is_full_copy
FROM contents JOIN (
    SELECT streamid, count(DISTINCT place) AS shared_bytes, min(source) AS first_source,
        bool_or(is_copy) AS is_full_copy
    FROM matches GROUP BY streamid) USING (streamid)
WHERE NOT purged
"""
