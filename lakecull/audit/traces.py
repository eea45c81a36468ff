"""Erasure audit: scan storage for residual purged rows, vendor numbers and personal data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from lakecull.audit.personal_data import get_personal_texts
from lakecull.concurrency import for_each, run_concurrently
from lakecull.functions.columns import as_column
from lakecull.functions.text import tokens
from lakecull.jobs.request import VENDOR_NUMBER, Request
from lakecull.operators.bitmaps import KEYS_PER_WORD
from lakecull.operators.frames import create_literal_df, union_all, sum_by
from lakecull.operators.frozen import Materialized, get_broadcast_threshold, freeze
from lakecull.operators.joins import mark_members, semi_join
from lakecull.operators.keys import KEY, freeze_keys
from lakecull.operators.lookup import lookup, needs_shuffle
from lakecull.plans.registry import DATA_TABLES, SCHEMAS
from lakecull.sources.files import check_no_path_overlap
from lakecull.sources.inventory import (
    infer_file_format,
    read_files,
    match_table_by_columns,
    discover_table_files,
)
from lakecull.workspace import scratch_scope

_COUNT_COLUMNS = ("rows_stored", "purged_rows", "number_rows", "personal_rows")
_FINDINGS_SCHEMA = {
    "file": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "unreadable": "bigint",
}
_DATA_TABLE_SCHEMAS = {name: SCHEMAS[name] for name in DATA_TABLES}
# In-memory size of one bitmap row: row header, word index and bits.
_BYTES_PER_WORD = 24


class ResidualDataReport(NamedTuple):
    """Counts per ``place`` and ``table_name``, and per ``file`` that has residual data or is ``unreadable``."""

    tables: DataFrame
    files: DataFrame


class _BitmapFilter(NamedTuple):
    """Hash-based prefilter: a ``value`` can only match if its hash ``slot`` is in ``taken``."""

    slot: Column
    taken: Materialized


class _SearchCriteria(NamedTuple):
    """Purged ids by table, the search terms, and a bitmap prefilter if the terms are too large to broadcast."""

    ids: Mapping[str, Materialized]
    texts: Materialized
    sieve: _BitmapFilter | None


def locate_purged_data(
    request: Request, locations: Mapping[str, str], destination: str
) -> ResidualDataReport:
    """Scan all tables in the named locations for data the request purges, and write the counts to a new folder.

    All files are scanned, including those in hidden folders and abandoned attempts. ``purged_rows`` counts rows whose
    id the purge deletes from the corresponding registry table, matched by name or, failing that, by columns.
    ``number_rows`` counts rows with a string, at any nesting depth, that equals a target's vendor number or contains
    it as a token. ``personal_rows`` counts rows with a string that equals a target's name or address line. The search
    terms themselves are not retained.

    A file is ``unreadable`` if Spark cannot read it, or if it belongs to a registry table and lacks that table's id
    column. A table with such a file is never reported as clean.
    """
    spark = request.spark
    check_no_path_overlap(
        spark, destination, [*locations.values(), *request.source.folders()]
    )
    listings = for_each(
        spark,
        locations,
        lambda location: discover_table_files(
            spark, locations[location], _DATA_TABLE_SCHEMAS
        ),
    )
    table_files = {
        (location, name): files
        for location, listing in listings.items()
        for name, files in listing.items()
    }
    with scratch_scope(spark):
        # Use a new Request so that its targets are also materialized inside the scratch folder.
        criteria = _build_search_criteria(
            Request(request.source, request.numbers, request.scope)
        )

        def scan_table(table: tuple[str, str]) -> DataFrame:
            counts = _count_readable_files(
                partial(_count_residual_rows, spark, criteria, table[1]),
                spark,
                table_files[table],
            )
            zero_row = create_literal_df(
                spark, [(None, 0, 0, 0, 0, 0)], _FINDINGS_SCHEMA
            )
            return (
                union_all([zero_row, *counts])
                .select(*map(F.lit, table), "*")
                .toDF("place", "table_name", *_FINDINGS_SCHEMA)
            )

        empty_df = create_literal_df(
            spark, [], {"place": "string", "table_name": "string", **_FINDINGS_SCHEMA}
        )
        findings = freeze(
            union_all([empty_df, *for_each(spark, table_files, scan_table).values()]),
            destination,
        ).rows
    issue_count_sql = " + ".join([*_COUNT_COLUMNS[1:], "unreadable"])
    totals = sum_by(["place", "table_name"], findings.drop("file")).withColumn(
        "is_clean", F.expr(f"{issue_count_sql} = 0")
    )
    return ResidualDataReport(
        totals.drop("unreadable"), findings.where(f"{issue_count_sql} > 0")
    )


def _build_search_criteria(request: Request) -> _SearchCriteria:
    spark = request.spark
    removed_keys = request.purge().removed_keys()
    materialize_ids = partial(
        for_each, spark, removed_keys, lambda table: freeze_keys(removed_keys[table])
    )
    ids, terms = run_concurrently(
        spark, materialize_ids, partial(_get_search_terms, request)
    )
    return _SearchCriteria(ids, terms, _build_bitmap_filter(terms))


def _get_search_terms(request: Request) -> Materialized:
    """Return each distinct ``value`` with its ``is_number`` and ``is_personal`` flags.

    The ``shortest`` metric is the minimum length of the vendor numbers that form a single token.
    """
    numbers = request.targets.rows.selectExpr(
        f"{VENDOR_NUMBER} AS value", "true AS number"
    ).where("value IS NOT NULL")
    personal_texts = (
        get_personal_texts(request)
        .selectExpr("detail AS value", "false AS number")
        .where("value <> ''")
    )
    flags = F.expr("any(number) AS is_number"), F.expr("any(NOT number) AS is_personal")
    is_token = F.col("is_number") & F.array_contains(tokens("value"), F.col("value"))
    terms = union_all([numbers, personal_texts]).groupBy("value").agg(*flags)
    return freeze(terms, shortest=F.min(F.when(is_token, F.length("value"))))


def _build_bitmap_filter(terms: Materialized) -> _BitmapFilter | None:
    """Build the largest broadcastable bitmap of term hashes. It reduces the shuffle without affecting the result."""
    num_slots = (
        get_broadcast_threshold(terms.rows.sparkSession)
        // _BYTES_PER_WORD
        * KEYS_PER_WORD
    )
    if terms.broadcastable or num_slots <= terms.count:
        return None
    slot = F.pmod(F.xxhash64("value"), F.lit(num_slots))
    occupied_slots = freeze_keys(terms.rows.select(slot))
    return (
        None
        if needs_shuffle(occupied_slots.rows, occupied_slots, KEY)
        else _BitmapFilter(slot, occupied_slots)
    )


def _count_readable_files(
    count_fn: Callable[[Sequence[str]], DataFrame],
    spark: SparkSession,
    files: Sequence[str],
) -> Iterator[DataFrame]:
    """Apply ``count_fn`` to all files in one batch. On failure, bisect the batch to isolate the unreadable files."""
    if not files:
        return
    try:
        yield freeze(count_fn(files)).rows
    except (PySparkException, Py4JJavaError, OSError):
        if len(files) == 1:
            yield create_literal_df(
                spark, [(files[0], 0, 0, 0, 0, 1)], _FINDINGS_SCHEMA
            )
        else:
            for half in (files[: len(files) // 2], files[len(files) // 2 :]):
                yield from _count_readable_files(count_fn, spark, half)


def _count_residual_rows(
    spark: SparkSession, sought: _SearchCriteria, name: str, files: Sequence[str]
) -> DataFrame:
    files_by_format = defaultdict(list)
    for file in files:
        files_by_format[infer_file_format(file)].append(file)
    counts = []
    for paths in files_by_format.values():
        df = read_files(spark, paths, header=True)
        table = (
            name
            if name in _DATA_TABLE_SCHEMAS
            else match_table_by_columns(df, _DATA_TABLE_SCHEMAS)
        )
        id_column = next(iter(_DATA_TABLE_SCHEMAS[table])) if table else None
        if has_id := id_column in map(str.lower, df.columns):
            row_id = as_column(id_column).try_cast("bigint")
        else:
            df = read_files(spark, paths, header=False)
            row_id = F.lit(None)
        file = F.col("_metadata.file_path").alias("file")
        if has_id and table in sought.ids:
            flagged_df = mark_members(
                df.select(file, row_id.alias("id")), "id", sought.ids[table], "purged"
            )
        else:
            flagged_df = df.select(file, F.lit(False).alias("purged"))
        row_counts = F.count("*").alias("rows_stored"), F.count_if("purged").alias(
            "purged_rows"
        )
        unreadable = F.lit(int(bool(table) and not has_id)).alias("unreadable")
        counts += flagged_df.groupBy("file").agg(
            *row_counts, unreadable
        ), _find_text_matches(_probes(df, file, sought), sought)
    return sum_by(["file"], *counts).select(*_FINDINGS_SCHEMA)


def _probes(df: DataFrame, file: Column, sought: _SearchCriteria) -> DataFrame:
    """Explode rows into one candidate ``value`` per ``whole`` string and per token long enough to match."""
    row_texts = df.select(
        file, _texts(F.struct(*map(as_column, df.columns)), df.schema).alias("texts")
    )
    row_texts = row_texts.withColumn("row", F.monotonically_increasing_id())
    texts = row_texts.select("file", "row", F.explode("texts").alias("text")).where(
        "text IS NOT NULL"
    )
    values = F.array("text")
    if min_length := sought.texts.measures["shortest"]:
        values = F.when(
            F.octet_length("text") > min_length,
            F.concat(values, tokens("text", min_length)),
        ).otherwise(values)
    candidates = texts.select(
        "file", "row", F.posexplode(values).alias("place", "value")
    )
    return candidates.selectExpr("file", "row", "value", "place = 0 AS whole")


def _find_text_matches(candidates: DataFrame, sought: _SearchCriteria) -> DataFrame:
    """Return the ``file`` of each row matching a search term, with 0/1 flags ``number_rows`` and ``personal_rows``."""
    if prefilter := sought.sieve:
        # Materialize so that hot key detection does not tokenize every string a second time.
        candidates = freeze(
            semi_join(
                candidates.withColumn("slot", prefilter.slot), "slot", prefilter.taken
            ).drop("slot")
        ).rows
    matches = lookup(candidates, sought.texts, "value").where(
        "is_number OR is_personal"
    )
    flags = F.expr("int(any(is_number)) AS number_rows"), F.expr(
        "int(any(is_personal AND whole)) AS personal_rows"
    )
    return matches.groupBy("file", "row").agg(*flags).drop("row")


def _texts(value: Column, data_type: DataType) -> Column:
    """Recursively collect all strings in a value of any type into an array, including nulls.

    Higher-order functions are slow in Spark, so arrays of plain strings skip ``transform``.
    """
    empty_array = F.array().cast("array<string>")
    match data_type:
        case StringType():
            return F.array(value)
        case ArrayType(elementType=StringType()):
            strings = value
        case StructType():
            strings = F.concat(
                empty_array,
                *(_texts(value[field.name], field.dataType) for field in data_type),
            )
        case ArrayType():
            strings = F.flatten(
                F.transform(value, lambda item: _texts(item, data_type.elementType))
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            strings = _texts(F.map_entries(value), ArrayType(entry_type))
        case _:
            return empty_array
    return F.coalesce(strings, empty_array)
