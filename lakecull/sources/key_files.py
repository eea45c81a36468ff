"""Read and validate uploaded CSV files of business keys, accepting or rejecting each file as a whole.

Spark's CSV reader parses everything after an unmatched quote as one value, which would silently truncate a purge,
and it cannot split a file with multiline values. Files are therefore read line by line as splittable text. The
number of quotes before a line determines whether it starts a record or continues one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.errors import UploadError
from lakecull.functions.columns import as_names
from lakecull.functions.text import decode_csv_field, strip_quoted_segments
from lakecull.operators.frozen import Materialized, freeze, get_conf_bytes
from lakecull.operators.joins import anti_join
from lakecull.sources.tables import Schema

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ENDS_RECORD = "NOT open_after AND (has_cr OR NOT crlf)"


class UploadValidationResult(NamedTuple):
    """A validation report with one row per file, and the records from the accepted files.

    The report has the ``file``, its ``record_count`` and ``bad_records``, the 1-based ``first_bad_record`` with
    the ``reason``, whether it ends in an ``open_quote``, and the ``records_accepted`` with their ``bytes_accepted``.
    """

    report: DataFrame
    rows: DataFrame


def validate_uploads(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Schema,
    sep: str = ",",
    header: bool = True,
) -> UploadValidationResult:
    """Validate every file in full, and parse those with no malformed records as ``load_key_csv`` does."""
    lines = _read_lines(spark, paths, len(schema), sep, header).rows
    report = freeze(_build_validation_report(lines, len(schema))).rows
    accepted_lines = anti_join(
        lines, "file", report.where("bad_records > 0").select("file")
    )
    return UploadValidationResult(report, _parse_records(accepted_lines, schema, sep))


def load_key_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Schema,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read CSV columns by position, preserving duplicates, padding, leading zeros, quoted newlines and empty strings.

    Outside quotes, the line ending of a file's first line terminates a record. Blank records are skipped. An unclosed
    quote, any other line break outside quotes, or an incorrect field count raises ``UploadError``.
    """
    lines = _read_lines(spark, paths, len(schema), sep, header)
    if lines.measures["doubtful"]:
        if (
            invalid_file := _build_validation_report(lines.rows, len(schema))
            .where("bad_records > 0")
            .orderBy("file")
            .first()
        ):
            raise UploadError(
                f"{unquote(invalid_file.file)} is refused: {invalid_file.reason} in record {invalid_file.first_bad_record}"
            )
    return _parse_records(lines.rows, schema, sep)


def _read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    field_count: int,
    sep: str,
    header: bool,
) -> Materialized:
    """Read each line with its ``record`` number (0 for a header) and validation metadata on its unquoted content."""
    lines = _assign_record_numbers(spark.read.text(list(as_names(paths)), lineSep="\n"))
    # Add a quote where a line starts or ends inside a quoted value, so it can be validated and decoded independently.
    balanced_text = F.expr(
        """if(open_before, '"', '') || text || if(open_after, '"', '')"""
    )
    annotated_lines = lines.withColumn(
        "bare", strip_quoted_segments(balanced_text)
    ).select(
        "file",
        (F.col("records_before") + int(not header)).alias("record"),
        F.struct("split", "line").alias("place"),
        "text",
        F.expr("open_before OR open_after AS spans_lines"),
        F.expr("open_after AND ends_file AS open_quote"),
        (
            F.col("bare").contains("\r")
            | F.expr("NOT (closes OR open_after OR ends_file)")
        ).alias("line_break"),
        F.regexp_count("bare", F.lit(re.escape(sep))).alias("separators"),
        (
            F.octet_length(decode_csv_field(balanced_text))
            + F.col("open_after").cast("int")
        ).alias("size"),
    )
    # Most files can skip record-level validation: separators only need summing for multiline, multi-field records.
    needs_validation = f"open_quote OR line_break OR separators <> {field_count - 1} OR spans_lines AND {field_count > 1}"
    return freeze(annotated_lines, doubtful=F.bool_or(F.expr(needs_validation)))


def _assign_record_numbers(text_df: DataFrame) -> DataFrame:
    """Add each line's start and end quote state and its count of preceding records. Small files need one shuffle."""
    lines = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
        r"endswith(value, '\r') AS has_cr",
        """octet_length(value) - octet_length(replace(value, '"')) AS quotes""",
    )
    max_partition_bytes = get_conf_bytes(
        lines.sparkSession, "spark.sql.files.maxPartitionBytes"
    )
    all_files_small = text_df.where(
        f"_metadata.file_size > {max_partition_bytes}"
    ).isEmpty()
    return (_number_records_by_file if all_files_small else _number_records_by_split)(
        lines
    ).selectExpr(
        "*",
        "open_after <> (quotes % 2 = 1) AS open_before",
        "if(closes AND crlf, left(value, length(value) - 1), value) AS text",
    )


def _number_records_by_file(lines: DataFrame) -> DataFrame:
    file_window = "PARTITION BY file ORDER BY split, line"
    quote_state_df = lines.selectExpr(
        "*",
        f"sum(quotes) OVER ({file_window} ROWS UNBOUNDED PRECEDING) % 2 = 1 AS open_after",
        f"first(has_cr) OVER ({file_window} ROWS UNBOUNDED PRECEDING) AS crlf",
        f"lead(line) OVER ({file_window}) IS NULL AS ends_file",
    )
    records_before_sql = f"count_if({_ENDS_RECORD}) OVER ({file_window} {_PRECEDING_ROWS_FRAME}) AS records_before"
    return quote_state_df.selectExpr(
        "*", f"{_ENDS_RECORD} AS closes", records_before_sql
    )


def _number_records_by_split(lines: DataFrame) -> DataFrame:
    """Number the records of each file without shuffling the whole file into one partition.

    A split's initial quote state and its file's line ending are not known locally, so record terminators are counted
    for all four combinations. Running sums over the splits then select the correct count.
    """
    split_window = "PARTITION BY file, split ORDER BY line"
    file_window = "PARTITION BY file ORDER BY split"
    lines = lines.withColumn(
        "odd",
        F.expr(f"sum(quotes) OVER ({split_window} ROWS UNBOUNDED PRECEDING) % 2 = 1"),
    )

    candidate_counts = [
        f"count_if(odd = {quote_parity} AND {eol_condition})"
        for quote_parity in ("false", "true")
        for eol_condition in ("true", "has_cr")
    ]
    split_aggs = (
        "sum(quotes) AS quotes",
        "min_by(has_cr, line) AS has_cr",
        "max(line) AS last",
    )
    splits = (
        lines.groupBy("file", "split")
        .agg(
            *map(F.expr, split_aggs),
            F.array(*map(F.expr, candidate_counts)).alias("cases"),
        )
        .selectExpr(
            "*",
            f"sum(quotes) OVER ({file_window} {_PRECEDING_ROWS_FRAME}) % 2 <=> 1 AS inside",
            f"first(has_cr) OVER ({file_window}) AS crlf",
        )
        .selectExpr(
            "file",
            "split",
            "inside",
            "crlf",
            f"coalesce(sum(cases[2 * int(inside) + int(crlf)]) OVER ({file_window} {_PRECEDING_ROWS_FRAME}), 0) AS closed",
            f"if(lead(split) OVER ({file_window}) IS NULL, last, NULL) AS last",
        )
    )
    return (
        lines.join(splits.hint("shuffle_hash"), ["file", "split"])
        .selectExpr("*", "inside <> odd AS open_after", "line <=> last AS ends_file")
        .selectExpr("*", f"{_ENDS_RECORD} AS closes")
        .selectExpr(
            "*",
            f"closed + count_if(closes) OVER ({split_window} {_PRECEDING_ROWS_FRAME}) AS records_before",
        )
    )


def _build_validation_report(lines: DataFrame, field_count: int) -> DataFrame:
    error_reason_sql = f"""CASE WHEN any(open_quote) THEN 'open_quote' WHEN any(line_break) THEN 'line_break'
        WHEN record = 0 OR every(text = '') THEN NULL
        WHEN sum(separators) > {field_count - 1} THEN 'extra_field'
        WHEN sum(separators) < {field_count - 1} THEN 'missing_field' END"""
    records = lines.groupBy("file", "record").agg(
        F.expr(error_reason_sql).alias("reason"),
        F.expr("any(record > 0 AND text <> '') AS filled"),
        F.sum("size").alias("size"),
    )
    return records.groupBy("file").agg(
        F.expr("max(record) AS record_count"),
        F.expr("count(reason) AS bad_records"),
        F.expr("min(record) FILTER (WHERE reason IS NOT NULL) AS first_bad_record"),
        F.expr("min_by(reason, record) FILTER (WHERE reason IS NOT NULL) AS reason"),
        F.expr("any(reason <=> 'open_quote') AS open_quote"),
        F.expr("if(count(reason) = 0, count_if(filled), 0) AS records_accepted"),
        F.expr("if(count(reason) = 0, sum(if(filled, size, 0)), 0) AS bytes_accepted"),
    )


def _parse_records(lines: DataFrame, schema: Schema, sep: str) -> DataFrame:
    lines = lines.where("record > 0")
    concat_lines_sql = (
        r"array_join(sort_array(collect_list(struct(place, text))).text, '\n') AS text"
    )
    multiline_records = (
        lines.where("spans_lines")
        .groupBy("file", "record")
        .agg(F.expr(concat_lines_sql))
    )
    records = (
        lines.where("NOT spans_lines AND text <> ''")
        .select("text")
        .union(multiline_records.select("text"))
    )
    field_pattern = f'((?:"[^"]*+"|[^"{re.escape(sep)}]++)*+){re.escape(sep)}'
    fields_df = records.select(
        F.regexp_extract_all(F.concat("text", F.lit(sep)), F.lit(field_pattern)).alias(
            "fields"
        )
    )
    values = (decode_csv_field(F.get("fields", index)) for index in range(len(schema)))
    return fields_df.select(
        *(
            value.cast(sql_type).alias(name)
            for value, (name, sql_type) in zip(values, schema.items())
        )
    )
