"""Tests for column expressions."""

import itertools
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from lakecull.functions import text, times
from lakecull.functions.columns import explode_distinct
from lakecull.operators.filters import filter_open_window
from tests import brute_force
from tests.comparing import assert_same_rows, values


def texts(spark, strings):
    return spark.createDataFrame([(value,) for value in strings], "text string")


def test_cast_key_accepts_only_ascii_integers_with_optional_sign_and_space_padding(
    spark,
):
    # Synthetic keys, including deliberately malformed ones.
    samples = ["12", " 12 ", "+007", "-0", "0" * 40 + "5", "", " ", "+", None]
    samples += [str(2**63 - 1), str(-(2**63)), str(2**63)]
    samples += ["1.0", "1e3", "12\n", "\t12", "1 2", "+-1", "１２", "12L", "blob:12"]
    actual_df = texts(spark, samples).select("text", text.cast_key("text"))
    assert_same_rows(
        actual_df,
        [(sample, brute_force.parse_stream_key(sample)) for sample in samples],
    )


def test_strict_cast_rejects_non_numeric_strings_but_allows_null(spark):
    assert values(
        texts(spark, ["7", None]).select(
            text.cast_key("text", strict=True).alias("key")
        )
    ) == [7, None]
    with pytest.raises(SparkRuntimeException, match="not a bigint key: abc"):
        texts(spark, ["abc"]).select(text.cast_key("text", strict=True)).collect()


def test_csv_parsing_matches_reference_parser_on_all_short_records(spark):
    records = [
        "".join(characters)
        for length in range(7)
        for characters in itertools.product('a",\n', repeat=length)
    ]
    parsed_df = texts(spark, records).select(
        "text", text.csv_record_status("text"), text.decode_csv_field("text")
    )
    actual = [
        (record, status, value if status == "ok" else None)
        for record, status, value in parsed_df.collect()
    ]
    assert_same_rows(
        actual, [(record, *brute_force.read_record(record)) for record in records]
    )


def test_normalize_key_only_normalizes_spreadsheet_formatting(spark):
    expected = {' "00a1"\r\n': "A1", "0 0\t7\N{NO-BREAK SPACE}0": "70"}
    expected |= {"é-ß": "é-ß", "000": "", "v01": "V01", None: None}
    assert_same_rows(
        texts(spark, expected).select("text", text.normalize_key("text")),
        expected.items(),
    )


def test_open_window_excludes_both_bounds_and_null(spark):
    timestamps = [
        "2023-08-14 00:00:00",
        "2023-08-14 00:00:00.000001",
        "2023-08-15 23:59:59",
        "2023-08-16 00:00:00",
        None,
    ]
    df = texts(spark, timestamps).selectExpr("text", "text::timestamp_ntz AS created")
    assert (
        values(filter_open_window(df, "created", date(2023, 8, 14), "2023-08-16"))
        == timestamps[1:3]
    )


def test_hour_and_month_ignore_session_time_zone(spark):
    dst_gap_df = texts(spark, ["2024-03-10 02:30:00", None]).selectExpr(
        "text::timestamp_ntz AS created"
    )
    actual_df = dst_gap_df.select(
        times.truncate_to_hour("created"), times.month_label("created")
    )
    assert_same_rows(
        actual_df, [(datetime(2024, 3, 10, 2), "2024-03"), (None, "unknown")]
    )


def test_parse_timestamp_rejects_time_zone_offset():
    with pytest.raises(ValueError, match="time zone"):
        times.parse_timestamp("2023-08-14T00:00+02:00")


def test_explode_distinct_deduplicates_values_within_each_row(spark):
    df = spark.createDataFrame(
        [(4, 4), (4, 5), (None, 6), (None, None)], "a bigint, b bigint"
    )
    assert values(df.select(explode_distinct("a", "b")).dropna()) == [4, 4, 5, 6]
