"""Tests for loading source tables and key files."""

import random

import pytest

from lakecull import SchemaError, UploadError, open_catalog, open_registry, open_tables
from lakecull.jobs.worklist import (
    KEY_FILE_SCHEMA,
    WORKLIST_SCHEMA,
    StoredWorklist,
    quarantine_malformed_records,
)
from lakecull.sources.key_files import load_key_csv, validate_uploads
from tests import brute_force
from tests.comparing import assert_same_rows, values
from tests.registries import EDGE_CASE_VENDOR_NUMBERS, make_upload_rows, write_key_file


def test_table_and_column_names_are_case_insensitive(spark, tmp_path):
    spark.range(3).toDF("ID").write.orc(str(tmp_path / "Users.ORC"))
    tables = open_tables(
        spark, str(tmp_path), {"users": {"id": "bigint"}}, file_format="orc"
    )
    assert values(tables["USERS"]) == [0, 1, 2]


def test_reads_tables_from_catalog(spark):
    spark.sql("CREATE DATABASE forum")
    spark.range(2).write.saveAsTable("forum.users")
    assert values(open_catalog(spark, "forum")["Users"]) == [0, 1]


def test_schema_error_reports_missing_table_missing_column_and_type_mismatch(
    spark, tmp_path
):
    spark.sql("SELECT '1' AS id").write.parquet(str(tmp_path / "owned_record"))
    tables = open_registry(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="table fileentity is missing"):
        tables["fileentity"]
    with pytest.raises(
        SchemaError,
        match="owned_record.id is string, not bigint; column owned_record.kind is missing",
    ):
        tables["owned_record"]
    with pytest.raises(SchemaError, match="does not exist"):
        open_registry(spark, str(tmp_path / "elsewhere"))


def test_payload_columns_are_required_only_with_all_columns(spark, tmp_path):
    spark.sql("SELECT 'name' AS kind, 1L AS id").write.parquet(
        str(tmp_path / "owned_record")
    )
    assert open_registry(spark, str(tmp_path))["owned_record"].count() == 1
    assert open_registry(spark, str(tmp_path)).id_column("owned_record") == "id"
    with pytest.raises(SchemaError, match="owned_record.detail is missing"):
        open_registry(spark, str(tmp_path), all_columns=True)["owned_record"]


def session_with_split_size(spark, size: str):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", size)
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_key_files_round_trip(spark, tmp_path, line_end):
    rng = random.Random(0)
    # Generate enough random values that several input splits start inside a quoted field.
    noise = [
        "".join(rng.choices('0a ,"\r\n\t\\#é😀', k=rng.randrange(40)))
        for _ in range(60_000)
    ]
    keys = ["007", "007", "null", *EDGE_CASE_VENDOR_NUMBERS, *noise]
    files = [
        write_key_file(tmp_path / name, None, *keys, None, line_end=line_end)
        for name in ("a.csv", "b.csv")
    ]
    loaded_df = load_key_csv(
        session_with_split_size(spark, "200k"), files, KEY_FILE_SCHEMA
    )
    assert_same_rows(loaded_df, [(key,) for key in keys] * 2)


def test_detects_crlf_and_supports_custom_csv_dialects(spark, tmp_path):
    crlf_file = write_key_file(tmp_path / "a.csv", "007", "x,y", line_end="\r\n")
    assert values(load_key_csv(spark, crlf_file, KEY_FILE_SCHEMA)) == ["007", "x,y"]
    (tmp_path / "b.csv").write_text('007;3\n"a;\nb";4')
    schema = {"number": "string", "tenant": "bigint"}
    assert_same_rows(
        load_key_csv(spark, str(tmp_path / "b.csv"), schema, ";", False),
        [("007", 3), ("a;\nb", 4)],
    )


def test_parses_partially_quoted_and_whitespace_only_values(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfVendor Number\r\n"2"x\r\n \r\n\r\n"a\r\nb"\r\nlast'
    )
    assert values(load_key_csv(spark, str(tmp_path), KEY_FILE_SCHEMA)) == [
        " ",
        "2x",
        "a\r\nb",
        "last",
    ]


# Deliberately corrupted uploads.
@pytest.mark.parametrize(
    ("content", "fault"),
    [
        ('Vendor Number\n1\n"junk\n2\na,b\n', "open_quote in record 2"),
        ('"Vendor Number\n1\n', "open_quote in record 0"),
        ("Vendor Number\n1\n2\r\n", "line_break in record 2"),
        ("Vendor Number\r\n1\n2\r\n", "line_break in record 1"),
        ("Vendor Number\r1\r2\r", "line_break in record 0"),
    ],
)
def test_malformed_file_raises_error_with_file_name(spark, tmp_path, content, fault):
    (tmp_path / "my keys.csv").write_bytes(content.encode())
    with pytest.raises(UploadError, match=f"my keys.csv is refused: {fault}"):
        load_key_csv(spark, str(tmp_path), KEY_FILE_SCHEMA)


def test_validates_uploads_per_file_regardless_of_split_boundaries(spark, tmp_path):
    rng, contents = random.Random(0), {}
    # Generate synthetic uploads, most of them corrupted.
    for i, line_end in enumerate(["\n", "\r\n"] * 8):
        records = rng.choices(
            ["7", "", 'é"a\n""\r\nb"', '"', "\n", "\r", ","],
            [9, 3, 9, 1, 0.4, 0.4, 0.4],
            k=14,
        )
        contents[f"{i}.csv"] = line_end.join(["Number", *records, ""])
        (tmp_path / f"{i}.csv").write_bytes(contents[f"{i}.csv"].encode())
    report_df, accepted_df = validate_uploads(
        session_with_split_size(spark, "32"), str(tmp_path), KEY_FILE_SCHEMA
    )
    expected = {
        name: brute_force.upload_report(content) for name, content in contents.items()
    }
    assert {
        row.file.rpartition("/")[2]: row[1:]
        for row in report_df.drop("reason").collect()
    } == expected
    accepted = [
        brute_force.read_upload(contents[name])
        for name, stats in expected.items()
        if not stats[1]
    ]
    assert 0 < len(accepted) < len(contents)
    assert_same_rows(
        accepted_df,
        [
            (value,)
            for records in accepted
            for status, value in records
            if status == "ok"
        ],
    )


def test_worklist_loads_append_and_malformed_load_stages_nothing(spark, tmp_path):
    worklist = StoredWorklist(spark, str(tmp_path / "worklist"))
    valid_file = write_key_file(tmp_path / "good.csv", "007")
    assert dict(worklist.create().dtypes) == WORKLIST_SCHEMA
    worklist.load(valid_file)
    (tmp_path / "bad.csv").write_text("Vendor Number\n008\n009,remove\n")
    with pytest.raises(
        UploadError, match="bad.csv is refused: extra_field in record 2"
    ):
        worklist.load([valid_file, str(tmp_path / "bad.csv")])
    reloaded_df = StoredWorklist(spark, str(tmp_path / "worklist")).load(valid_file)
    assert_same_rows(reloaded_df, [("007", *[None] * 7, False, None)] * 2)
    lenient = StoredWorklist(spark, str(tmp_path / "worklist"))
    assert values(
        lenient.load_accepted([valid_file, str(tmp_path / "bad.csv")]), "reason"
    ) == ["extra_field", None]
    assert values(lenient.rows) == ["007"] * 3


def test_quarantines_malformed_records_with_location_and_reason(request_over):
    tables = quarantine_malformed_records(
        request_over(key_list=make_upload_rows('"0""7"', "1,2", None)).numbers
    ).tables
    assert_same_rows(tables["accepted_keys"], [('0"7', "16.csv", 1)])
    assert_same_rows(
        tables["quarantine"],
        [("16.csv", 2, "1,2", "extra_field"), ("16.csv", 3, None, "blank")],
    )
