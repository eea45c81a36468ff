"""Tests for the command-line interface."""

import pytest

from lakecull import cli, open_registry
from lakecull.plans.registry import DATA_TABLES, VENDOR
from tests import brute_force
from tests.comparing import assert_same_rows, assert_same_tables


@pytest.fixture
def request_arguments(data_dirs, tangled_key_file):
    window_args = ["--after", "2023-08-14", "--before", "2023-08-16"]
    return [
        "--source",
        data_dirs["tangled"],
        "--keys",
        tangled_key_file,
        "--tenant",
        "1509",
        *window_args,
    ]


def test_purge_stopped_by_gate_can_be_resumed_and_swept(
    spark, request_arguments, tangled_rows, tmp_path, capsys
):
    purge_dir = str(tmp_path / "out")
    sweep_dir = str(tmp_path / "swept")
    purge_args = ["purge", *request_arguments, "--destination", purge_dir]
    assert cli.main(purge_args, spark) == cli.STOPPED_BY_GATE
    assert "mailingaddress_id" in capsys.readouterr().out
    assert cli.main(purge_args, spark) == cli.REFUSED
    assert "stopped run" in capsys.readouterr().err

    target_count = len(brute_force.targets(tangled_rows))
    resume_args = [
        *purge_args,
        "--resume",
        "--allow-new-orphans",
        "--expect",
        f"keys.target={target_count}",
    ]
    assert cli.main(resume_args, spark) == cli.DONE
    assert (
        cli.main(
            [
                "sweep",
                "--source",
                purge_dir,
                "--finished-run",
                purge_dir,
                "--destination",
                sweep_dir,
            ],
            spark,
        )
        == cli.DONE
    )
    assert_same_tables(
        open_registry(spark, sweep_dir), brute_force.survivors(tangled_rows)
    )


def test_missing_key_file_error_includes_file_name(
    spark, request_arguments, tmp_path, capsys
):
    assert (
        cli.main(
            ["dry-run", *request_arguments, "--keys", str(tmp_path / "lost.csv")], spark
        )
        == cli.REFUSED
    )
    assert "lost.csv" in capsys.readouterr().err


def test_dry_run_shows_all_rules(spark, request_arguments, capsys):
    assert cli.main(["dry-run", *request_arguments, "--roles"], spark) == cli.DONE
    stdout = capsys.readouterr().out
    assert "detach" in stdout and "secondary" in stdout


def test_report_writes_all_rows_to_output(
    spark, request_arguments, tangled_rows, tmp_path
):
    assert (
        cli.main(
            [
                "report",
                "typos",
                *request_arguments,
                "--output",
                str(tmp_path / "typos"),
            ],
            spark,
        )
        == cli.DONE
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "typos")),
        brute_force.typo_candidates(tangled_rows),
    )


def test_offboard_preserves_vendors_of_other_tenants(
    spark, data_dirs, tangled_rows, tmp_path
):
    args = [
        "offboard",
        "--source",
        data_dirs["tangled"],
        "--tenant",
        "1510",
        "--destination",
        str(tmp_path),
    ]
    assert cli.main(args, spark) == cli.DONE
    other_tenant_rows = [
        row for row in tangled_rows[VENDOR] if row["client_id"] != 1510
    ]
    assert_same_rows(open_registry(spark, str(tmp_path))[VENDOR], other_tenant_rows)


def test_versioned_store_commands_end_to_end(
    spark, request_arguments, tangled_rows, tmp_path, capsys
):
    store_dir = str(tmp_path / "store")
    export_dir = request_arguments[1]
    assert (
        cli.main(["adopt", "--source", export_dir, "--destination", store_dir], spark)
        == cli.DONE
    )
    purge_args = [
        "purge",
        *request_arguments,
        "--source",
        store_dir,
        "--destination",
        str(tmp_path / "run"),
        "--versioned",
    ]
    index_args = ["--index", str(tmp_path / "index")]
    assert (
        cli.main(["index", "--source", export_dir, *index_args], spark) == cli.REFUSED
    )
    assert cli.main(["index", "--source", store_dir, *index_args], spark) == cli.DONE
    assert f"{VENDOR}: 1 of 1 files read" in capsys.readouterr().out
    assert (
        cli.main([*purge_args, *index_args, "--allow-new-orphans"], spark) == cli.DONE
    )
    assert "rewritten" in capsys.readouterr().out
    assert cli.main(["compact", "--source", store_dir], spark) == cli.DONE
    assert f"{VENDOR}: 1 files, now 1" in capsys.readouterr().out
    assert_same_tables(
        open_registry(spark, store_dir).only(*DATA_TABLES),
        brute_force.survivors(tangled_rows),
    )
    assert (
        cli.main(
            ["changes", "--source", store_dir, "--feed", str(tmp_path / "feed")], spark
        )
        == cli.DONE
    )
    assert (
        f"|2|{VENDOR}|{len(brute_force.targets(tangled_rows))}|0|"
        in capsys.readouterr().out.replace(" ", "")
    )
    assert (
        cli.main(
            ["cluster", "--source", store_dir, "--destination", str(tmp_path / "z")],
            spark,
        )
        == cli.DONE
    )
    assert_same_tables(
        open_registry(spark, str(tmp_path / "z")), brute_force.survivors(tangled_rows)
    )
    locate_args = [
        "--places",
        f"{export_dir}/{VENDOR}.parquet",
        "--destination",
        str(tmp_path / "found"),
    ]
    assert (
        cli.main(["locate", *request_arguments, *locate_args], spark) == cli.NOT_CLEAN
    )
