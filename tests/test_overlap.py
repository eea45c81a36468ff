"""Test request overlap estimates from stored sketches against exact counts."""

import shutil

import pytest

from lakecull import (
    DestinationError,
    Plan,
    PurgeError,
    Rule,
    cascade_purge,
    open_tables,
)
from lakecull.audit.overlap import RequestSketches
from lakecull.queries import purges
from tests.comparing import assert_matches_sql, mark_slow, values


@pytest.mark.parametrize("query", [purges.estimate_request_overlap])
@pytest.mark.parametrize(
    "setting", ["supplied", "tangled", *mark_slow("shuffled", "empty")]
)
def test_small_requests_are_counted_exactly(query, setting, settings, run_ahead):
    assert_matches_sql(
        run_ahead(query, setting), purges.EXACT_OVERLAP_SQL, settings[setting][1]
    )


def test_large_requests_are_sketched_incrementally_and_compared_without_source_tables(
    spark, tmp_path
):
    spark.range(2_000_000).selectExpr("id div 2 AS id").write.parquet(
        str(tmp_path / "tables" / "t")
    )
    spark.range(5).write.parquet(str(tmp_path / "tables" / "u"))
    deleted_ids = {
        "a": range(600_000),
        "b": range(400_000, 1_000_000),
        "c": range(0, 1_000_000, 40),
    }
    sketch_dir, mtimes = tmp_path / "sketches", {}
    for name, ids in deleted_ids.items():
        plan = Plan(
            {},
            tuple(Rule(table, "id", "ids") for table in ("tu" if name == "a" else "t")),
        )
        keys = {"ids": spark.range(ids.start, ids.stop, ids.step)}
        purge = cascade_purge(
            open_tables(spark, str(tmp_path / "tables")), plan, keys=keys
        )
        RequestSketches(spark, str(sketch_dir)).add_purge(name, purge)
        previous_mtimes = mtimes
        mtimes = {
            path: path.stat().st_mtime_ns for path in sketch_dir.rglob("*.parquet")
        }
        assert previous_mtimes.items() < mtimes.items()
    sketches = RequestSketches(spark, str(sketch_dir))
    with pytest.raises(DestinationError, match="already"):
        sketches.add_purge("c", purge)
    shutil.rmtree(tmp_path / "tables")

    assert max(map(len, values(sketches.rows, "sketch"))) <= 256 * 1024
    estimates = {
        row[:2]: row[2:] for row in sketches.overlap(["a", "ab", "bc", "abc"]).collect()
    }
    for names in ("a", "ab", "bc", "abc"):
        id_sets = [set(deleted_ids[name]) for name in names]
        union_size = len(set.union(*id_sets))
        intersection_size = len(set.intersection(*id_sets))
        assert estimates["t", "+".join(names)] == pytest.approx(
            (union_size, intersection_size), abs=0.03 * union_size
        )
    assert estimates["t", "a"][0] == estimates["t", "a"][1] and estimates[
        "u", "a+b"
    ] == (5, 0)
    with pytest.raises(PurgeError, match="no sketch"):
        sketches.overlap(["ad"])
