"""Tests that joins and purges return the correct rows without shuffling the bucketed table."""

from collections.abc import Iterator

import pytest

from lakecull import Plan, PlanError, Rule, SchemaError, cascade_purge, open_tables
from lakecull.operators.bucket_purge import purge_buckets, purge_bucketed_table
from lakecull.sources.buckets import read_bucketed, write_bucketed
from tests.comparing import assert_same_rows, values

NUM_ROWS = 30_000


def parent_key_for(row_id: int) -> int | None:
    return (None, 7, row_id // 3 % 5000)[row_id % 3]


@pytest.fixture(scope="module")
def folder(shuffling_spark, tmp_path_factory):
    """Write the same child rows bucketed by parent (one third null, one third a single hot key) and by ID."""
    parent_expr = (
        "CASE id % 3 WHEN 1 THEN 7 WHEN 2 THEN int(id div 3 % 5000) END AS parent"
    )
    df = shuffling_spark.range(NUM_ROWS).selectExpr(
        "id", parent_expr, "id % 10 AS owner", "map('n', id) AS payload"
    )
    destination = str(tmp_path_factory.mktemp("in buckets"))
    write_bucketed(
        {"by_parent": df, "by_id": df}, destination, {"by_parent": "parent"}, buckets=4
    )
    return destination


def shuffled_scans(df) -> Iterator[str]:
    """Yield the file scans below any Exchange node in the physical plan."""
    exchange_depths = []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        exchange_depths = [d for d in exchange_depths if d < depth] + [depth] * (
            "Exchange" in line
        )
        if "FileScan" in line and exchange_depths:
            yield line


def assert_only_keys_shuffled(table) -> None:
    scans = list(shuffled_scans(table.rows))
    assert scans and all("[key#" in scan for scan in scans)


def test_null_and_hot_keys_go_to_overflow_to_avoid_bucket_skew(shuffling_spark, folder):
    table = read_bucketed(shuffling_spark.newSession(), folder)["by_parent"]
    assert table.hot == [7] and table.overflow.count() == sum(
        parent_key_for(n) in (None, 7) for n in range(NUM_ROWS)
    )
    bucket_sizes = values(table.dealt.groupBy("_metadata.file_name").count(), "count")
    assert len(bucket_sizes) == 4 and bucket_sizes[-1] < 1.2 * bucket_sizes[0]
    assert open_tables(shuffling_spark, folder)["by_parent"].count() == NUM_ROWS
    assert not [
        entry
        for entry in shuffling_spark.catalog.listTables()
        if "buckets" in entry.name
    ]


def test_semi_and_chained_anti_joins_do_not_shuffle_bucketed_table(
    shuffling_spark, folder
):
    table = read_bucketed(shuffling_spark, folder)["by_parent"]
    keys = shuffling_spark.range(1, 4000, 2).union(
        shuffling_spark.sql("VALUES (NULL), (7), (4294967298)")
    )
    matched = table.semi_join(keys)
    unmatched = table.anti_join(keys).anti_join(shuffling_spark.range(1))
    matching_keys = range(1, 4000, 2)
    assert values(matched.rows) == [
        n for n in range(NUM_ROWS) if parent_key_for(n) in matching_keys
    ]
    assert values(unmatched.rows) == [
        n
        for n in range(NUM_ROWS)
        if parent_key_for(n) not in matching_keys and parent_key_for(n) != 0
    ]
    assert_only_keys_shuffled(matched)
    assert_only_keys_shuffled(unmatched)


def test_bucketed_purge_matches_unbucketed_purge_and_preserves_bucketing(
    shuffling_spark, folder, tmp_path
):
    bucketed = read_bucketed(shuffling_spark, folder)
    keys = {"few": shuffling_spark.range(2, 8)}
    rules = *(Rule(name, "parent", "few") for name in bucketed), Rule(
        "by_id", "owner", "few", clears="owner"
    )
    purge = cascade_purge(
        open_tables(shuffling_spark, folder),
        Plan({}, rules, {"by_id": "id"}),
        keys=keys,
    )
    published = purge_buckets(bucketed, purge, str(tmp_path))
    for name in bucketed:
        assert_only_keys_shuffled(purge_bucketed_table(bucketed[name], purge, name))
        assert_same_rows(published[name].rows, purge.survivors(name))
    joined = published["by_id"].semi_join(shuffling_spark.range(6))
    assert (
        values(joined.rows) == [0, 2, 3, 5]
        and len(published["by_id"].dealt.inputFiles()) == 4
    )
    assert_only_keys_shuffled(joined)


@pytest.mark.parametrize(("tested", "cleared"), [("owner", None), ("parent", "parent")])
def test_rejects_rules_incompatible_with_bucket_key(spark, folder, tested, cleared):
    rule = Rule("by_parent", tested, "few", clears=cleared)
    purge = cascade_purge(
        open_tables(spark, folder), Plan({}, (rule,)), keys={"few": spark.range(1)}
    )
    with pytest.raises(PlanError, match="bucketed by parent"):
        purge_bucketed_table(
            read_bucketed(spark, folder)["by_parent"], purge, "by_parent"
        )


def test_supports_string_keys_and_empty_tables_but_rejects_double_keys(spark, tmp_path):
    names = spark.sql("VALUES ('a'), ('A'), (''), (NULL), ('a') AS t(name)")
    bucketed = write_bucketed(
        {"names": names, "nothing": names.limit(0)}, str(tmp_path / "text")
    )
    keys = spark.sql("VALUES ('a'), (NULL)")
    assert values(bucketed["names"].anti_join(keys).rows) == ["", "A", None]
    assert bucketed["nothing"].anti_join(keys).rows.isEmpty()
    with pytest.raises(SchemaError):
        write_bucketed({"numbers": spark.sql("SELECT 1.5D")}, str(tmp_path / "double"))
