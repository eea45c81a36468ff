"""Shared Spark session and test data directory fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from lakecull import Request, build_session
from lakecull.queries.defaults import default_request
from tests.registries import (
    RowsByTable,
    make_chained_registry,
    read_registry,
    make_random_registry,
    write_key_file,
    write_registry,
)

MAX_CONCURRENT_CASES = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled, so small tables exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the supplied datasets and the generated edge-case registries."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    registries = {
        "tangled": make_random_registry(seed=1),
        "chained": make_chained_registry(length=70),
        "empty": {},
    }
    return {
        "small": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        "supplied": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "large": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
        **{
            name: write_registry(tmp_path_factory.mktemp(name), rows)
            for name, rows in registries.items()
        },
    }


@pytest.fixture(scope="session")
def settings(spark, shuffling_spark, data_dirs) -> dict[str, tuple[SparkSession, str]]:
    """Map each end-to-end query test setting to its session and data directory."""
    low_threshold_spark = spark.newSession()
    low_threshold_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    return {
        **{name: (spark, data_dir) for name, data_dir in data_dirs.items()},
        "packed": (low_threshold_spark, data_dirs["tangled"]),
        "shuffled": (shuffling_spark, data_dirs["tangled"]),
    }


@pytest.fixture(scope="module")
def run_ahead(
    request: pytest.FixtureRequest, settings: Mapping
) -> Iterator[Callable[[Callable, str], DataFrame]]:
    """Submit the module's selected (query, setting) cases to a thread pool, as small queries leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and _is_run_ahead_case(item)
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        futures = {
            (case["query"], case["setting"]): pool.submit(
                case["query"], *settings[case["setting"]]
            )
            for case in cases
        }
        yield lambda query, setting: futures[query, setting].result()
        pool.shutdown(cancel_futures=True)


def _is_run_ahead_case(item: pytest.Item) -> bool:
    return "run_ahead" in item.fixturenames


@pytest.fixture(scope="session")
def tangled(spark: SparkSession, data_dirs: Mapping[str, str]) -> Request:
    """Return the default request for the randomly generated ("tangled") registry."""
    return default_request(spark, data_dirs["tangled"])


@pytest.fixture(scope="session")
def tangled_rows(data_dirs: Mapping[str, str]) -> RowsByTable:
    """Return the random registry's rows as plain Python objects."""
    return read_registry(data_dirs["tangled"])


@pytest.fixture(scope="session")
def tangled_key_file(
    tangled_rows: RowsByTable, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the random registry's key list in the CSV upload format and return its path."""
    vendor_numbers = (row["vendornumber"] for row in tangled_rows["key_list"])
    return write_key_file(
        tmp_path_factory.mktemp("upload") / "keys.csv", *vendor_numbers
    )


@pytest.fixture
def request_over(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Request]:
    """Return a factory that writes a registry from rows keyed by table name and builds its default request."""
    return lambda **tables: default_request(
        spark, write_registry(tmp_path_factory.mktemp("registry"), tables)
    )
