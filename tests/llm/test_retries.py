"""Tests that results are unchanged when tasks finish their work, including file writes, then fail and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData

from lakecull import build_session
from lakecull.llm import queries

QUERIES = (
    queries.jaccard_components,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.stored_token_ids,
    queries.deduplicated_passages,
)


def collect_query_results(spark, data_dir):
    return [sorted(map(tuple, query(spark, data_dir).collect())) for query in QUERIES]


def results_with_losses(data_dir):
    """Return the query results and retry count when every Arrow task fails on its first attempt.

    Must run in a separate process because the shared test session allows only one attempt per task.
    """
    spark = build_session(
        "local[2,2]", {"spark.sql.shuffle.partitions": "2", "spark.log.level": "OFF"}
    )
    dataframe_cls = type(spark.range(0))
    retry_count = spark.sparkContext.accumulator(0)
    map_in_arrow = dataframe_cls.mapInArrow
    apply_in_arrow = GroupedData.applyInArrow

    def fail_first_attempt(result):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a loss that is made up for the test")
        retry_count.add(1)
        return result

    def map_with_failure(df, func, schema):
        return map_in_arrow(
            df, lambda batches: iter(fail_first_attempt(list(func(batches)))), schema
        )

    def apply_with_failure(grouped_data, func, schema):
        return apply_in_arrow(
            grouped_data, lambda table: fail_first_attempt(func(table)), schema
        )

    dataframe_cls.mapInArrow, GroupedData.applyInArrow = (
        map_with_failure,
        apply_with_failure,
    )
    with spark:
        return collect_query_results(spark, data_dir), retry_count.value


@pytest.mark.slow
def test_task_retries_do_not_change_results(spark, data_dirs):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(results_with_losses, data_dirs["small"])
        expected = collect_query_results(spark, data_dirs["small"])
        actual, retry_count = future.result()
    assert retry_count > len(QUERIES) and all(expected)
    assert actual == expected
