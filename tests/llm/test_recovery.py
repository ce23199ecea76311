"""Test that results can be recomputed from the inputs and shared storage alone, since local files are lost with an executor."""

import pytest

from snapledger.llm import queries
from tests.llm.corpora import collect_by_id


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached data, as Spark does when an executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def test_executor_loss_reruns_completed_tasks(spark):
    task_runs = spark.sparkContext.accumulator(0)
    instrumented_df = spark.range(4, numPartitions=2).mapInArrow(
        lambda batches: task_runs.add(1) or batches, "id long"
    )
    shuffled_df = instrumented_df.repartition(2, "id")
    assert collect_by_id(shuffled_df) == collect_by_id(shuffled_df)
    assert task_runs.value == 2
    simulate_executor_loss(spark)
    assert len(collect_by_id(shuffled_df)) == 4
    assert task_runs.value == 4


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.source_mix,
        queries.near_copies,
        queries.repeated_passages,
        queries.repeated_bytes,
        queries.page_languages,
        queries.near_embeddings,
    ],
    ids=lambda query: query.__name__,
)
def test_query_with_shuffle_returns_same_rows_after_executor_loss(
    spark, small_dir, query
):
    result = query(spark, small_dir)
    rows_before_loss = collect_by_id(result)
    simulate_executor_loss(spark)
    assert collect_by_id(result) == rows_before_loss != {}
