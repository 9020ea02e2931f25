"""Operators that assign row numbers or break ties must be deterministic when their final stages are recomputed."""

import pytest

from tests.llm.corpus import sort_rows, generate_text, write_corpus
from tickloom.llm import queries


@pytest.mark.parametrize(
    "report",
    [
        queries.source_mixture,
        queries.simhash_groups,
        queries.substring_dedup,
        queries.embedding_groups,
    ],
)
def test_recomputation_after_shuffle_file_loss_is_deterministic(
    spark, tmp_path, report
):
    rows = [(i % 50, generate_text(i % 25, 60), "en", f"s{i % 2}") for i in range(60)]
    vectors = [(i, [1.0, i % 7, i / 100], 0) for i in range(60)]
    result = report(spark, write_corpus(tmp_path, rows, vectors=vectors))
    before = sort_rows(result.collect())
    # Simulate executor loss by unregistering the executor's map outputs, as Spark does.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sort_rows(result.collect()) == before and len(before) == 60
