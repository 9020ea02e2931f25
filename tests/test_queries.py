"""Compare every SQL-expressible query with its reference SQL on the sample and deliberately messy datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql
from tickloom.plans.catalog import all_queries

QUERIES = all_queries()
# These are checked against brute force, error bounds or held-out accuracy in the tests of their own modules.
QUERIES_WITHOUT_SQL = {
    "approx_pattern_matches",
    "distinct_tick_estimate",
    "live_trading_loop",
    "outcome_regression",
    "pattern_clusters",
    "pattern_families",
    "profitable_pattern_classifier",
    "sentiment_classifier",
    "spread_quantiles",
}


def compare(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    expected = run_sql(
        data_dir,
        getattr(importlib.import_module(f"{query.__module__}_sql"), name.upper()),
    )
    assert expected.num_rows > 0
    assert_same_table(query(spark, data_dir), expected)


@pytest.fixture(scope="module")
def comparisons(spark, request, sample_dir, messy_dir):
    """Run the selected comparisons concurrently, since a single query on such small tables leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "messy": messy_dir}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, spark, case["name"], data_dirs[case["tables"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
