"""Check that every query with a SQL equivalent returns the same columns and rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lanewise.queries.catalog import all_queries, equivalent_sql
from tests.compare import assert_matches_sql

WITH_SQL = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}
QUERIES_REQUIRING_TRAINING_DATA = [
    "impute_training_means",
    "feature_vectors_drop_last",
    "feature_vectors_drop_first",
    "stream_feature_vectors",
]
CASES = [
    (name, dataset)
    for dataset in ("sample", "awkward", "empty")
    for name in WITH_SQL
    if dataset != "empty" or name not in QUERIES_REQUIRING_TRAINING_DATA
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_data, awkward_data, empty_data):
    """Yield a future per selected case. Running them concurrently also checks that queries can share a session."""
    data_dirs = {"sample": sample_data, "awkward": awkward_data, "empty": empty_data}

    def compare_with_sql(name, dataset):
        query = WITH_SQL[name]
        assert_matches_sql(
            query(spark, data_dirs[dataset]), equivalent_sql(query), data_dirs[dataset]
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_equivalent_sql(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize("name", QUERIES_REQUIRING_TRAINING_DATA)
def test_empty_training_data_raises(spark, empty_data, name):
    with pytest.raises(ValueError, match="no value of vehicle_count"):
        WITH_SQL[name](spark, empty_data)
