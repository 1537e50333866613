"""Compare each query with its reference SQL on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapseguard.catalog import discover_queries
from lapseguard.statements import sql_statements
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
STATEMENTS = sql_statements()
DATASETS = ("office_data", "awkward_data", "empty_data")
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def compare(name, data_dir):
        result = QUERIES[name](spark, data_dir)
        assert_matches_sql(result, data_dir, STATEMENTS[name])
        return get_physical_plan(result)

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["dataset"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & STATEMENTS.keys()))
@pytest.mark.parametrize("dataset", DATASETS)
def test_query_matches_reference_sql(comparisons, name, dataset):
    plan = comparisons[name, dataset].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
