"""Test every built-in query on sample, edge-case and empty tables, against its reference SQL where available."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_table_file
from tests.comparison import assert_same_rows, run_sql
from tests.odd_market import SPECS, EdgeCaseMarket
from timegrid.plans.index import QUERY_MODULES, all_queries

QUERIES = all_queries()
STATEMENTS = {
    name.lower(): statement
    for module in QUERY_MODULES
    for name, statement in vars(
        importlib.import_module(f"{module.__name__}_sql")
    ).items()
    if name.lower() in QUERIES
}
DATA_SETS = ("sample", "odd", "empty")


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for spec in SPECS:
        write_table_file(empty_dir, spec, [])
    return {
        "sample": sample_dir,
        "odd": EdgeCaseMarket(seed=1).write(tmp_path_factory.mktemp("odd")),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""

    def run_query(name, data_set):
        return QUERIES[name](spark, folders[data_set]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data_set"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, folders, name, data_set):
    expected = run_sql(folders[data_set], STATEMENTS[name])
    assert (
        expected.num_rows > 0 or data_set == "empty"
    ), "the tables give this query nothing to do"
    assert_same_rows(results[name, data_set].result(), expected)


@pytest.mark.parametrize("data_set", ["odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_is_empty_only_for_empty_input(
    results, name, data_set
):
    assert (results[name, data_set].result().num_rows == 0) == (data_set == "empty")
