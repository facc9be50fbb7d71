"""Check each query against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from pricetrail import definitions
from pricetrail.registry import QUERIES
from tests.support.results import ReferenceResults, assert_same_rows, running

QUERIES_WITH_REFERENCE = [name for name in QUERIES if definitions.is_defined(name)]

# Results must not depend on the session time zone, so read the edge-case tables in a zone with DST.
OPTIONS = {"odd_tables": {"spark.sql.session.timeZone": "America/Los_Angeles"}}


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def results(request, spark):
    """Run the selected queries concurrently; yield their futures and the reference results."""
    folder = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if "results" in item.fixturenames]
    test_params = [test.callspec.params for test in tests]
    names = [
        params["name"] for params in test_params if params["results"] == request.param
    ]
    with running(spark, folder, names, OPTIONS.get(request.param)) as futures:
        yield futures, ReferenceResults(folder)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_query_matches_reference_sql(results, name):
    futures, reference = results
    assert_same_rows(futures[name].result(), reference[name])


def test_standalone_sql_matches_reference(tidy_tables):
    actual = ReferenceResults(tidy_tables).database.sql(
        definitions.build_standalone_sql("food_verdicts")
    )
    assert_same_rows(
        actual.to_arrow_table(), ReferenceResults(tidy_tables)["food_verdicts"]
    )
