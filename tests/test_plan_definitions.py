"""Tests that each plan matches its reference SQL on real, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_reference_sql
from txnlake.plans.catalog import all_plans
from txnlake.plans.definitions import list_definition_files

PLANS_WITH_SQL = [name for name in all_plans() if name in list_definition_files()]

# These can't be expressed in SQL; test_estimates, test_models and test_analytics cover them.
PLANS_WITHOUT_SQL = [
    "approx_active_customers",
    "approx_amount_quantiles",
    "approx_hot_keys",
    "customer_segments",
    "dispute_scores",
    "hourly_volume_forecast",
    "merchant_recommendations",
    "merchant_spellings",
    "payment_anomaly_scores",
    "stream_approx_customers",
]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one small plan leaves most cores idle."""

    def check_plan(name: str, data_dir: str) -> None:
        assert_matches_reference_sql(all_plans()[name](spark, data_dir), name, data_dir)

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, data_fixture): pool.submit(
            check_plan, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plans_without_sql_return_no_rows_for_empty_tables(spark, empty_data, name):
    assert all_plans()[name](spark, empty_data).collect() == []
