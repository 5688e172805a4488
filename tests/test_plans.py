"""Tests comparing each deterministic plan with its reference SQL query."""

import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from tests.rows import values
from tidemart.operators.hot_keys import HOT_KEY_ROWS_SETTING
from tidemart.operators.joins import BROADCAST_LIMIT_SETTING
from tidemart.plans import (
    analytics,
    estimates,
    lake,
    marts,
    predictions,
)
from tidemart.session import using_settings

# Expected column types for plans whose values cannot be checked against a reference query.
EXPECTED_COLUMN_TYPES = {
    analytics.markov_attribution: "string bigint double double",
    estimates.approx_daily_users: "string date string bigint bigint",
    estimates.approx_users_rollup: "string string date bigint bigint",
    estimates.approx_amount_quantiles: "date string int bigint decimal(18,2)",
    estimates.approx_heavy_users: "bigint bigint bigint",
    estimates.approx_audience_overlap: "string string bigint bigint",
    predictions.cart_propensity_model: "bigint string boolean double",
    predictions.quote_amount_model: "bigint string string decimal(18,2) double",
    predictions.return_propensity_model: "bigint bigint boolean double",
    predictions.next_product_model: "bigint int string double",
    predictions.user_segments: "bigint bigint double double decimal(28,2) int",
    predictions.traffic_forecast: "string string date bigint double",
}

# Force the edge-case dataset through the large-input code paths: a low threshold makes small
# keys count as hot, and neither side of a join is small enough to broadcast.
CONF_BY_DATASET = {
    "tiny_data": {},
    "awkward_data": {HOT_KEY_ROWS_SETTING: "8", BROADCAST_LIMIT_SETTING: "0"},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Return a future per selected case. Plans mostly wait on small data, so run them concurrently."""

    def run_plan(plan, data_dir: str, conf: dict):
        session = spark.newSession()
        with using_settings(session, conf):
            return plan(session, data_dir).toArrow()

    module_items = [item for item in request.session.items if item.path == request.path]
    selected_items = [item for item in module_items if "results" in item.fixturenames]
    cases = [
        (item.callspec.params["plan"], item.callspec.params["data"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (plan, dataset): pool.submit(
                run_plan,
                plan,
                request.getfixturevalue(dataset),
                CONF_BY_DATASET[dataset],
            )
            for plan, dataset in cases
        }


@pytest.mark.parametrize("plan", EXPECTED_COLUMN_TYPES, ids=lambda plan: plan.__name__)
def test_column_types(spark, tiny_data, plan):
    assert [
        dtype for _, dtype in plan(spark, tiny_data).dtypes
    ] == EXPECTED_COLUMN_TYPES[plan].split()
