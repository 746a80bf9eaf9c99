"""Tests comparing sketch-based queries with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from ordermart.jobs.activity import (
    SKETCHES_TABLE,
    estimate_active_customers,
    approx_active_customers,
)
from ordermart.plans.estimates import (
    approx_best_sellers,
    approx_price_quantiles,
    approx_region_reach,
    frequent_products,
)
from ordermart.sources.store import TableStore
from tests.support import query_duckdb, collect_rows


@pytest.fixture(params=["sample_shop", "messy_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_estimates(actual, expected, exact_columns):
    """Assert that the first ``exact_columns`` columns match exactly and the rest are within 5% or 2."""
    estimates = {row[:exact_columns]: row[exact_columns:] for row in actual}
    assert len(actual) == len(expected)
    for row in expected:
        for estimate, count in zip(
            estimates[row[:exact_columns]], row[exact_columns:], strict=True
        ):
            assert abs(estimate - count) <= max(2, 0.05 * count), row


def test_region_reach_is_within_tolerance_at_every_rollup_level(spark, shop):
    expected = query_duckdb(
        shop,
        """
        SELECT CASE grouping(customer_region, customer_state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'all' END,
            customer_region, customer_state, count(*),
            count(DISTINCT order_id), count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM delivered_facts GROUP BY ROLLUP (customer_region, customer_state)
        """,
    )
    assert_estimates(
        collect_rows(approx_region_reach(spark, shop)), expected, exact_columns=4
    )


def exact_active_customers(data_dir, *window_days):
    count_exprs = ", ".join(
        f"count(DISTINCT customer_id) FILTER (WHERE day - bought < {days})"
        for days in window_days
    )
    return query_duckdb(
        data_dir,
        f"""
        WITH buying AS (
            SELECT customer_id, purchased_at::DATE AS bought FROM cleaned_orders WHERE customer_id IS NOT NULL
        )
        SELECT day, count(*) FILTER (WHERE day = bought), {count_exprs}
        FROM (SELECT DISTINCT bought AS day FROM buying) JOIN buying ON bought BETWEEN day - {max(window_days)} AND day
        GROUP BY day
        """,
    )


def test_active_customers_are_within_tolerance_for_every_window(spark, shop):
    assert_estimates(
        collect_rows(approx_active_customers(spark, shop)),
        exact_active_customers(shop, 1, 7, 30),
        exact_columns=2,
    )


def test_stored_sketches_support_custom_windows(spark, sample_shop, tmp_path):
    approx_active_customers(spark, sample_shop, str(tmp_path))
    quarterly_df = estimate_active_customers(
        TableStore(spark, tmp_path).read(SKETCHES_TABLE), {"quarter": 90}
    )
    assert_estimates(
        collect_rows(quarterly_df),
        exact_active_customers(sample_shop, 90),
        exact_columns=2,
    )


def test_price_quantiles_are_observed_prices_within_rank_error(spark, shop):
    prices = dict(
        query_duckdb(
            shop,
            """
            SELECT coalesce(product_category_name, 'Unknown'), list(price ORDER BY price)
            FROM staged_items LEFT JOIN product_dimension USING (product_id) WHERE price > 0 GROUP BY ALL
            """,
        )
    )
    actual = collect_rows(approx_price_quantiles(spark, shop))
    assert sorted(row[:2] for row in actual) == sorted(
        (name, len(values)) for name, values in prices.items()
    )
    for category, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, price in zip((0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
            ranks = range(
                bisect_left(prices[category], price) + 1,
                bisect_right(prices[category], price) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_best_sellers(actual, exact_counts, total):
    assert {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.002 * total
    } <= {row[0] for row in actual}
    for product_id, estimate, total_rows in actual:
        assert total_rows == total
        assert exact_counts[product_id] >= 0.001 * total
        assert abs(estimate - exact_counts[product_id]) <= 0.0005 * total + 1


def test_finds_all_best_sellers(spark, shop):
    exact_counts = dict(
        query_duckdb(
            shop,
            "SELECT product_id, count(product_id) AS n FROM raw_order_items GROUP BY ALL HAVING n > 0",
        )
    )
    assert_best_sellers(
        collect_rows(approx_best_sellers(spark, shop)),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    total = 1_000_000
    product_id = F.expr(
        "CASE WHEN id % 500 = 0 THEN 'at the share' WHEN id % 1002 = 1 THEN 'below half of it' "
        "WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"
    )
    items_df = spark.range(total, numPartitions=6).select(
        product_id.alias("product_id")
    )
    exact_counts = dict(
        items_df.groupBy("product_id").count().filter("count > 1").collect()
    )
    assert_best_sellers(collect_rows(frequent_products(items_df)), exact_counts, total)
