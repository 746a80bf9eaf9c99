"""Test the physical plan properties that determine whether a query scales on a cluster."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from ordermart.catalog import QUERIES
from ordermart.operators.dedup import first_per_key
from ordermart.operators.joins import skew_safe_left_join, lookup_join
from ordermart.plans.cleaning import clean
from ordermart.plans.reconciliation import reconcile_revenue
from ordermart.plans.sales import product_sales
from ordermart.session import configure
from ordermart.sources.shop import Layer, default_regions
from tests.support import collect_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, monkeypatch):
    """Record the physical plan of every DataFrame that a test writes to Parquet or collects."""
    recorded_plans = []
    dataframe_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_class.collect

    def record_and_write(writer, *args, **kwargs):
        recorded_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def record_and_collect(df):
        recorded_plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(dataframe_class, "collect", record_and_collect)
    return recorded_plans


def count_column_scans(column, plans):
    return sum(
        len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plan))
        for plan in plans
    )


def test_plans_have_no_cartesian_products_nested_loop_joins_or_row_wise_udfs(
    spark, samples, plans
):
    with ThreadPoolExecutor(max_workers=5) as pool:
        result_plans = list(
            pool.map(
                lambda query: get_physical_plan(query(spark, str(samples / "sf0.001"))),
                QUERIES.values(),
            )
        )
    violations = re.findall(
        "(?:CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython).*",
        "\n".join(plans + result_plans),
    )
    assert not violations, "\n".join(violations)


def test_revenue_cube_subtotals_do_not_group_by_order_id(spark, messy_shop):
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]",
        get_physical_plan(QUERIES["revenue_cube"](spark, messy_shop)),
    )
    subtotal_keys = [keys for keys in grouping_keys if "grouping_level" in keys]
    assert subtotal_keys and not any("order_id" in keys for keys in subtotal_keys)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with skew thresholds scaled down to the test data, where a third of the rows share one key."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.fixture(scope="module")
def skewed(session):
    return session.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS x"
    )


@pytest.fixture(scope="module")
def unique(session):
    return first_per_key(
        session.range(60_000).selectExpr("id DIV 2 AS key", "id"), ["key"], ["id"]
    )


def test_configure_applies_skew_settings_to_external_session(spark):
    external_session = spark.newSession()
    external_session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    assert configure(external_session) == []
    assert external_session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_lookup_join_splits_hot_key_when_lookup_is_grouped_by_join_key(skewed, unique):
    joined_df = lookup_join(skewed, unique, ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_skew_safe_left_join_splits_hot_key_on_right_side(skewed, unique):
    joined_df = skew_safe_left_join(unique, skewed, ["key"])
    assert len(joined_df.collect()) == 39_999
    assert "skew=true" in get_physical_plan(joined_df)


def test_duplicate_keys_in_every_table_are_counted_without_join_explosion(spark):
    num_duplicates = 50_000
    base_df = spark.range(num_duplicates).withColumnRenamed("id", "ingest_seq")
    exprs_by_table = {
        "customers": [
            "'c' AS customer_id",
            "'itu' AS customer_city",
            "'SP' AS customer_state",
        ],
        "products": ["'p' AS product_id", "'toys' AS product_category_name"],
        "orders": [
            "string(NULL) AS order_id",
            "'c' AS customer_id",
            "'delivered' AS order_status",
            "'2017-01-01 10:00:00' AS order_purchase_timestamp",
            "string(NULL) AS order_delivered_customer_date",
        ],
        "order_items": [
            "string(NULL) AS order_id",
            "'p' AS product_id",
            "0.1D AS price",
            "0.2D AS freight_value",
        ],
    }
    layer = clean(
        Layer(lambda name: base_df.selectExpr("*", *exprs_by_table[name])),
        default_regions(spark),
    )
    fact_count = num_duplicates**3
    revenue = num_duplicates**3 * 3 // 10
    assert collect_rows(product_sales(layer).select("item_count", "revenue")) == [
        (fact_count, revenue)
    ]
    assert collect_rows(reconcile_revenue(layer).filter("stage = 'facts'")) == [
        ("facts", fact_count, 0, revenue)
    ]
