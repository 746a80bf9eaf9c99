"""Customer analytics: RFM scoring, cohort retention, address history and identity resolution.

A *person* is identified by ``customer_unique_id`` and may have several accounts (``customer_id``).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.business import ORDER_DATE_END_EXCLUSIVE
from ordermart.functions.money import round_money_or_zero
from ordermart.functions.times import calendar_days_between, month_start
from ordermart.functions.values import explode_rows
from ordermart.operators.components import connected_components
from ordermart.operators.dedup import last_per_key
from ordermart.operators.frames import union_all, filter_not_null
from ordermart.operators.joins import lookup_join
from ordermart.operators.ordered import (
    group_total,
    with_window_aggregates,
    sort_into_slices,
    preceding_sum,
)
from ordermart.operators.temporal import versions
from ordermart.plans.cleaning import read_clean, standardise_address
from ordermart.plans.entities import (
    is_in_trading_period,
    deduplicate_by_id,
    has_customer_unique_id,
    orders_with_known_buyer,
    with_order_revenue,
)
from ordermart.plans.sales import is_delivered
from ordermart.schemas import PURCHASED_AT
from ordermart.sources.scratch import materialize
from ordermart.sources.shop import Layer, read_source

ADDRESS_COLUMNS = ("customer_city", "customer_state")
SCORE_LEVELS = 5


def _completed_orders(clean: Layer) -> DataFrame:
    return orders_with_known_buyer(clean).filter(
        is_delivered() & is_in_trading_period()
    )


def rfm_metrics(clean: Layer) -> DataFrame:
    """Compute each person's recency (days to the end of trading), order count and spend from delivered orders."""
    return (
        with_order_revenue(_completed_orders(clean), clean)
        .groupBy("customer_unique_id")
        .agg(
            calendar_days_between(
                F.max(PURCHASED_AT), F.lit(ORDER_DATE_END_EXCLUSIVE)
            ).alias("recency_days"),
            F.count("*").alias("order_count"),
            round_money_or_zero(F.sum("revenue")).alias("spend"),
        )
    )


def _with_quintile_scores(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Add a quintile score per metric: 1 + floor(5 * fraction of rows with a strictly lower value).

    Only distinct values are ranked. This gives the lower threshold of each score (at most fifteen values for
    three metrics), and rows are then scored against those thresholds.
    """
    values = df.select(
        explode_rows(
            {"score": name, "merit": metric.cast("double")}
            for name, metric in metrics.items()
        )
    )
    histogram = sort_into_slices(
        values.groupBy("score", "merit").count(), ["score", "merit"]
    )
    thresholds = (
        with_window_aggregates(
            histogram,
            ["score"],
            worse=preceding_sum("count"),
            everyone=group_total("count"),
        )
        .groupBy(
            "score", F.expr(f"1 + int({SCORE_LEVELS} * worse DIV everyone) AS level")
        )
        .agg(F.min("merit").alias("floor"))
        .collect()
    )

    def score_metric(name: str) -> Column:
        candidate_levels = [
            F.when(metrics[name] >= row.floor, row.level)
            for row in thresholds
            if row.score == name
        ]
        return F.array_max(F.array(F.lit(1), *candidate_levels))

    return df.withColumns({name: score_metric(name) for name in metrics})


def rfm_scores(clean: Layer) -> DataFrame:
    """Return `rfm_metrics` with recency, frequency and spend scores from 1 to 5. Ties get the same score."""
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend"),
    }
    return _with_quintile_scores(materialize(rfm_metrics(clean), "buyers"), metrics)


def returning_buyers(clean: Layer) -> DataFrame:
    """Compute active persons and retention rate by first-purchase month and months since then.

    Orders are pre-aggregated by person and month, so each window partition has at most one row per trading month.
    """
    monthly_activity = (
        _completed_orders(clean)
        .groupBy("customer_unique_id", month_start(PURCHASED_AT).alias("month"))
        .count()
    )
    months_since = F.expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohort_activity = (
        monthly_activity.withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_persons"), F.sum("count").alias("order_count"))
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("active_persons").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_persons",
        "order_count",
        "active_persons / cohort_size AS retention",
    )


def address_changes(customer_updates: DataFrame) -> DataFrame:
    """Return one standardised address per customer and ``updated_at``, keeping the highest ``update_id``."""
    deduplicated = last_per_key(
        filter_not_null(customer_updates, "customer_id"),
        ["customer_id", "updated_at"],
        ["update_id"],
    )
    return standardise_address(deduplicated).select(
        "customer_id", "updated_at", *ADDRESS_COLUMNS
    )


def address_history(staged: Layer, customer_updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 address history of each customer. The initial address has no start timestamp.

    Most customers have no updates, so they bypass the sort and get a single current version.
    """
    initial_addresses = deduplicate_by_id(staged, "customers").select(
        "customer_id", *ADDRESS_COLUMNS
    )
    updated_ids = customer_updates.select("customer_id").distinct()
    with_updates, without_updates = (
        initial_addresses.join(updated_ids, "customer_id", how)
        for how in ("left_semi", "left_anti")
    )
    change_log = union_all(
        [standardise_address(with_updates), address_changes(customer_updates)]
    )
    unchanged = standardise_address(without_updates).withColumns(
        {"version_no": F.lit(1), "is_current": F.lit(True)}
    )
    return union_all(
        [
            versions(change_log, ["customer_id"], "updated_at", ADDRESS_COLUMNS),
            unchanged,
        ]
    )


def cluster_linked_accounts(customers: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared ``customer_unique_id``.

    The cluster id is its minimum ``customer_id``. Accounts are linked to their person's minimum account id
    rather than pairwise, so a person with n accounts contributes n - 1 edges.
    """
    accounts = filter_not_null(customers, "customer_id").select(
        "customer_id", "customer_unique_id"
    )
    identified_accounts = accounts.filter(has_customer_unique_id())
    min_account_ids = identified_accounts.groupBy("customer_unique_id").agg(
        F.min("customer_id").alias("b")
    )
    edges = lookup_join(
        identified_accounts, min_account_ids, ["customer_unique_id"], "inner"
    ).selectExpr("customer_id AS a", "b")
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "customer_id"),
        "linked-accounts",
    )
    clusters = components.groupBy("component").agg(
        F.min("customer_id").alias("lowest"), F.count("*").alias("size")
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(
            lookup_join(components, clusters, ["component"], "inner"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "coalesce(lowest, customer_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) metrics and scores for each person."""
    return rfm_scores(read_clean(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each first-purchase cohort."""
    return returning_buyers(read_clean(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same buyer to avoid double counting."""
    return cluster_linked_accounts(read_source(spark, data_dir, "raw_customers"))
