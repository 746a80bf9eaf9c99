"""Top-down forecast of weekly demand per category.

Weekly sales in a single category are too sparse to estimate a trend. Instead, total demand is forecast with a
linear trend that is robust to promotions and holiday peaks, then allocated by each category's recent share.
"""

import itertools
import statistics
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.times import calendar_days_between
from ordermart.functions.values import count_if, explode_rows
from ordermart.operators.joins import lookup_join
from ordermart.plans.cleaning import read_clean
from ordermart.plans.entities import deduplicate_by_id, with_category
from ordermart.schemas import PURCHASED_AT
from ordermart.sources.scratch import materialize
from ordermart.sources.shop import Layer

# Start dates of the history and forecast periods. Both are Mondays.
HISTORY_START = date(2016, 1, 4)
FORECAST_START = date(2018, 9, 3)
HORIZON_WEEKS = 8

# Trailing window for estimating the trend's intercept, and the decay half-life for weighting category shares.
_LEVEL_WEEKS = 13
_HALF_LIFE_WEEKS = 26


def weekly_units(clean: Layer, start_date: date, num_weeks: int) -> DataFrame:
    """Count ``units`` ordered per category and ``week`` (0-based from ``start_date``), omitting weeks with no sales."""
    week = F.floor(calendar_days_between(F.lit(start_date), PURCHASED_AT) / 7)
    orders_df = (
        deduplicate_by_id(clean, "orders")
        .filter(week.between(0, num_weeks - 1))
        .select("order_id", week.alias("week"))
    )
    sales_df = (
        lookup_join(clean.order_items, orders_df, ["order_id"], "inner")
        .groupBy("product_id", "week")
        .count()
    )
    return (
        with_category(sales_df, clean)
        .groupBy("product_category_name", "week")
        .agg(F.sum("count").alias("units"))
    )


def extrapolate_trend(totals: Sequence[float], horizon: int) -> list[float]:
    """Extrapolate a weekly series with the Theil-Sen estimator (median pairwise slope), clipping forecasts at zero."""
    points = list(enumerate(totals))
    slopes = [
        (y2 - y1) / (x2 - x1)
        for (x1, y1), (x2, y2) in itertools.combinations(points, 2)
    ]
    slope = statistics.median(slopes or [0.0])
    intercept = statistics.median(
        [y - slope * x for x, y in points[-_LEVEL_WEEKS:]] or [0.0]
    )
    return [
        max(intercept + slope * (len(points) + step), 0.0) for step in range(horizon)
    ]


def forecast_demand(
    clean: Layer,
    history_start: date = HISTORY_START,
    forecast_start: date = FORECAST_START,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Return weekly forecast and actual units over the horizon for each category with sales history."""
    history_weeks = (forecast_start - history_start).days // 7
    units_df = materialize(
        weekly_units(clean, history_start, history_weeks + horizon), "weekly-units"
    )
    week = F.col("week")
    total_by_week = dict(
        units_df.filter(week < history_weeks).groupBy("week").sum("units").collect()
    )
    totals = [
        total_by_week.get(week_index, 0)
        for week_index in range(min(total_by_week, default=0), history_weeks)
    ]

    decay = 0.5 ** (1 / _HALF_LIFE_WEEKS)
    weighted_total = sum(
        total * decay ** (history_weeks - week_index)
        for week_index, total in total_by_week.items()
    )
    share = F.try_divide(
        count_if(
            week < history_weeks, F.col("units") * F.pow(decay, history_weeks - week)
        ),
        F.lit(weighted_total),
    )
    categories_df = units_df.groupBy("product_category_name").agg(
        share.alias("share"),
        F.array(
            *[
                count_if(week == history_weeks + step, "units")
                for step in range(horizon)
            ]
        ).alias("sold"),
    )
    forecast_rows = explode_rows(
        {
            "week_start": forecast_start + timedelta(weeks=step),
            "actual_units": F.col("sold")[step],
            "forecast_units": F.col("share") * total,
        }
        for step, total in enumerate(extrapolate_trend(totals, horizon))
    )
    return categories_df.filter("share > 0").select(
        "product_category_name", forecast_rows
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's eight-week demand forecast alongside the actual units sold."""
    return forecast_demand(read_clean(spark, data_dir))
