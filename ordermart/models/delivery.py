"""Predict an order's delivery time and late-delivery risk at purchase time.

Both models are linear in the destination, month, promised delivery days, item weight and item count features.
All of these are known at purchase time. Later event timestamps are used only for labels.
"""

import itertools
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.business import OTHER_REGION
from ordermart.functions.times import calendar_days_between, timestamp_literal
from ordermart.operators.frames import constant_rows, union_all, filter_not_null
from ordermart.operators.joins import lookup_join
from ordermart.plans.cleaning import clean
from ordermart.plans.entities import deduplicate_by_id, orders_with_customer
from ordermart.plans.sales import is_delivered
from ordermart.schemas import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT
from ordermart.sources import files
from ordermart.sources.scratch import materialize
from ordermart.sources.shop import Layer, read_regions, read_staged
from ordermart.sources.store import TableStore

# Orders purchased before this date are used for training, and the rest are scored.
TRAINING_END = date(2018, 7, 1)

_FEATURES = (
    "state",
    "region",
    "month",
    "promise",
    "no_promise",
    "weight",
    "no_weight",
    "items",
)
_NUM_HASH_FEATURES = 512


def _log_days(days: Column) -> Column:
    return F.log(F.greatest(days, F.lit(1)))


def build_purchase_features(staged: Layer, regions_df: DataFrame) -> DataFrame:
    """Return every order with its cleaned columns and the model features. Features are never null."""
    weights_df = (
        deduplicate_by_id(staged, "products")
        .filter("product_weight_g > 0")
        .select("product_id", "product_weight_g")
    )
    item_stats_df = (
        lookup_join(
            filter_not_null(staged.order_items, "order_id"), weights_df, ["product_id"]
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_rows"), F.max("product_weight_g").alias("heaviest")
        )
    )
    orders_df = orders_with_customer(clean(staged, regions_df)).join(
        item_stats_df, "order_id", "left"
    )
    return orders_df.withColumns(
        {
            "state": F.when(
                F.col("customer_region") != OTHER_REGION, F.col("customer_state")
            ).otherwise(OTHER_REGION),
            "region": F.col("customer_region"),
            "month": F.zeroifnull("order_month").cast("string"),
            "promise": _log_days(
                calendar_days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT)
            ),
            "no_promise": F.isnull(ESTIMATED_DELIVERY_AT).cast("double"),
            "weight": F.log1p(F.zeroifnull("heaviest") / 1000),
            "no_weight": F.isnull("heaviest").cast("double"),
            "items": F.log1p(F.zeroifnull("item_rows")),
        }
    )


def _fit_pipeline(
    train_df: DataFrame,
    label: Column,
    estimator: Estimator,
    prior_labels: tuple[float, float],
) -> PipelineModel:
    """Fit an estimator on hashed features. Two label-only rows keep the fit defined on empty or single-label data."""
    prior_df = constant_rows(
        train_df.sparkSession, ({"label": value} for value in prior_labels)
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return Pipeline(stages=[hasher, estimator]).fit(
        union_all([train_df.select(*_FEATURES, label.alias("label")), prior_df])
    )


def train_days_model(train_df: DataFrame) -> PipelineModel:
    """Train a regressor for log delivery days. Huber loss limits the influence of outliers such as mistyped years."""
    estimator = LinearRegression(loss="huber", regParam=1e-3, maxIter=50)
    return _fit_pipeline(
        train_df,
        _log_days(F.col("delivery_time_days")),
        estimator,
        prior_labels=(2.0, 2.5),
    )


def predict_days(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to orders with the features from `build_purchase_features`."""
    return model.transform(features_df).withColumn(
        "predicted_days", F.exp("prediction")
    )


def train_risk_model(train_df: DataFrame) -> PipelineModel:
    """Train a logistic regression model to predict the probability of ``was_late``."""
    estimator = LogisticRegression(family="binomial", regParam=1e-3, maxIter=30)
    return _fit_pipeline(
        train_df, F.col("was_late").cast("double"), estimator, prior_labels=(0.0, 1.0)
    )


def predict_risk(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``risk``, from 0 to 1, to orders with the features from `build_purchase_features`."""
    return model.transform(features_df).withColumn(
        "risk", vector_to_array(F.col("probability"))[1]
    )


def _load_train_test_split(
    spark: SparkSession, data_dir: str, label_filter: str, training_end: date
) -> tuple[DataFrame, DataFrame]:
    """Load delivered orders matching ``label_filter`` and split them into train and test sets by purchase date."""
    features_df = build_purchase_features(
        read_staged(spark, data_dir), read_regions(spark, data_dir)
    )
    labeled_df = filter_not_null(
        features_df.filter(is_delivered()), PURCHASED_AT
    ).select(
        "order_id",
        *_FEATURES,
        "delivery_time_days",
        (calendar_days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT) > 0).alias(
            "was_late"
        ),
        (F.col(PURCHASED_AT) < timestamp_literal(training_end)).alias("for_training"),
    )
    examples_df = materialize(labeled_df.filter(label_filter), "deliveries")
    return examples_df.filter("for_training"), examples_df.filter("NOT for_training")


def _save_and_reload_model(
    model: PipelineModel, store: TableStore, name: str
) -> PipelineModel:
    """Save a model as the next version under ``name`` and reload it. Earlier versions are retained."""
    version_paths = (
        store.path(f"{name}/version_{version}") for version in itertools.count(1)
    )
    model_path = next(
        path for path in version_paths if not files.exists(store.spark, path)
    )
    model.write().session(store.spark).save(model_path)
    return PipelineModel.read().session(store.spark).load(model_path)


def delivery_days_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train and save the delivery time model, then return actual and predicted days for the test set."""
    train_df, test_df = _load_train_test_split(
        spark, data_dir, "delivery_time_days > 0", training_end
    )
    model = _save_and_reload_model(
        train_days_model(train_df),
        TableStore.for_job(spark, output_dir, "models"),
        "delivery_days_model",
    )
    return predict_days(model, test_df).selectExpr(
        "order_id", "delivery_time_days AS actual_days", "predicted_days"
    )


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train and save the late-delivery model, then return actual outcomes and predicted risk for the test set."""
    train_df, test_df = _load_train_test_split(
        spark, data_dir, "was_late IS NOT NULL", training_end
    )
    model = _save_and_reload_model(
        train_risk_model(train_df),
        TableStore.for_job(spark, output_dir, "models"),
        "late_delivery_model",
    )
    return predict_risk(model, test_df).select("order_id", "was_late", "risk")
