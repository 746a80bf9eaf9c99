"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.cleaning import read_clean
from ordermart.plans.customers import rfm_metrics
from ordermart.session import run_concurrently
from ordermart.sources.scratch import materialize

_RFM_FEATURES = ("double(recency_days)", "ln(order_count)", "log1p(greatest(spend, 0))")


def segment_buyers(buyers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based k-means ``segment`` to the output of `rfm_metrics`.

    Recency, log order count and log spend are standardised to give them equal weight. Two initialisation
    modes are tried and the model with the lower training cost is kept: k-means|| may waste a cluster on a
    single outlier, while random initialisation may place two centroids in one natural cluster.
    """
    buyers = materialize(buyers, "buyers")
    scaling_template = (
        "struct(avg({0}), if(min({0}) < max({0}), 1 / stddev_pop({0}), 0D))"
    )
    scaling_params = buyers.selectExpr(
        *map(scaling_template.format, _RFM_FEATURES)
    ).first()
    if not any(factor for _, factor in scaling_params):
        return buyers.withColumn("segment", F.lit(0))
    standardised = [
        (F.expr(feature) - mean) * factor
        for feature, (mean, factor) in zip(_RFM_FEATURES, scaling_params, strict=True)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*standardised)))

    def fit(init_mode: str) -> KMeansModel:
        return KMeans(
            k=num_segments,
            initMode=init_mode,
            seed=1,
            maxIter=30,
            tol=0.01,
            predictionCol="segment",
        ).fit(features_df)

    models = run_concurrently(
        buyers.sparkSession, fit, ["k-means||", "random"]
    ).values()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by their RFM metrics."""
    return segment_buyers(rfm_metrics(read_clean(spark, data_dir)))
