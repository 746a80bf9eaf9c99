"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.values import ColumnOrName


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in the given order, with a one-based ``position``.

    Spark applies the limit in each task before the shuffle, so a large group is never sent to one task
    in full. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)
