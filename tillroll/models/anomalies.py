"""Anomaly detection for orders with an unusual combination of total and line count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_finite

# Chi-squared critical value for two degrees of freedom at p = 0.001, assuming normal data.
ANOMALY_SCORE_THRESHOLD = 13.82

_SINGULARITY_TOLERANCE = 1e-12


def unusual_order_scores(
    purchases: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Score orders by squared Mahalanobis distance from the mean log total and log line count.

    Orders without a finite, positive total are excluded. If the covariance matrix is singular,
    `score` is null and no order is flagged as `unusual`.
    """
    total = F.col("total_price")
    orders = purchases.filter(is_finite(total) & (total > 0)).selectExpr(
        "order_id",
        "total_price",
        "coalesce(array_size(products.item_count), 0) AS line_count",
    )
    x, y = F.log(total), F.log1p("line_count")
    mean_x, mean_y, var_x, var_y, cov = orders.select(
        F.avg(x), F.avg(y), F.var_pop(x), F.var_pop(y), F.covar_pop(x, y)
    ).first()

    score = F.lit(None).cast("double")
    if var_x and var_y and min(var_x, var_y) > _SINGULARITY_TOLERANCE**2:
        determinant = var_x * var_y - cov * cov
        if determinant > _SINGULARITY_TOLERANCE * var_x * var_y:
            dx, dy = x - mean_x, y - mean_y
            score = (
                var_y * dx * dx - 2 * cov * dx * dy + var_x * dy * dy
            ) / determinant
    is_anomaly = F.coalesce(F.col("score") > threshold, F.lit(False))
    return orders.withColumn("score", score).withColumn("unusual", is_anomaly)
