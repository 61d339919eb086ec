"""Regression evaluation. Every function takes a scored DataFrame with ``actual`` and ``predicted`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import is_non_constant
from tillsight.operators.statistics import histogram, scatter_density

RESIDUAL_BINS = 30


def with_residual(scored: DataFrame) -> DataFrame:
    """Add a ``residual`` column, computed as actual minus predicted."""
    return scored.withColumn("residual", F.col("actual") - F.col("predicted"))


def regression_metrics(
    scored: DataFrame, by: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Compute ``line_count``, ``target_variance``, MAE, MSE, RMSE and R2 per group in a single pass.

    For a constant target, R2 is 1 if the fit is perfect and 0 otherwise. Rows with a null ``actual`` are
    excluded.
    """
    actual = F.col("actual")
    error = actual - F.col("predicted")
    metrics_df = (
        scored.filter(actual.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("line_count"),
            F.when(is_non_constant(actual), F.var_pop(actual))
            .otherwise(0.0)
            .alias("target_variance"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error * error).alias("mse"),
        )
    )
    r2 = F.coalesce(
        1 - F.try_divide("mse", "target_variance"), (F.col("mse") == 0).cast("double")
    )
    return metrics_df.withColumns({"rmse": F.sqrt("mse"), "r2": r2})


def build_metrics_table(scored: DataFrame, model: str, outlier_case: str) -> DataFrame:
    """Return Train and Test metrics, tagged by model and outlier case so that several tables can be unioned."""
    tag_columns = F.lit(model).alias("model"), F.lit(outlier_case).alias("outlier_case")
    return regression_metrics(scored).select(*tag_columns, "*")


def residual_histogram(scored: DataFrame, bins: int = RESIDUAL_BINS) -> DataFrame:
    """Return a histogram of the residuals."""
    return histogram(with_residual(scored), "residual", bins)


def actual_predicted_density(scored: DataFrame) -> DataFrame:
    """Return a 2D histogram of actual versus predicted values."""
    return scatter_density(
        scored, {"actual_bin": "actual", "predicted_bin": "predicted"}
    )
