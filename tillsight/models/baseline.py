"""Baseline predictor for benchmarking the tree models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import finite, mean, nan_to_null
from tillsight.models.evaluation import with_residual
from tillsight.operators.joins import LookupTable
from tillsight.operators.splitting import TRAIN, filter_split, train_test_split
from tillsight.runtime import materialize_small


def predict_discount_baseline(
    order_lines: DataFrame, target: str = "profit"
) -> DataFrame:
    """Predict each order line's target as the mean over training rows with the same discount.

    Missing or unseen discounts fall back to the overall training mean. Returns ``row_id``, ``dataset``, ``actual``,
    ``predicted`` and ``residual`` for rows with a finite target, or no rows if the training set is empty.
    """
    cleaned_df = order_lines.select(
        "row_id",
        nan_to_null("discount").alias("discount"),
        finite(target).alias("actual"),
    )
    split_df = train_test_split(cleaned_df.filter(F.col("actual").isNotNull()))
    means_df = (
        filter_split(split_df, TRAIN)
        .rollup("discount")
        .agg(
            mean("actual").alias("predicted"),
            (F.grouping("discount") == 1).alias("is_overall"),
        )
    )
    means_df = materialize_small(means_df, "baseline")
    overall_row = means_df.filter("is_overall").first()

    discount_lookup = LookupTable(
        means_df.filter(F.col("discount").isNotNull()).drop("is_overall"), ["discount"]
    )
    predicted = F.coalesce(
        "predicted", F.lit(overall_row and overall_row.predicted)
    ).alias("predicted")
    scored_df = discount_lookup.attach(split_df).select(
        "row_id", "dataset", "actual", predicted
    )
    return with_residual(scored_df.filter(F.lit(overall_row is not None)))
