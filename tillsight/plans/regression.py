"""Jobs that train, compare and score regression models for order line profit or sales."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import column
from tillsight.models import evaluation
from tillsight.models.baseline import predict_discount_baseline
from tillsight.models.ensembles import ALGORITHMS, Algorithm, configure_for_parallel_fit
from tillsight.models.features import LineFeatures, select_features, with_row_id
from tillsight.models.line_model import LineModel, Preparation
from tillsight.operators.columns import union_by_name
from tillsight.operators.encoding import MAX_CATEGORIES
from tillsight.operators.outliers import box_stats
from tillsight.operators.ranking import preview
from tillsight.operators.splitting import TEST, filter_split
from tillsight.plans.job_io import (
    LineSource,
    TableBuilders,
    build_input_quality_tables,
    load_lines,
    write_tables,
)
from tillsight.runtime import materialize_small, materialize, run_concurrently
from tillsight.sources import files

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class RegressionRun:
    """Regression job output: materialized features, fitted model, test predictions and train/test metrics."""

    features: LineFeatures
    model: LineModel
    predictions: DataFrame
    metrics: DataFrame


def run_regression(
    spark: SparkSession,
    source: LineSource,
    output: str,
    algorithm: Algorithm,
    cap_outliers: bool = False,
    target: str = "profit",
    exclude: Collection[str] = (),
    max_categories: int = MAX_CATEGORIES,
) -> RegressionRun:
    """Fit a model of ``target`` on raw order lines and write the result tables to ``output`` as CSV.

    Features are inferred from the schema, omitting ``exclude``. With ``cap_outliers``, the numeric features and
    the target are capped to IQR bounds computed over all rows, so the metrics are against the capped target.
    Raises ``ValueError`` if the target is missing or the features have more than ``max_categories`` categories.
    See ``load_lines`` for ``source``.
    """
    lines = load_lines(spark, source, output, [target])
    features = select_features(lines, target, exclude).stored()
    preparation = Preparation.fit(features, cap_outliers, max_categories)

    input_tables = {
        **build_input_quality_tables(lines),
        "lines_left_out": partial(_count_excluded_lines, features),
    }
    if cap_outliers:
        input_tables |= _build_capping_tables(
            preparation.fences.report(features.table), target
        )
        if features.numeric:
            input_tables["box_stats"] = partial(
                box_stats, features.table, features.numeric[0]
            )
    fit_model = partial(LineModel.fit, features, algorithm, preparation)
    model, _ = run_concurrently(
        spark, [fit_model, partial(write_tables, spark, output, input_tables)]
    )

    scored = materialize(
        model.predict_features(features.split(), keep=["row_id", "dataset"]), "scored"
    )
    predictions = filter_split(scored, TEST).drop("dataset")
    metrics = evaluation.build_metrics_table(
        scored, model.name, preparation.outlier_case
    )
    model_tables = {
        "predictions": lambda: predictions,
        "predictions_preview": partial(preview, predictions, PREVIEW_ROWS, ["row_id"]),
        "feature_importance": partial(model.feature_importance, spark),
        "metrics": lambda: metrics,
        "residual_histogram": partial(evaluation.residual_histogram, predictions),
        "actual_predicted_density": partial(
            evaluation.actual_predicted_density, predictions
        ),
    }
    write_tables(spark, output, model_tables)
    return RegressionRun(features, model, predictions, metrics)


def run_capping_report(
    spark: SparkSession, source: LineSource, output: str, target: str = "profit"
) -> DataFrame:
    """Write capping reports for the numeric features and the target as CSV, and return the combined report."""
    features = (
        select_features(load_lines(spark, source, output, [target]), target)
        .numbers()
        .stored()
    )
    report = features.fit_fences().report(features.table)
    write_tables(spark, output, _build_capping_tables(report, target))
    return report


def fit_models(
    features: LineFeatures,
    algorithms: Sequence[Algorithm] = ALGORITHMS,
    capping: Sequence[bool] = (False, True),
    when_fitted: Callable[[LineModel], None] | None = None,
) -> list[LineModel]:
    """Fit every algorithm with each ``capping`` setting concurrently. Preprocessing is fitted once per setting.

    The ``when_fitted`` callback receives each model as soon as it is fitted, while the others continue training.
    """

    def fit_model(algorithm: Algorithm, preparation: Preparation) -> LineModel:
        model = LineModel.fit(features, algorithm, preparation)
        if when_fitted:
            when_fitted(model)
        return model

    spark = features.table.sparkSession
    preparations = run_concurrently(
        spark, [partial(Preparation.fit, features, capped) for capped in capping]
    )
    algorithms = configure_for_parallel_fit(algorithms, len(preparations))
    return run_concurrently(
        spark,
        [
            partial(fit_model, algorithm, prep)
            for algorithm in algorithms
            for prep in preparations
        ],
    )


def compare_models(features: LineFeatures, models: Sequence[LineModel]) -> DataFrame:
    """Return the train and test metrics of all models in one DataFrame."""
    return union_by_name(
        evaluation.build_metrics_table(
            model.predict_features(features.split(), keep=["dataset"]),
            model.name,
            model.preparation.outlier_case,
        )
        for model in models
    )


def run_comparison(
    spark: SparkSession,
    source: LineSource,
    output: str,
    algorithms: Sequence[Algorithm] = ALGORITHMS,
) -> DataFrame:
    """Fit the profit models with and without capping, write the comparison tables, and return the metrics.

    Writes ``metrics``, ``feature_importance``, ``learning_curves`` (boosted models only) and
    ``baseline_metrics``, the error of the discount-only baseline that a model should outperform.
    """
    lines = load_lines(spark, source, output, ["profit", "discount"])
    features = select_features(lines).stored()
    models = fit_models(features, algorithms)
    metrics = materialize_small(compare_models(features, models), "metrics")

    def with_model_info(model: LineModel, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "model": F.lit(model.name),
                "outlier_case": F.lit(model.preparation.outlier_case),
            }
        )

    tables = {
        "metrics": lambda: metrics,
        "baseline_metrics": lambda: evaluation.regression_metrics(
            predict_discount_baseline(features.table)
        ),
        "feature_importance": lambda: union_by_name(
            with_model_info(model, model.feature_importance(spark)) for model in models
        ),
    }
    if boosted := [model for model in models if model.ensemble.is_boosted]:
        tables["learning_curves"] = lambda: union_by_name(
            with_model_info(model, model.learning_curve(features)) for model in boosted
        )
    write_tables(spark, output, tables)
    return metrics


def score_lines(lines: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Score ``lines`` with the saved model, write the Parquet table ``<output>/scores`` and return it."""
    spark = lines.sparkSession
    path = files.join(output, "scores")
    scored = LineModel.load(spark, model_folder).predict(with_row_id(lines))
    scored.write.mode("overwrite").parquet(path)
    return spark.read.schema(scored.schema).parquet(path)


def _build_capping_tables(report: DataFrame, target: str) -> TableBuilders:
    is_target = F.col("column_name") == target
    return {
        "capping_features": lambda: report.filter(~is_target),
        "capping_target": lambda: report.filter(is_target),
    }


def _count_excluded_lines(features: LineFeatures) -> DataFrame:
    used_count = F.count(column(features.target))
    return features.table.agg(
        F.count("*").alias("lines"),
        used_count.alias("used"),
        (F.count("*") - used_count).alias("left_out"),
    )
