"""Profit prediction queries: regression jobs, model comparison and baseline evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.models import evaluation
from tillsight.models.baseline import predict_discount_baseline
from tillsight.models.ensembles import (
    ALGORITHMS,
    BOOSTING,
    FOREST,
    STOCHASTIC_BOOSTING,
    Algorithm,
)
from tillsight.models.features import LineFeatures, select_features
from tillsight.models.line_model import LineModel
from tillsight.operators.changes import get_latest_versions
from tillsight.operators.columns import union_by_name
from tillsight.operators.splitting import TEST, filter_split
from tillsight.plans import model_studies, regression
from tillsight.queries.loading import landed_exports
from tillsight.runtime import create_scratch_folder
from tillsight.sources.tables import order_feed, order_lines, outlet_lines


def forest_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test set profit with a random forest."""
    return _fit_predict(order_lines(spark, folder), FOREST)


def forest_profit_capped_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict capped test set profit with a random forest."""
    return _fit_predict(order_lines(spark, folder), FOREST, cap_outliers=True)


def forest_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test set sales with a random forest, excluding profit from the features."""
    return _fit_predict(order_lines(spark, folder), FOREST, target="sales")


def boosting_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test set profit with gradient-boosted trees."""
    return _fit_predict(order_lines(spark, folder), BOOSTING)


def boosting_profit_capped_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict capped test set profit with gradient-boosted trees."""
    return _fit_predict(order_lines(spark, folder), BOOSTING, cap_outliers=True)


def stochastic_boosting_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test set profit with gradient-boosted trees using row and feature subsampling."""
    return _fit_predict(order_lines(spark, folder), STOCHASTIC_BOOSTING)


def stochastic_boosting_profit_capped_job(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Predict capped test set profit with gradient-boosted trees using row and feature subsampling."""
    return _fit_predict(
        order_lines(spark, folder), STOCHASTIC_BOOSTING, cap_outliers=True
    )


def outlet_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the boosting job on the outlet lines, inferring features from their schema."""
    return _fit_predict(outlet_lines(spark, folder), BOOSTING)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the encoded features by importance for each of the three profit models."""
    models = regression.fit_models(
        _materialize_features(spark, folder), ALGORITHMS, capping=[False]
    )
    return union_by_name(model.feature_importance(spark) for model in models)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return train and test metrics for the three profit models, with and without capping."""
    features = _materialize_features(spark, folder)
    return regression.compare_models(
        features, regression.fit_models(features, ALGORITHMS)
    )


def boosting_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the boosted model's train and test error by number of trees."""
    features = _materialize_features(spark, folder)
    return LineModel.fit(features, BOOSTING).learning_curve(features)


def profit_job_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run the boosting job on the CSV exports, including extra columns, and return feature means and importances."""
    exports = landed_exports(spark, folder)
    return model_studies.run_feature_report(
        spark, exports, create_scratch_folder(spark, "model"), BOOSTING
    )


def profit_cross_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run 5-fold cross-validation of the boosted model with and without capping, evaluated on uncapped profit."""
    lines = order_lines(spark, folder)
    return model_studies.run_cross_validation(
        spark, lines, create_scratch_folder(spark, "folds"), BOOSTING
    )


def discount_scenarios_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict profit per sub-category at discounts from 0% to 80% with the boosted model."""
    lines = order_lines(spark, folder)
    return model_studies.run_discount_scenarios(
        spark, lines, create_scratch_folder(spark, "scenarios"), BOOSTING
    )


def profit_model_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Return all tree nodes of the three profit models."""
    return model_studies.export_trees(
        spark,
        order_lines(spark, folder),
        create_scratch_folder(spark, "trees"),
        ALGORITHMS,
    )


def saved_boosting_model(spark: SparkSession, folder: str) -> str:
    """Fit the boosted profit model, save it to a scratch folder and return that folder."""
    model_folder = create_scratch_folder(spark, "model")
    LineModel.fit(_materialize_features(spark, folder), BOOSTING).save(
        spark, model_folder
    )
    return model_folder


def score_new_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Predict profit for the latest version of each line in the feed using a saved and reloaded model."""
    new_lines = get_latest_versions(order_feed(spark, folder))
    return regression.score_lines(
        new_lines,
        saved_boosting_model(spark, folder),
        create_scratch_folder(spark, "scores"),
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return train and test metrics for the baseline that predicts profit from discount alone."""
    return evaluation.regression_metrics(
        predict_discount_baseline(order_lines(spark, folder))
    ).drop("target_variance")


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 30-bin histogram of the discount baseline's test set residuals."""
    return evaluation.residual_histogram(baseline_predictions(spark, folder))


def actual_predicted_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 2D histogram of actual versus predicted test set profit for the discount baseline."""
    return evaluation.actual_predicted_density(baseline_predictions(spark, folder))


def baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test set profit as the mean training profit at each discount level."""
    return filter_split(
        predict_discount_baseline(order_lines(spark, folder)), TEST
    ).drop("dataset")


def _materialize_features(spark: SparkSession, folder: str) -> LineFeatures:
    return select_features(order_lines(spark, folder)).stored()


def _fit_predict(lines: DataFrame, algorithm: Algorithm, **options) -> DataFrame:
    spark = lines.sparkSession
    return regression.run_regression(
        spark, lines, create_scratch_folder(spark, "model"), algorithm, **options
    ).predictions
