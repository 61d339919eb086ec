"""Feature engineering queries: selection, outlier capping, train/test splitting, imputation and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.models import features as model_features
from tillsight.models.features import LineFeatures, select_features
from tillsight.operators import encoding, outliers, splitting
from tillsight.plans.regression import run_capping_report
from tillsight.reports.measures import MAIN_MEASURES
from tillsight.runtime import create_scratch_folder
from tillsight.sources.tables import order_lines, outlet_lines


def line_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's features and profit, excluding business identifiers, raw dates and sales."""
    return _load_features(spark, folder).table


def feature_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's role, and its cardinality if categorical, for the order and outlet schemas."""
    order_roles, outlet_roles = (
        model_features.describe_feature_roles(read_table(spark, folder)).select(
            F.lit(read_table.__name__).alias("table_name"), "*"
        )
        for read_table in (order_lines, outlet_lines)
    )
    return order_roles.unionByName(outlet_roles)


def iqr_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return quartiles and IQR bounds for the main outlet measures, skipping shipping days, which outlets lack."""
    return outliers.compute_iqr_bounds(outlet_lines(spark, folder), MAIN_MEASURES)


def capping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return exact quartiles, IQR bounds and outlier counts for the numeric features and profit."""
    return run_capping_report(
        spark, order_lines(spark, folder), create_scratch_folder(spark, "capping")
    )


def approx_capping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return IQR bounds from approximate quartiles (rank error within 0.1%), with exact outlier counts."""
    features = _load_features(spark, folder).numbers().stored()
    report = features.fit_fences(rank_error=0.0009).report(
        features.table, count_values=True
    )
    outlier_count = F.col("outliers_before").alias("outliers")
    return report.select(
        "column_name",
        "value_count",
        "q1",
        "q3",
        "lower_bound",
        "upper_bound",
        outlier_count,
    )


def cap_line_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cap each line's numeric features and profit to their IQR bounds."""
    features = _load_features(spark, folder).numbers().stored()
    return features.fit_fences().cap(features.table)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return box plot statistics for quantity before and after capping."""
    return outliers.box_stats(order_lines(spark, folder), "quantity")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each line to the train or test set using the split shared by all models."""
    return splitting.train_test_split(order_lines(spark, folder).select("row_id"))


def exact_size_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly assign each line to the train or test set, with exactly 20% in the test set."""
    return splitting.exact_size_split(order_lines(spark, folder).select("row_id"))


def impute_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Return features for lines with a non-null profit, imputing missing values from the training set."""
    features = _load_features(spark, folder).stored()
    imputed_df = _fit_imputer(features).apply(features.split())
    return imputed_df.select(
        "row_id", "dataset", *features.numeric, *features.categorical
    )


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hot vocabulary fitted on the training set, with row counts for each category."""
    features = _load_features(spark, folder)
    return encoding.build_vocabulary(
        features.split(),
        encoding.Fills.fit(features.train(), categorical=features.categorical),
    )


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of the imputed, one-hot encoded feature matrix in long format."""
    features = _load_features(spark, folder).stored()
    return encoding.encode_long_format(
        features.split(),
        features.train(),
        _fit_imputer(features),
        keep=["row_id", "dataset"],
    )


def _load_features(spark: SparkSession, folder: str) -> LineFeatures:
    return select_features(order_lines(spark, folder))


def _fit_imputer(features: LineFeatures) -> encoding.Fills:
    return encoding.Fills.fit(features.train(), features.numeric, features.categorical)
