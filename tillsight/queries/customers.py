"""Queries for customer features, cluster quality metrics and k-means segmentation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import kmeans, silhouette
from tillsight.operators.changes import get_latest_versions
from tillsight.operators.columns import union_by_name
from tillsight.operators.outliers import Fences, cap_outliers
from tillsight.plans import segmentation
from tillsight.runtime import materialize_small, run_concurrently, create_scratch_folder
from tillsight.schema import CUSTOMER_KEYS
from tillsight.segments import customers as rollup
from tillsight.segments import profiles, search
from tillsight.segments.customers import CUSTOMER_FEATURES
from tillsight.segments.model import CustomerSpace, capping_report
from tillsight.sources.tables import order_feed, order_lines, outlet_lines

# Number of order-count tiers. Customers with at least this many orders fall into the top tier.
_FINE_TIERS, _COARSE_TIERS = 15, 4


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer with the nine segmentation features."""
    return rollup.customer_features(order_lines(spark, folder))


def outlet_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer features for the outlet lines, which have no shipping data."""
    return rollup.customer_features(outlet_lines(spark, folder))


def customer_capping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact quartiles, IQR bounds and outlier counts for the customer features."""
    customers = _load_customer_features(spark, folder)
    return capping_report(customers, Fences.fit(customers, CUSTOMER_FEATURES))


def scaled_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standardized customer features, with and without capping."""
    customers = _load_customer_features(spark, folder)
    spaces = run_concurrently(
        spark,
        [partial(CustomerSpace.fit, customers, capped) for capped in (False, True)],
    )
    return union_by_name(
        space.points(customers).select(
            F.lit(space.outlier_case).alias("outlier_case"), "*"
        )
        for space in spaces
    )


def segment_inertia(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inertia (sum of squared distances to the centroid) for each ``segment`` value."""
    inertia_df = kmeans.inertia(
        _capped_points(spark, folder), CUSTOMER_FEATURES, "segment"
    )
    return inertia_df.withColumnRenamed("point_count", "customer_count")


def segment_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact silhouette scores by ``segment``. Cost is quadratic in the number of customers."""
    return _segment_silhouette(spark, folder, exact=True)


def approx_segment_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate silhouette scores by ``segment``. Cost is linear in the number of customers."""
    return _segment_silhouette(spark, folder, exact=False)


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature means and value label for each order-count tier."""
    tiered_customers = profiles.order_tiers(
        customer_features(spark, folder), _FINE_TIERS
    )
    return profiles.label_clusters(profiles.cluster_summary(tiered_customers))


def sales_by_customer_label(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by category and the value label of the customer's order-count tier."""
    tiered_customers = profiles.order_tiers(
        _load_customer_features(spark, folder), _FINE_TIERS
    )
    labels = materialize_small(
        profiles.label_clusters(profiles.cluster_summary(tiered_customers)), "clusters"
    )
    return profiles.sales_by_label(
        order_lines(spark, folder), profiles.label_customers(tiered_customers, labels)
    )


def cluster_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 2D histogram of capped customer sales and profit for each order-count tier (1, 2, 3, 4+)."""
    tiered_customers = profiles.order_tiers(
        _load_customer_features(spark, folder), _COARSE_TIERS
    )
    return profiles.cluster_density(
        cap_outliers(tiered_customers, ["total_sales", "total_profit"])
    )


def kmeans_fixed_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's cluster assignment from the best of ten k-means runs with k=4."""
    customers = _load_customer_features(spark, folder)
    assignments = search.fit_segments(customers, k=4).describe_fit(customers)
    return assignments.select(*CUSTOMER_KEYS, "cluster", "squared_distance")


def kmeans_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's cluster assignment after warm-starting k-means from the order-count tiers."""
    tiered_customers = profiles.order_tiers(
        _load_customer_features(spark, folder), _COARSE_TIERS, "start_cluster"
    )
    model = segmentation.refine_segments(
        tiered_customers, "start_cluster", create_scratch_folder(spark, "segments")
    )
    return model.assign(tiered_customers).select(
        *CUSTOMER_KEYS, "start_cluster", "cluster", "squared_distance"
    )


def assign_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a warm-started k-means model, then reload it to assign the feed's new customers to clusters."""
    model_folder = create_scratch_folder(spark, "segments")
    tiered_customers = profiles.order_tiers(
        _load_customer_features(spark, folder), _COARSE_TIERS
    )
    segmentation.refine_segments(tiered_customers, "cluster", model_folder)
    new_lines = get_latest_versions(order_feed(spark, folder))
    assignments = segmentation.assign_new_customers(
        new_lines, order_lines(spark, folder), model_folder
    )
    return assignments.select(*CUSTOMER_KEYS, "cluster", "squared_distance")


def k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return inertia and silhouette scores for k from 2 to 10, with and without capping."""
    customers = _load_customer_features(spark, folder)
    raw_sweep, capped_sweep = run_concurrently(
        spark, [partial(search.k_sweep, customers, capped) for capped in (False, True)]
    )
    return raw_sweep.table(spark).unionByName(capped_sweep.table(spark))


def customer_segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return every customer with their labelled value segment."""
    return _segment_customers(spark, folder, capped=False)


def customer_segmentation_capped_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return every customer with capped features and the labelled value segment derived from them."""
    return _segment_customers(spark, folder, capped=True)


def segmentation_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each customer's value label with and without outlier capping."""
    return segmentation.run_segmentation_shift(
        spark, order_lines(spark, folder), create_scratch_folder(spark, "shift")
    )


def _load_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.materialize_customer_features(order_lines(spark, folder))


def _capped_points(spark: SparkSession, folder: str) -> DataFrame:
    customers = _load_customer_features(spark, folder)
    return CustomerSpace.fit(customers, cap_outliers=True).points(customers)


def _segment_silhouette(spark: SparkSession, folder: str, exact: bool) -> DataFrame:
    scores = silhouette.silhouette_by_group(
        _capped_points(spark, folder), CUSTOMER_FEATURES, "segment", exact
    )
    return scores.withColumnRenamed("point_count", "customer_count")


def _segment_customers(spark: SparkSession, folder: str, capped: bool) -> DataFrame:
    output = create_scratch_folder(spark, "segments")
    return segmentation.run_segmentation(
        spark, order_lines(spark, folder), output, capped
    ).customers
