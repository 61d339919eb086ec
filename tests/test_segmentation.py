"""Customer segmentation, verified with NumPy on feature vectors computed by the reference SQL."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_same_rows, make_lines, run_sql
from tillsight.plans import segmentation
from tillsight.queries import customers, customers_sql, shared_sql
from tillsight.schema import CUSTOMER_KEYS
from tillsight.segments.customers import CUSTOMER_FEATURES, customer_features
from tillsight.sources.tables import order_lines

KEYS = list(CUSTOMER_KEYS)
FEATURES = list(CUSTOMER_FEATURES)


def get_scaled_features(folder: str, outlier_case: str = "capped") -> pd.DataFrame:
    scaled = run_sql(customers_sql.SCALED_FEATURES, folder).to_pandas()
    return (
        scaled[scaled.outlier_case == outlier_case]
        .set_index(KEYS)[FEATURES]
        .sort_index()
    )


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index(KEYS).sort_index()


def run_warm_start_kmeans(folder: str) -> tuple[pd.Series, pd.DataFrame]:
    """Return each customer's initial cluster and the centroids that k-means converges to from that assignment."""
    features = (
        run_sql(customers_sql.CUSTOMER_FEATURES, folder)
        .to_pandas()
        .set_index(KEYS)
        .sort_index()
    )
    initial_clusters = features.order_count.clip(upper=4)
    points = get_scaled_features(folder)
    initial_centroids = points.groupby(initial_clusters).mean()
    return initial_clusters, pd.DataFrame(
        brute_force.settle(points.to_numpy(), initial_centroids.to_numpy())[1],
        initial_centroids.index,
    )


def assert_assigned_to_nearest_centre(
    assignments: pd.DataFrame, points: pd.DataFrame, centroids: pd.DataFrame
) -> None:
    distances = brute_force.squared_distances(points.to_numpy(), centroids.to_numpy())
    assert assignments.index.equals(points.index)
    assert list(assignments.cluster) == list(centroids.index[distances.argmin(axis=1)])
    assert assignments.squared_distance.to_numpy() == pytest.approx(
        distances.min(axis=1)
    )


def test_drops_customers_with_incomplete_features(spark):
    lines = make_lines(
        spark,
        *({"customer_id": "no sales", "sales": sales} for sales in (0.1, 0.2, -0.3)),
        {"customer_id": "no order", "order_id": None},
        {"customer_id": "no dates", "ship_date": "pending"},
        {"customer_id": "infinite", "profit": np.inf},
        {"customer_id": "only returns", "sales": -5.0},
    )
    assert [row.customer_id for row in customer_features(lines).collect()] == [
        "only returns"
    ]


@pytest.mark.parametrize(
    ("query", "tolerance"),
    [
        (customers.segment_silhouette, 1e-8),
        (customers.approx_segment_silhouette, 0.005),
    ],
)
def test_segment_silhouette_matches_reference(spark, awkward_folder, query, tolerance):
    points = get_scaled_features(awkward_folder)
    segments = points.index.get_level_values("segment").to_numpy()
    scores = pd.Series(brute_force.silhouette_scores(points.to_numpy(), segments))
    expected = [
        (segment, len(group), group.mean(), scores.mean())
        for segment, group in scores.groupby(segments)
    ]
    assert_same_rows(query(spark, awkward_folder), expected, tolerance)


@pytest.mark.parametrize(
    ("query", "case"),
    [
        (customers.customer_segmentation_job, "raw"),
        (customers.customer_segmentation_capped_job, "capped"),
    ],
)
def test_customers_are_assigned_to_nearest_centroid(spark, small_folder, query, case):
    assignments = to_pandas_by_customer(query(spark, small_folder))
    points = get_scaled_features(small_folder, case)
    distances = brute_force.squared_distances(
        points.to_numpy(), points.groupby(assignments.cluster).mean().to_numpy()
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.99
    assert assignments.total_sales.corr(points.total_sales) == pytest.approx(1)


def test_fixed_k_inertia_is_close_to_reference(spark, medium_folder):
    assignments = to_pandas_by_customer(customers.kmeans_fixed_k(spark, medium_folder))
    points = get_scaled_features(medium_folder)
    distances = brute_force.squared_distances(
        points.to_numpy(), points.groupby(assignments.cluster).mean().to_numpy()
    )
    assert set(assignments.cluster) == {0, 1, 2, 3}
    assert assignments.squared_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), assignments.cluster]
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.99
    assert assignments.squared_distance.sum() <= 1.02 * brute_force.best_inertia(
        points.to_numpy(), 4
    )


def test_k_sweep_inertia_is_close_to_reference(spark, medium_folder):
    for case, sweep in (
        customers.k_sweep(spark, medium_folder).toPandas().groupby("outlier_case")
    ):
        points = get_scaled_features(medium_folder, case).to_numpy()
        assert list(sweep.k) == list(range(2, 11))
        assert set(sweep.customer_count) == {len(points)}
        assert list(sweep.index[sweep.is_best]) == [sweep.silhouette_score.idxmax()]
        assert all(
            sweep.wcss_inertia
            <= [1.05 * brute_force.best_inertia(points, k) for k in sweep.k]
        )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_warm_start_converges_to_reference_centroids(spark, request, tables):
    folder = request.getfixturevalue(f"{tables}_folder")
    assignments, (initial_clusters, centroids) = to_pandas_by_customer(
        customers.kmeans_warm_start(spark, folder)
    ), run_warm_start_kmeans(folder)
    assert list(assignments.start_cluster) == list(initial_clusters)
    assert_assigned_to_nearest_centre(
        assignments, get_scaled_features(folder), centroids
    )


def test_new_customers_are_assigned_using_model_fitted_on_existing_customers(
    spark, medium_folder
):
    new_customers_sql = f"""SELECT * FROM {shared_sql.customer_features(shared_sql.with_date_features(shared_sql.LATEST_VERSIONS))}
        ANTI JOIN order_lines USING (customer_id)"""
    existing, new = (
        run_sql(statement, medium_folder)
        .to_pandas()
        .set_index(KEYS)
        .sort_index()
        .astype(float)
        for statement in (customers_sql.CUSTOMER_FEATURES, new_customers_sql)
    )
    q1 = existing.quantile(0.25)
    q3 = existing.quantile(0.75)
    existing, new = (
        pdf.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), axis=1)
        for pdf in (existing, new)
    )
    assignments = to_pandas_by_customer(
        customers.assign_new_customers(spark, medium_folder)
    )
    assert_assigned_to_nearest_centre(
        assignments,
        (new - existing.mean()) / existing.std(ddof=0),
        run_warm_start_kmeans(medium_folder)[1],
    )


def test_job_rejects_missing_columns_and_too_few_customers(spark, lines, tmp_path):
    with pytest.raises(ValueError, match="segment, discount"):
        segmentation.run_segmentation(
            spark, lines.drop("segment", "discount"), str(tmp_path)
        )
    two_customers = make_lines(spark, {}, {"customer_id": "C2", "sales": 1.0})
    with pytest.raises(ValueError, match="too few"):
        segmentation.run_segmentation(spark, two_customers, str(tmp_path))
