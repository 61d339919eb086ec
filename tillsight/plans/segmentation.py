"""Jobs that cluster customers into labelled value segments, refine the segments and assign new customers."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import kmeans
from tillsight.operators.ranking import preview
from tillsight.plans.job_io import (
    LineSource,
    build_input_quality_tables,
    load_lines,
    write_tables,
)
from tillsight.runtime import materialize_small, materialize, run_concurrently
from tillsight.schema import CUSTOMER_KEYS
from tillsight.segments import profiles
from tillsight.segments.customers import CUSTOMER_FEATURES, customer_features
from tillsight.segments.model import CustomerSpace, SegmentModel, capping_report
from tillsight.segments.search import DEFAULT_SEARCH, SearchSettings, Sweep, k_sweep
from tillsight.sources.journal import Journal

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class SegmentationResult:
    """Results of the k sweep, with the labelled customers and clusters from the best model."""

    sweep: Sweep
    customers: DataFrame
    clusters: DataFrame


def materialize_customer_features(lines: DataFrame) -> DataFrame:
    """Compute and materialize the customer features, since segmentation scans them many times."""
    return materialize(customer_features(lines), "customers")


def segment_customers(
    customers: DataFrame, cap_outliers: bool, settings: SearchSettings = DEFAULT_SEARCH
) -> SegmentationResult:
    """Select k by silhouette score and label the clusters. With capping, all results use the capped features."""
    sweep = k_sweep(customers, cap_outliers, settings)
    clustered = sweep.space.fences.cap(sweep.best.model.assign(customers)).drop(
        "squared_distance"
    )
    clusters = materialize_small(
        profiles.label_clusters(profiles.cluster_summary(clustered)), "clusters"
    )
    return SegmentationResult(
        sweep, profiles.label_customers(clustered, clusters), clusters
    )


def run_segmentation(
    spark: SparkSession,
    source: LineSource,
    output: str,
    cap_outliers: bool = False,
    settings: SearchSettings = DEFAULT_SEARCH,
) -> SegmentationResult:
    """Segment customers from raw order lines and write the tables to ``output`` as CSV, overwriting existing ones.

    Raises ``ValueError`` if required columns are missing (listing all of them) or there are too few customers.
    See ``load_lines`` for ``source``.
    """
    lines = load_lines(spark, source, output)
    customers = materialize_customer_features(lines)
    segment_task = partial(segment_customers, customers, cap_outliers, settings)
    result, _ = run_concurrently(
        spark,
        [
            segment_task,
            partial(write_tables, spark, output, build_input_quality_tables(lines)),
        ],
    )
    tables = {
        "customer_clusters": lambda: result.customers,
        "customers_preview": partial(
            preview, result.customers, PREVIEW_ROWS, CUSTOMER_KEYS
        ),
        "cluster_summary": lambda: result.clusters.orderBy("cluster"),
        "cluster_density": partial(profiles.cluster_density, result.customers),
        "evaluation_k": partial(result.sweep.table, spark),
        "metrics": partial(result.sweep.metrics, spark),
    }
    if cap_outliers:
        tables["capping_features"] = partial(
            capping_report, customers, result.sweep.space.fences
        )
    write_tables(spark, output, tables)
    return result


def run_segmentation_shift(
    spark: SparkSession,
    source: LineSource,
    output: str,
    settings: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Segment customers with and without capping, and return each customer's label from both runs.

    Writes the result as ``customers``, and the customer count for each pair of labels as ``transitions``.
    """
    customers = materialize_customer_features(load_lines(spark, source, output))
    tasks = [
        partial(segment_customers, customers, cap_outliers, settings)
        for cap_outliers in (False, True)
    ]
    raw_result, capped_result = run_concurrently(spark, tasks)
    shift_df = materialize(
        profiles.label_shift(raw_result.customers, capped_result.customers), "shift"
    )
    transitions = shift_df.groupBy("raw_description", "capped_description").agg(
        F.count("*").alias("customer_count")
    )
    write_tables(
        spark,
        output,
        {"customers": lambda: shift_df, "transitions": lambda: transitions},
    )
    return shift_df


def refine_segments(
    customers: DataFrame,
    init_cluster_col: str,
    model_folder: str,
    cap_outliers: bool = True,
    max_iterations: int = kmeans.MAX_ITERATIONS,
) -> SegmentModel:
    """Warm-start k-means from ``init_cluster_col`` and iterate until convergence, preserving the cluster IDs.

    The model is checkpointed after every iteration. If the latest checkpoint in ``model_folder`` is from an
    interrupted run, training resumes from it.
    """
    spark = customers.sparkSession
    last_iteration = (Journal(spark, model_folder).latest() or {}).get("stopped_after")
    if last_iteration is None:
        model = _init_model_from_groups(customers, init_cluster_col, cap_outliers)
        last_iteration = 1
    else:
        model = SegmentModel.load(spark, model_folder)

    points = model.space.points(customers)
    centres = np.array(list(model.centres.values()))
    iterations = kmeans.refine_centres(
        points, CUSTOMER_FEATURES, centres, max_iterations - last_iteration
    )
    for iteration, updated_centres in enumerate(iterations, start=last_iteration + 1):
        model = SegmentModel(
            model.space, dict(zip(model.centres, updated_centres.tolist()))
        )
        model.save(spark, model_folder, stopped_after=iteration)
    model.save(spark, model_folder)
    return model


def assign_new_customers(
    new_lines: DataFrame, known_lines: DataFrame, model_folder: str
) -> DataFrame:
    """Assign customers in ``new_lines`` whose ID is not in ``known_lines`` to the saved model's segments."""
    known_ids = known_lines.select("customer_id").distinct()
    new_customers = customer_features(new_lines).join(
        known_ids, "customer_id", "left_anti"
    )
    return SegmentModel.load(new_lines.sparkSession, model_folder).assign(new_customers)


def _init_model_from_groups(
    customers: DataFrame, init_cluster_col: str, cap_outliers: bool
) -> SegmentModel:
    space = CustomerSpace.fit(customers, cap_outliers)
    centres = kmeans.group_centres(
        space.points(customers), CUSTOMER_FEATURES, init_cluster_col
    )
    if not centres:
        raise ValueError("There are no grouped customers to start from")
    return SegmentModel(space, centres)
