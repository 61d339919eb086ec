"""Aggregate order lines into the nine features used for customer segmentation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import all_not_null
from tillsight.functions.numbers import mean, total
from tillsight.operators.columns import drop_non_finite, with_ratios, require_columns
from tillsight.operators.dates import coerce_dates, shipping_days
from tillsight.schema import CUSTOMER_KEYS, DATE_COLUMNS, ESSENTIAL_COLUMNS

CUSTOMER_FEATURES = (
    "total_sales",
    "total_profit",
    "total_quantity",
    "avg_discount",
    "avg_shipping_days",
    "order_count",
    "sales_per_order",
    "profit_per_order",
    "profit_margin",
)


def customer_features(lines: DataFrame) -> DataFrame:
    """Compute ``CUSTOMER_FEATURES``, returning one row per customer id, name and segment.

    Shipping days are derived from the dates and default to 0 if the source lacks either date column. Customers
    with a missing or infinite feature, such as the margin on zero sales, are dropped. The first shuffle is by
    customer and order, which avoids skew when one account holds a large share of all lines.
    """
    return finalize_features(
        aggregate_customer_totals(
            select_customer_lines(lines), F.count_distinct("order_id")
        )
    )


def select_customer_lines(lines: DataFrame) -> DataFrame:
    """Select the feature input columns from lines with non-null customer keys. Supports streaming input."""
    shipping_df = shipping_days(
        coerce_dates(require_columns(lines, ESSENTIAL_COLUMNS), DATE_COLUMNS), default=0
    )
    return shipping_df.filter(all_not_null(CUSTOMER_KEYS)).select(
        *ESSENTIAL_COLUMNS, "days_to_ship"
    )


def aggregate_customer_totals(lines: DataFrame, order_count: Column) -> DataFrame:
    """Aggregate ``select_customer_lines`` output per customer, using the ``order_count`` expression to count orders."""
    return lines.groupBy(*CUSTOMER_KEYS).agg(
        total("sales").alias("total_sales"),
        total("profit").alias("total_profit"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
        mean("discount").alias("avg_discount"),
        F.avg("days_to_ship").alias("avg_shipping_days"),
        order_count.alias("order_count"),
    )


def finalize_features(totals_df: DataFrame) -> DataFrame:
    """Add the three ratios to ``aggregate_customer_totals`` output and drop rows with missing or infinite features."""
    ratios = {
        "sales_per_order": ("total_sales", "order_count"),
        "profit_per_order": ("total_profit", "order_count"),
        "profit_margin": ("total_profit", "total_sales"),
    }
    return drop_non_finite(with_ratios(totals_df, ratios))
