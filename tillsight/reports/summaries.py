"""Sales and profit summaries by time, geography, product, customer, discount and shipping.

Order lines are not deduplicated, and string keys are matched exactly. Time-based summaries use the stored
``year`` and ``month`` columns.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.labels import year_month_label
from tillsight.functions.numbers import safe_divide
from tillsight.operators.columns import format_measures, with_ratios
from tillsight.operators.ranking import amount_sort_keys, with_row_number
from tillsight.reports.totals import (
    AMOUNT_MEASURES,
    DISCOUNT_BANDS,
    Lines,
    totals,
    totals_by_groupings,
)
from tillsight.runtime import create_small_table

OVERVIEW_MEASURES = (
    "sales",
    "profit",
    "quantity",
    "orders",
    "customers",
    "products",
    "loss_lines",
    "loss_total",
)
CUBE_DIMENSIONS = ("year", "region", "category", "segment")


def overview_kpis(lines: Lines) -> DataFrame:
    """Return a single row of grand totals, including the count and total of loss-making lines."""
    return totals(lines, [], OVERVIEW_MEASURES)


def overview_text(lines: Lines) -> DataFrame:
    """Format ``overview_kpis`` with thousands separators, two decimals for amounts and none for counts."""
    count_measures = [name for name in OVERVIEW_MEASURES if name not in AMOUNT_MEASURES]
    return format_measures(
        format_measures(overview_kpis(lines), AMOUNT_MEASURES), count_measures, digits=0
    )


def loss_lines(lines: DataFrame) -> DataFrame:
    """Filter to order lines with negative profit. Lines with a missing profit are excluded."""
    return lines.filter(F.col("profit") < 0)


def yearly_summary(lines: Lines) -> DataFrame:
    """Aggregate sales, profit, quantity and orders by year, in chronological order."""
    return totals(lines, ["year"], ["sales", "profit", "quantity", "orders"]).orderBy(
        "year"
    )


def monthly_summary(lines: Lines) -> DataFrame:
    """Aggregate sales and profit by month, in chronological order. Months with no lines are omitted."""
    monthly_totals = totals(lines, ["year", "month"], ["sales", "profit"])
    year_month = year_month_label("year", "month").alias("year_month")
    return monthly_totals.select(
        "year", "month", year_month, "sales", "profit"
    ).orderBy("year", "month")


def region_summary(lines: Lines) -> DataFrame:
    """Aggregate sales, profit, quantity, orders and customers by region, sorted by sales descending."""
    return _totals_sorted_by_sales(
        lines, "region", ["sales", "profit", "quantity", "orders", "customers"]
    )


def state_summary(lines: Lines) -> DataFrame:
    """Aggregate sales and profit by state or province, sorted by sales descending."""
    return _totals_sorted_by_sales(lines, "state_province", ["sales", "profit"])


def category_summary(lines: Lines, order_by: str = "sales") -> DataFrame:
    """Return category totals with their sales and profit ranks, sorted by the ``order_by`` rank."""
    category_totals = totals(
        lines, ["category"], ["sales", "profit", "quantity", "orders"]
    )
    for measure in ("sales", "profit"):
        category_totals = with_row_number(
            category_totals,
            amount_sort_keys(measure, "category"),
            f"{measure}_position",
        )
    return category_totals.orderBy(f"{order_by}_position")


def subcategory_summary(lines: Lines) -> DataFrame:
    """Aggregate sales, profit and quantity by sub-category, sorted by sales descending."""
    return _totals_sorted_by_sales(
        lines, "sub_category", ["sales", "profit", "quantity"]
    )


def product_summary(lines: Lines) -> DataFrame:
    """Aggregate sales and profit by product name. Products with the same name are grouped together."""
    return totals(lines, ["product_name"], ["sales", "profit"])


def segment_summary(lines: Lines) -> DataFrame:
    """Return totals, per-order and per-customer averages and margin by segment, sorted by sales descending."""
    segment_totals = _totals_sorted_by_sales(
        lines, "segment", ["sales", "profit", "quantity", "orders", "customers"]
    )
    return with_ratios(
        segment_totals,
        {
            "sales_per_order": ("sales", "orders"),
            "profit_per_order": ("profit", "orders"),
            "sales_per_customer": ("sales", "customers"),
            "profit_margin": ("profit", "sales"),
        },
    )


def customer_summary(lines: Lines) -> DataFrame:
    """Aggregate sales, profit and orders by customer name. Customers with the same name are grouped together."""
    return totals(lines, ["customer_name"], ["sales", "profit", "orders"])


def discount_level_summary(lines: Lines) -> DataFrame:
    """Aggregate profit by exact discount, ascending. ``line_count`` excludes lines with a missing profit."""
    discount_totals = totals(lines, ["discount"], ["sales", "profit", "profit_lines"])
    return discount_totals.select(
        "discount",
        _avg_profit(),
        F.col("profit").alias("total_profit"),
        "sales",
        _profit_line_count(),
    ).orderBy("discount")


def discount_band_summary(lines: Lines) -> DataFrame:
    """Aggregate sales and profit for all eight discount bands. Empty bands have zero totals and a null average."""
    band_totals = totals(
        lines, ["band_number"], ["sales", "profit", "orders", "profit_lines"]
    )
    all_bands = create_small_table(
        band_totals.sparkSession,
        enumerate(DISCOUNT_BANDS, 1),
        "band_number int, band string",
    )
    zero_filled_measures = {
        name: F.coalesce(name, F.lit(0)) for name in band_totals.columns[1:]
    }
    return (
        all_bands.join(F.broadcast(band_totals), "band_number", "left")
        .withColumns(zero_filled_measures)
        .select(
            "band_number",
            "band",
            "sales",
            "profit",
            _avg_profit(),
            "orders",
            _profit_line_count(),
        )
        .orderBy("band_number")
    )


def discount_loss_hotspots(lines: Lines) -> DataFrame:
    """Aggregate profit and losses by sub-category and discount band to identify unprofitable discounts."""
    measures = ["sales", "profit", "profit_lines", "loss_lines", "loss_total"]
    band_label = F.element_at(F.lit(list(DISCOUNT_BANDS)), F.col("band_number")).alias(
        "band"
    )
    return totals(lines, ["sub_category", "band_number"], measures).select(
        "sub_category",
        band_label,
        "sales",
        "profit",
        _profit_line_count(),
        "loss_lines",
        "loss_total",
    )


def ship_mode_summary(lines: Lines) -> DataFrame:
    """Return average stored shipping days per line, orders, sales and profit by ship mode, fastest first."""
    ship_mode_totals = totals(
        lines,
        ["ship_mode"],
        ["shipping_days", "shipping_lines", "orders", "sales", "profit"],
    )
    avg_shipping_days = safe_divide("shipping_days", "shipping_lines").alias(
        "avg_shipping_days"
    )
    return ship_mode_totals.select(
        "ship_mode", avg_shipping_days, "orders", "sales", "profit"
    ).orderBy(F.asc_nulls_last("avg_shipping_days"), "ship_mode")


def sales_cube(lines: Lines, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Compute totals and margin for every subset of ``dimensions``. A null dimension always means all values."""
    measures = ["sales", "profit", "quantity", "orders", "customers"]
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    cube = totals_by_groupings(lines, dict.fromkeys(grouping_sets, measures)).select(
        *dimensions, *measures
    )
    return with_ratios(cube, {"profit_margin": ("profit", "sales")})


def _totals_sorted_by_sales(
    lines: Lines, key: str, measures: Sequence[str]
) -> DataFrame:
    return totals(lines, [key], measures).orderBy(F.desc("sales"), key)


def _avg_profit() -> Column:
    return safe_divide("profit", "profit_lines").alias("avg_profit")


def _profit_line_count() -> Column:
    return F.col("profit_lines").alias("line_count")
