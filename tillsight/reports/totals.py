"""Report measure definitions and their aggregation over one or more grouping sets.

Sums ignore missing values and default to 0. Distinct counts are exact. An order line with a null key is
excluded only from the grouping sets that use that key.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillsight.functions.columns import all_not_null, quote_identifier
from tillsight.functions.labels import bin_label
from tillsight.functions.numbers import nan_to_null, total
from tillsight.operators.columns import union_by_name
from tillsight.operators.distinct import MAX_GROUPS, count_distinct_in_groups
from tillsight.runtime import (
    materialize_small,
    choose_partition_count,
    run_concurrently,
    create_small_table,
)

# Discount bands exclude their lower edge and include their upper edge.
DISCOUNT_EDGES = (-0.001, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
DISCOUNT_BANDS = (
    "0-10%",
    "10-20%",
    "20-30%",
    "30-40%",
    "40-50%",
    "50-60%",
    "60-70%",
    "70-80%",
)

# Additive measures that are not source columns, mapped to their per-row SQL expressions.
_DERIVED_MEASURES = {
    "line_count": "1",
    "profit_lines": "int(profit is not null and not isnan(profit))",
    "loss_lines": "int(profit < 0)",
    "loss_total": "if(profit < 0, profit, null)",
    "shipping_lines": "int(shipping_days is not null)",
}
# Monetary measures. All other measures are integers.
AMOUNT_MEASURES = ("sales", "profit", "loss_total")
# Distinct-count measures, mapped to the column they count.
DISTINCT_COUNTS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}

_MIN_COPIES_PER_TASK = 100_000
_MAX_COPIES_PER_TASK = 2_000_000

Groupings = Mapping[tuple[str, ...], Sequence[str]]


@dataclass(frozen=True)
class Rollup:
    """A ``table`` pre-aggregated by multiple ``groupings``, which summaries accept in place of order lines."""

    table: DataFrame
    groupings: Groupings

    def computed(self) -> "Rollup":
        """Materialize the rollup so that multiple summaries can reuse it without recomputation."""
        return Rollup(materialize_small(self.table, "rollup"), self.groupings)

    def pick(self, groupings: Groupings) -> DataFrame:
        """Select a subset of the grouping sets and measures, in the ``totals_by_groupings`` output format."""
        for keys, measures in groupings.items():
            if not set(measures) <= set(self.groupings.get(keys, ())):
                raise ValueError(
                    f"The rollup does not hold {list(measures)} by {list(keys)}"
                )
        return _filter_by_groupings(self.table, groupings).select(
            "grouping",
            *_flatten_distinct(groupings),
            *_flatten_distinct(groupings.values()),
        )


Lines = DataFrame | Rollup


def grouping_name(keys: Sequence[str]) -> str:
    """Return the ``grouping`` column value that identifies a grouping set."""
    return ",".join(keys)


def aggregate(
    lines: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate ``measures`` over order lines by ``keys``. Unlike in ``totals``, null keys form their own group."""
    derived_df = lines.withColumns(
        {
            name: F.expr(_DERIVED_MEASURES[name])
            for name in measures
            if name in _DERIVED_MEASURES
        }
    )
    return derived_df.groupBy(*keys).agg(
        *(
            (
                F.count_distinct(DISTINCT_COUNTS[name]).alias(name)
                if name in DISTINCT_COUNTS
                else summed(name)
            )
            for name in measures
        )
    )


def summed(name: str) -> Column:
    """Return an aggregate expression that sums a measure, aliased to the measure's name."""
    return (
        total(name).alias(name)
        if name in AMOUNT_MEASURES
        else F.expr(f"coalesce(sum({name}), 0) as {name}")
    )


def totals(lines: Lines, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Aggregate ``measures`` by ``keys``. With no keys, return a single row even if the input is empty."""
    if isinstance(lines, Rollup):
        precomputed_df = lines.pick({tuple(keys): measures}).drop("grouping")
        return (
            precomputed_df
            if keys
            else merge_partial_totals(precomputed_df, keys, measures)
        )
    return aggregate(
        _with_grouping_keys(lines, keys).filter(all_not_null(keys)), keys, measures
    )


def merge_partial_totals(
    partial_totals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum partial aggregates of disjoint sets of order lines by ``keys``."""
    return partial_totals.groupBy(*keys).agg(*map(summed, measures))


def totals_by_groupings(lines: Lines, groupings: Groupings) -> DataFrame:
    """Aggregate each grouping set's measures. ``grouping`` identifies a row's set; keys outside it are null."""
    if isinstance(lines, Rollup):
        return lines.pick(groupings)
    sums = sums_by_groupings(lines, groupings)
    if DISTINCT_COUNTS.keys().isdisjoint(_flatten_distinct(groupings.values())):
        return Rollup(sums, groupings).pick(groupings)
    return add_distinct_counts(materialize_small(sums, "sums"), lines, groupings).pick(
        groupings
    )


def sums_by_groupings(lines: DataFrame, groupings: Groupings) -> DataFrame:
    """Compute ``line_count`` and the additive measures for all grouping sets in a single scan.

    SQL ``GROUPING SETS`` would replicate every input row once per set. Pre-aggregating to the finest
    grain means that only the aggregated rows are replicated.
    """
    keys = _flatten_distinct(groupings)
    additive_measures = [
        name
        for name in _flatten_distinct([["line_count"], *groupings.values()])
        if name not in DISTINCT_COUNTS
    ]
    preaggregated_df = aggregate(
        _with_grouping_keys(lines, keys), keys, additive_measures
    )
    return merge_partial_totals(
        _expand_groupings(preaggregated_df, list(groupings), additive_measures),
        ["grouping", *keys],
        additive_measures,
    )


def customer_and_product_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line count, sales and profit by product and by customer and region in one scan. Unused keys are null."""
    product_keys = ["product_id", "product_name"]
    customer_keys = ["customer_id", "customer_name", "segment", "region"]
    grouped = lines.groupingSets(
        [product_keys, customer_keys], *product_keys, *customer_keys
    )
    return grouped.agg(
        F.count("*").alias("line_count"), summed("sales"), summed("profit")
    )


def add_distinct_counts(
    sums: DataFrame,
    lines: DataFrame,
    groupings: Groupings,
    sources: Mapping[str, DataFrame] | None = None,
) -> Rollup:
    """Add each grouping set's distinct counts to the materialized output of ``sums_by_groupings``.

    ``sources`` optionally maps a distinct-count measure to a smaller table to scan instead of ``lines``.
    That table must contain the same key combinations.
    """
    sources = dict.fromkeys(DISTINCT_COUNTS, lines) | dict(sources or {})
    keys = _flatten_distinct(groupings)
    measures = _flatten_distinct([["line_count"], *groupings.values()])
    count_jobs = [
        partial(
            _distinct_count,
            sums,
            sources[name],
            name,
            [grouping for grouping in groupings if name in groupings[grouping]],
        )
        for name in measures
        if name in DISTINCT_COUNTS
    ]
    merged_df = merge_partial_totals(
        union_by_name([sums, *run_concurrently(lines.sparkSession, count_jobs)]),
        ["grouping", *keys],
        measures,
    )
    return Rollup(merged_df.filter(F.col("line_count") > 0), groupings)


def _expand_groupings(
    rows: DataFrame, groupings: Sequence[Sequence[str]], keep: Sequence[str]
) -> DataFrame:
    """Replicate each row once per grouping set whose keys are all non-null, setting the other keys to null."""
    grouping_names = [grouping_name(grouping) for grouping in groupings]
    exploded_df = rows.select(
        "*", F.posexplode(F.lit(grouping_names)).alias("_number", "grouping")
    )
    key_conditions = {
        key: f"_number in ({', '.join(str(i) for i, grouping in enumerate(groupings) if key in grouping)})"
        for key in _flatten_distinct(groupings)
    }
    has_null_key = (
        " or ".join(
            f"{is_used} and {quote_identifier(key)} is null"
            for key, is_used in key_conditions.items()
        )
        or "false"
    )
    masked_keys = (
        f"if({is_used}, {quote_identifier(key)}, null) as {quote_identifier(key)}"
        for key, is_used in key_conditions.items()
    )
    return exploded_df.filter(f"not ({has_null_key})").selectExpr(
        "grouping", *masked_keys, *keep
    )


def _distinct_count(
    sums: DataFrame, lines: DataFrame, name: str, groupings: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute one distinct count for each group in ``groupings``, using bitmasks for up to ``MAX_GROUPS`` groups."""
    id_column = DISTINCT_COUNTS[name]
    keys = _flatten_distinct(groupings)
    keyed_df = _with_grouping_keys(lines, keys)
    groups_df = _filter_by_groupings(sums, groupings).select("grouping", *keys)
    group_rows = groups_df.take(MAX_GROUPS + 1)
    if len(group_rows) > MAX_GROUPS:
        # Repartition by ID before expanding to bound per-task memory and avoid shuffling the expanded rows.
        (expanded_row_count,) = (
            _filter_by_groupings(sums, groupings).agg(F.sum("line_count")).first()
        )
        num_partitions = choose_partition_count(
            lines.sparkSession,
            expanded_row_count,
            _MIN_COPIES_PER_TASK,
            _MAX_COPIES_PER_TASK,
        )
        partitioned_df = (
            keyed_df.select(*_flatten_distinct([[id_column], keys]))
            .distinct()
            .repartition(num_partitions, id_column)
        )
        return aggregate(
            _expand_groupings(partitioned_df, groupings, [id_column]),
            ["grouping", *keys],
            [name],
        )

    groups = [
        {key: row[key] for key in keys if row[key] is not None} for row in group_rows
    ]
    rows = (
        (*row, count)
        for row, count in zip(
            group_rows, count_distinct_in_groups(keyed_df, id_column, groups)
        )
    )
    return create_small_table(
        lines.sparkSession,
        rows,
        StructType([*groups_df.schema, StructField(name, LongType())]),
    )


def _filter_by_groupings(
    table: DataFrame, groupings: Iterable[Sequence[str]]
) -> DataFrame:
    return table.filter(
        F.col("grouping").isin([grouping_name(keys) for keys in groupings])
    )


def _with_grouping_keys(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    if "band_number" in keys:
        lines = lines.withColumn(
            "band_number",
            bin_label("discount", DISCOUNT_EDGES, range(1, len(DISCOUNT_EDGES))),
        )
    if "discount" in keys:
        lines = lines.withColumn("discount", nan_to_null("discount"))
    return lines


def _flatten_distinct(groups: Iterable[Iterable[str]]) -> list[str]:
    return list(dict.fromkeys(chain.from_iterable(groups)))
