"""Native Spark column expressions for scans that run without Python UDFs."""

import json
from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row.

    Inside a lambda, Spark would otherwise re-evaluate it at every reference.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def literal_array(numbers: Sequence[float], schema: str) -> Column:
    """Build an array of one or more numbers that Spark constant-folds into a literal.

    Using ``lit`` would add one plan node per element.
    """
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(schema)


def literal_table(spark: SparkSession, rows: Sequence[dict], fields: str) -> DataFrame:
    """Build a small DataFrame from a JSON literal so that it is evaluated entirely in the JVM."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>"))
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array (e.g. cumulative sum or maximum) in O(log n) passes."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2, step).cast("int")),
            array,
            scan_step,
        )

    return bind_once(values, scan)


def regexp_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return ``(start, end, value)`` of ``group`` for each leftmost, non-overlapping match.

    Offsets are in code points, and ``match_start`` is the offset of the full match. The pattern must not match the
    empty string, and the group must end where the match ends.
    """

    def build_span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        start_cols = (end - F.length(match)).alias("match_start"), (
            end - F.length(value)
        ).alias("start")
        return F.struct(*start_cols, end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_offsets = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, end_offsets, build_span)
        ).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
