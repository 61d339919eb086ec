"""Incrementally refresh stored order lines and their aggregate tables from a change feed.

Each step is an atomic, idempotent update of a ``StoredTable``, so an interrupted run can safely be retried.
Stored lines are versioned, so feeds can be applied in any order.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.changes import get_versions_to_upsert
from tillsight.operators.columns import union_by_name
from tillsight.operators.joins import LookupTable
from tillsight.reports.totals import totals
from tillsight.runtime import materialize, run_concurrently
from tillsight.schema import CUSTOMER_KEYS
from tillsight.segments.customers import customer_features
from tillsight.sources import files
from tillsight.sources.journal import Journal
from tillsight.sources.stored_table import StoredTable


class MergeCounts(NamedTuple):
    """Counts of feed lines that were inserted or that replaced stored rows. Stale versions count as neither."""

    inserted: int
    replaced: int


def store_lines(lines: DataFrame, folder: str) -> StoredTable:
    """Store order lines as a merge target, adding null ``feed_id`` and ``changed_at`` version columns."""
    null_version_cols = {
        "feed_id": F.lit(None).cast("bigint"),
        "changed_at": F.lit(None).cast("timestamp_ntz"),
    }
    return StoredTable(lines.sparkSession, folder).create(
        lines.withColumns(null_version_cols), ["row_id"]
    )


def merge_feed(table: StoredTable, feed: DataFrame) -> MergeCounts:
    """Upsert the latest version of each line, replacing all rows with its ``row_id``, unless a newer one is stored.

    The merge counts are returned and also logged to the table's ``_merges`` folder.
    """
    target_df = table.read()
    upserts_df = _prepare_upserts(target_df, feed)
    upsert_ids = upserts_df.select("row_id")
    matched_ids = (
        LookupTable(upsert_ids, ["row_id"])
        .matching(target_df.select("row_id"))
        .distinct()
    )
    total, replaced, _ = run_concurrently(
        table.spark,
        [upsert_ids.count, matched_ids.count, partial(table.update, upserts_df)],
    )
    counts = MergeCounts(total - replaced, replaced)
    Journal(table.spark, files.join(table.folder, "_merges")).append(counts._asdict())
    return counts


@dataclass(frozen=True)
class AggregateTable:
    """An aggregate with at most one row per group of ``keys``. ``compute`` derives each row from its group alone."""

    keys: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]

    def store(self, lines: DataFrame, folder: str) -> StoredTable:
        return StoredTable(lines.sparkSession, folder).create(
            self.compute(lines), self.keys
        )

    def refresh(self, table: StoredTable, lines: DataFrame, feed: DataFrame) -> None:
        """See ``refresh_tables``."""
        refresh_tables({self: table}, lines, feed)


def refresh_tables(
    tables: Mapping[AggregateTable, StoredTable], lines: DataFrame, feed: DataFrame
) -> DataFrame:
    """Recompute and write only the groups affected by ``feed``, including groups that lines move out of.

    ``lines`` is the snapshot the tables were last computed from, before this feed. Groups are fully recomputed
    because a distinct count cannot be updated from the delta alone. Returns the line versions that were applied.
    """
    upserts_df = _prepare_upserts(lines, feed)
    changed_ids = LookupTable(upserts_df.select("row_id"), ["row_id"])
    group_keys = dict.fromkeys(key for aggregate in tables for key in aggregate.keys)
    affected_groups = materialize(
        union_by_name([changed_ids.matching(lines), upserts_df])
        .select(*group_keys)
        .distinct(),
        "groups",
    )
    merged_df = union_by_name([changed_ids.others(lines), upserts_df])

    def refresh_aggregate(aggregate: AggregateTable) -> None:
        affected_keys = affected_groups.select(*aggregate.keys).dropna().distinct()
        tables[aggregate].update(
            aggregate.compute(
                LookupTable(affected_keys, aggregate.keys).matching(merged_df)
            ),
            affected_keys,
        )

    run_concurrently(
        lines.sparkSession,
        [partial(refresh_aggregate, aggregate) for aggregate in tables],
    )
    return upserts_df


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line count, sales and profit by the stored ``year`` and ``month`` columns."""
    return totals(lines, ["year", "month"], ["line_count", "sales", "profit"])


MONTHLY_TOTALS = AggregateTable(("year", "month"), monthly_totals)
CUSTOMER_TABLE = AggregateTable(CUSTOMER_KEYS, customer_features)

_AGGREGATE_TABLES = {
    "monthly_totals": MONTHLY_TOTALS,
    "customer_features": CUSTOMER_TABLE,
}


def build_store(lines: DataFrame, folder: str) -> None:
    """Create the ``lines``, ``monthly_totals`` and ``customer_features`` tables in ``folder`` for ``apply_feed``."""
    stored_df = store_lines(lines, files.join(folder, "lines")).read()
    for name, aggregate in _AGGREGATE_TABLES.items():
        aggregate.store(stored_df, files.join(folder, name))


def apply_feed(feed: DataFrame, folder: str) -> MergeCounts:
    """Apply a change feed to all tables in a folder created by ``build_store``.

    The lines table is merged last so that a retry can still find the groups that changed lines previously belonged to.
    """
    spark = feed.sparkSession
    lines_table = StoredTable(spark, files.join(folder, "lines"))
    tables = {
        aggregate: StoredTable(spark, files.join(folder, name))
        for name, aggregate in _AGGREGATE_TABLES.items()
    }
    return merge_feed(lines_table, refresh_tables(tables, lines_table.read(), feed))


def _prepare_upserts(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the versions to upsert, aligned to the schema of ``lines``. Columns missing from the feed are null."""
    return materialize(
        union_by_name([lines.limit(0), get_versions_to_upsert(lines, feed)]).to(
            lines.schema.toNullable()
        ),
        "versions",
    )
