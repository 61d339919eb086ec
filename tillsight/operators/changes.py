"""Process a change data capture (CDC) feed in which each record is a full new version of a row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import LookupTable
from tillsight.schema import VERSION_COLUMNS


def get_latest_versions(changes_df: DataFrame) -> DataFrame:
    """Deduplicate by ``row_id``, keeping the record with the greatest ``changed_at``, then ``feed_id``.

    This uses an aggregation, so rows with many versions are reduced before the shuffle.
    """
    latest = F.max_by(F.struct(*changes_df.columns), F.struct(*VERSION_COLUMNS))
    return changes_df.groupBy("row_id").agg(latest.alias("message")).select("message.*")


def get_versions_to_upsert(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the latest change per row, excluding late-arriving changes older than the stored version.

    Target rows without a ``changed_at`` are treated as older than any change.
    """
    latest_df = get_latest_versions(changes_df)
    if not set(VERSION_COLUMNS) <= set(target_df.columns):
        return latest_df
    version = F.struct(*VERSION_COLUMNS)
    stored_versions_df = target_df.filter(F.col("changed_at").isNotNull()).select(
        "row_id", version.alias("_stored")
    )
    matched_df = LookupTable(
        changes_df.select("row_id").distinct(), ["row_id"]
    ).matching(stored_versions_df)
    is_stale = F.coalesce(version < F.col("_stored"), F.lit(False))
    return (
        latest_df.join(matched_df, "row_id", "left")
        .filter(~is_stale)
        .select(*changes_df.columns)
    )
