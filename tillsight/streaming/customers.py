"""Incrementally update customer features from a stream of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.schema import CUSTOMER_KEYS
from tillsight.segments.customers import (
    select_customer_lines,
    aggregate_customer_totals,
    finalize_features,
)
from tillsight.sources import files
from tillsight.sources.stored_table import StoredTable
from tillsight.streaming.running import deduplicate_stream, start_foreach_batch

CUSTOMER_FEATURES_TABLE = "customer_features"


def start_customer_features(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain features over all lines received so far in the ``StoredTable`` ``<output>/customer_features``.

    The state store holds a few sums per customer and one key per order rather than a set of orders per customer,
    so high-volume accounts do not cause task skew. Customers who do not qualify are deleted from the table, but
    their state is retained, so their features cover their full history if they qualify again.
    """
    valid_lines_df = select_customer_lines(lines)
    order_keys = [*CUSTOMER_KEYS, "order_id"]
    new_orders_df = deduplicate_stream(
        valid_lines_df.select(*order_keys).dropna(), order_keys
    )
    events_df = valid_lines_df.drop("order_id").unionByName(
        new_orders_df, allowMissingColumns=True
    )
    totals_df = aggregate_customer_totals(events_df, order_count=F.count("order_id"))

    spark = lines.sparkSession
    table = StoredTable(spark, files.join(output, CUSTOMER_FEATURES_TABLE))
    table.create_if_absent(finalize_features(totals_df).schema, CUSTOMER_KEYS)

    def upsert_features(batch_df: DataFrame, _: int) -> None:
        table.update(
            finalize_features(batch_df), touched=batch_df.select(*CUSTOMER_KEYS)
        )

    return start_foreach_batch(totals_df, output, upsert_features, interval)
