"""Upsert a stream of attribute versions into the attributes table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from billferry.operators.attributes import get_latest_versions
from billferry.sinks import Output
from billferry.sinks.output import KeyedTable
from billferry.streaming.inbox import start


def attributes_table(output: Output) -> KeyedTable:
    """Return the (uid, attr_code, line_id, field_value, versions) table written by :func:`start_attributes_stream`."""
    return output.keyed_table(
        "attributes", keys=["uid", "attr_code"], newest=["versions"]
    )


def start_attributes_stream(
    attribute_values: DataFrame, output: Output, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each attribute's latest value. Stale versions are counted but never overwrite it."""
    table = attributes_table(output)
    return start(
        get_latest_versions(attribute_values),
        lambda batch_df, _: table.upsert(batch_df),
        output,
        "attributes",
        trigger_interval,
    )
