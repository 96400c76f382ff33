"""Exactly-once streaming sink for the warehouse."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymart.session import STREAM_DEFAULTS, while_set
from tallymart.sources.warehouse import Version, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    output_mode: str,
    stage_batch: Callable[[DataFrame], Mapping[str, Version]],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that stages each micro-batch with ``stage_batch`` and commits it atomically with its batch ID.

    The query runs every ``trigger_interval``, or processes all available data and stops if none is given.
    Its checkpoint is stored in the warehouse, so a restart resumes where it left off.
    """
    last_batch_key = f"last_batch_of_{name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.marks.get(last_batch_key, -1):
            warehouse.commit(stage_batch(batch_df), {last_batch_key: batch_id})
        else:
            # This batch is already committed, but it must still be consumed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with while_set(stream_df.sparkSession, STREAM_DEFAULTS):
        return writer.foreachBatch(write_batch).start()
