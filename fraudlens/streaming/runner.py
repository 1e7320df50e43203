"""Start streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fraudlens.sources import files
from fraudlens.sources.commits import WriterBatch

BatchHandler = Callable[[DataFrame, WriterBatch], None]


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    output_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler`` and checkpoints under ``output_dir``.

    With a ``trigger_interval``, such as ``"1 minute"``, the query runs until stopped; otherwise it stops after
    processing the available data. After a failure, Spark replays the last batch with the same ``WriterBatch``,
    so handlers must be idempotent. A new checkpoint restarts batch IDs at 0, so it counts as a new writer.
    """
    checkpoint_dir = f"{output_dir}/checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            WriterBatch(
                files.read_json(batch_df.sparkSession, f"{checkpoint_dir}/metadata")[
                    "id"
                ],
                batch_id,
            ),
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
