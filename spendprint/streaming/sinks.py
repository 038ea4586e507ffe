"""Streaming table sinks with exactly-once semantics.

Each job stores its table and checkpoint under one directory. Restarting with the same directory
resumes from the checkpoint. No job sets a watermark, because late rows must always be counted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendprint.sources import files
from spendprint.sources.batch_tables import KeyedTable

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "5 minutes"}``.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a ``read`` callable that loads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_finished(self) -> DataFrame:
        """Wait for the query to terminate and return the output table. Raises if the query fails."""
        self.query.awaitTermination()
        return self.read()


def table_path(job_dir: str) -> str:
    """Return the path of the output table under ``job_dir``."""
    return files.join(job_dir, "table")


def append_rows(df: DataFrame, job_dir: str, trigger: Trigger) -> LiveTable:
    """Append a stream to a Parquet table."""
    query = (
        _build_stream_writer(df, job_dir, trigger)
        .format("parquet")
        .start(table_path(job_dir))
    )
    return LiveTable(
        query,
        lambda: df.sparkSession.read.schema(df.schema).parquet(table_path(job_dir)),
    )


def upsert_aggregates(
    agg_df: DataFrame, key_cols: Sequence[str], job_dir: str, trigger: Trigger
) -> LiveTable:
    """Upsert a streaming aggregation into a table, writing only the groups that changed."""
    table = KeyedTable(
        agg_df.sparkSession, table_path(job_dir), agg_df.schema, key_cols
    )

    def upsert_batch(batch_id: int, updates_df: DataFrame) -> None:
        if table.accepts(batch_id):
            table.upsert(batch_id, updates_df)
        else:
            # A replayed batch is already stored, but it must still be evaluated to advance the aggregation state.
            updates_df.write.format("noop").mode("append").save()

    return LiveTable(
        start_foreach_batch(agg_df, upsert_batch, job_dir, trigger), table.read
    )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[int, DataFrame], object],
    job_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, skipping batch IDs it has completed."""
    writer = _build_stream_writer(df, job_dir, trigger).outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_id, batch_df)
    ).start()


def _build_stream_writer(
    df: DataFrame, job_dir: str, trigger: Trigger
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", files.join(job_dir, "checkpoint")
    ).trigger(**trigger)
