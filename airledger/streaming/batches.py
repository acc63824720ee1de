"""Exactly-once micro-batch processing into warehouse tables.

Late rows must never be dropped, so there is no watermark and state is retained as long as the
data. State is therefore stored in warehouse tables, where a batch reads only the months it
affects, rather than in Spark's state store, which would have to retain every key indefinitely.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.sources.versioned import Table


class MicroBatch(NamedTuple):
    """A micro-batch of a named stream. Spark replays an unfinished batch after a restart."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def mark(self) -> dict[str, int]:
        """The progress marker to commit atomically with this batch's changes to a table."""
        return {self.stream: self.number}

    def is_in(self, table: Table) -> bool:
        return table.marks.get(self.stream, -1) >= self.number


def start(
    source: DataFrame | Table,
    table: Table,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls `process_batch` per batch, checkpointing under the path of `table`.

    `source` is a streaming DataFrame or a versioned table, in which case each batch contains the
    rows written by new versions. With a trigger interval such as '5 minutes' in `every`, the query
    runs until stopped; otherwise it stops once all available data is processed. In both cases it
    resumes from the last checkpoint.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    stream_name = table.path.rsplit("/", 1)[-1]
    is_versioned = isinstance(source, Table)

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_versioned:
            batch_df = source.added_in([row.version for row in batch_df.collect()])
        process_batch(MicroBatch(stream_name, batch_id, batch_df))

    return (
        (source.version_stream() if is_versioned else source)
        .writeStream.foreachBatch(dispatch_batch)
        .option("checkpointLocation", f"{table.path}/stream")
        .trigger(**trigger)
        .start()
    )
