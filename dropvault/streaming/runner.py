"""A streaming file source for landed rows and a helper for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dropvault.session import Columns, to_ddl
from dropvault.sources.warehouse import Warehouse
from dropvault.storage import Folder


class Inbox:
    """A streaming source folder that receives landed rows as Parquet files with the given schema."""

    def __init__(self, folder: Folder, columns: Columns):
        self.folder = folder
        self.columns = columns

    def send(self, df: DataFrame) -> None:
        """Append landed rows to the inbox."""
        df.select(*self.columns).write.mode("append").parquet(self.folder.path)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Read the inbox as a stream, oldest file first, with at most ``max_files`` files per micro-batch."""
        reader = self.folder.spark.readStream.schema(to_ddl(self.columns))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(self.folder.path)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch, resuming from the warehouse checkpoint stored under ``name``.

    The callback's second argument is the batch name. Names sort in batch order and are stable across retries.
    ``every`` is the trigger interval, such as '1 minute'. If omitted, the query processes all available input
    and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_progress(name))
        .foreachBatch(
            lambda batch_df, batch_id: apply_batch(batch_df, f"{name}-{batch_id:012d}")
        )
        .trigger(**trigger)
        .start()
    )
