"""Streaming ingest: load each export file once as it arrives.

The file listing is read as a stream; each micro-batch runs the batch ingest
(``sources.ingest.run_ingest``) over its new files with the batch id as run
id. The stream checkpoint records which files were handed out, the load
record which were written: a replayed batch rewrites its own run folders,
and files already recorded are skipped, so a restart never loads a file
twice. Unreadable files are recorded as rejected and never retried.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from branchlens.sources.ingest import run_ingest


def start_ingest_stream(
    listing_stream: DataFrame, state_dir: str, folder: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest of a streaming listing (path, time, length, content)."""
    def load(batch: DataFrame, batch_id: int) -> None:
        run_ingest(batch.sparkSession, batch, state_dir, folder, run_id=f"b{batch_id:010d}")

    writer = (
        listing_stream.writeStream
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(load)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
