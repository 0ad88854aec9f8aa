"""Shared runner for Structured Streaming jobs."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from threading import Thread

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from policymart import storage
from policymart.scratch import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer, and a reader for the stored ``result``.

    Tables and checkpoints are both stored in ``folder``. A job recreated with the same folder
    resumes from the last checkpoint. ``poll`` discovers input that Spark would not find itself.
    """

    stream: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    folder: str
    poll: Callable[[], None] | None = None

    def start(self, every: str = "1 hour") -> StreamingQuery:
        """Run the query in the background until stopped, with ``every`` as the trigger interval."""
        if self.poll:
            self.poll()
        query = self._writer().trigger(processingTime=every).start()
        if self.poll:
            trigger = (
                self.stream.sparkSession._jvm.org.apache.spark.sql.streaming.Trigger
            )
            interval_seconds = max(trigger.ProcessingTime(every).intervalMs() / 1000, 1)
            Thread(
                target=self._keep_polling, args=(query, interval_seconds), daemon=True
            ).start()
        return query

    def catch_up(self) -> None:
        """Process all available input in micro-batches, then stop."""
        if self.poll:
            self.poll()
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def _keep_polling(self, query: StreamingQuery, interval_seconds: float) -> None:
        """Poll twice per trigger interval, so input discovery lags by at most half an interval."""
        time.sleep(interval_seconds / 2)
        while query.isActive:
            try:
                self.poll()
            except Exception:
                log.exception(
                    "Could not look for new input; trying again in %g s",
                    interval_seconds / 2,
                )
            time.sleep(interval_seconds / 2)

    def _writer(self) -> DataStreamWriter:
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", storage.join_path(self.folder, "progress"))
            .foreachBatch(scratch_scope()(self.write_batch))
        )
