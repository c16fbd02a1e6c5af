"""Base class for streaming jobs."""

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from outskirts.sources.replay import replay
from outskirts.sources.scratch import scratch_scope
from outskirts.sources.session import default_settings
from outskirts.streaming.state import STATE_STORE_CONFIG

_POLL_SECONDS = 1
_start_lock = threading.Lock()


class StreamJob(ABC):
    """A job that updates its tables once per micro-batch.

    State that grows with the stream belongs in `prepare`. `update` reads the table snapshots preceding
    its batch id and writes with that id as the version (see `sources.tables`). This gives exactly-once
    results when Spark retries a batch after a restart.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query, backed by Spark's state store."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def finished(self) -> bool:
        """Return whether the result is final, so that further input cannot change it."""
        return False

    def sufficient(self) -> bool:
        """Return whether there is enough input for a full result, even if more input could still extend it."""
        return self.finished()

    def _side_by_side(self, *steps: Callable[[], object]) -> None:
        """Run a batch's independent steps concurrently. Run sequentially, each would leave most cores idle."""
        with ThreadPoolExecutor(len(steps)) as pool:
            with_query_context = inheritable_thread_target(self.spark)
            for future in [
                pool.submit(copy_context().run, with_query_context(step))
                for step in steps
            ]:
                future.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.update(batch_df, batch_id)

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job in the background, using the given trigger or the default micro-batch trigger."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        # A query copies the session config when it starts.
        with _start_lock, default_settings(stream_df.sparkSession, STATE_STORE_CONFIG):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all currently available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self

    def backfill(self, history_df: DataFrame, order_col: str, batches: int = 3) -> Self:
        """Replay historical data as a stream, ordered by `order_col`."""
        for stream_df in replay(history_df, order_col, batches):
            if self.catch_up(stream_df).finished():
                break
        return self

    def run_until_finished(self, stream_df: DataFrame, timeout: float) -> Self:
        """Consume a live stream until the job finishes or `timeout` seconds elapse.

        Raises `TimeoutError` if the input is not sufficient by then.
        """
        deadline = time.monotonic() + timeout
        query = self.start(stream_df)
        try:
            while (
                not query.awaitTermination(_POLL_SECONDS)
                and not self.finished()
                and time.monotonic() < deadline
            ):
                pass
        finally:
            query.stop()
        if not self.finished() and self.sufficient():
            # Stopping the query may have interrupted a batch, leaving some tables one version ahead of the others.
            self.catch_up(stream_df)
        if not self.sufficient():
            raise TimeoutError(
                f"the stream did not bring enough input within {timeout} seconds"
            )
        return self
