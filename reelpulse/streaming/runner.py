"""Start streaming queries with separate checkpoints and monitor them until they terminate."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelpulse import storage
from reelpulse.scratch import scratch_scope
from reelpulse.session import is_local, session_settings
from reelpulse.sinks import sequential_batch_name

logger = logging.getLogger(__name__)

# Takes a micro-batch and its name. A batch that is replayed after a failure has the same name.
BatchWriter = Callable[[DataFrame, str], None]

# Use one watermark to both close windows and drop late rows. Spark would otherwise drop rows by the
# previous batch's watermark, so whether a rating counts would depend on idle time between batches.
_REQUIRED_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

_PREFERRED_CONF = {
    # Sets and sketches in the state are small. By default Spark falls back to sorting at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "131072",
    # Avoid skew: otherwise all rows of a high-volume user would be shuffled to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a cluster, state may exceed executor memory.
_PREFERRED_CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a RocksDB lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, the default manager spawns several processes for every checkpoint file.
_PREFERRED_LOCAL_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_POLL_SECONDS = 1
_REPORT_SECONDS = 30

_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries, each with its own checkpoint directory under `checkpoint_root`.

    With `until_caught_up`, a query processes the available input and stops; otherwise it runs
    indefinitely. `after_batch` is called after each batch is written, before polling for new input.
    """

    checkpoint_root: str
    until_caught_up: bool = False
    after_batch: Callable[[], None] | None = None

    def __post_init__(self) -> None:
        if not self.checkpoint_root:
            raise ValueError("streaming jobs need a checkpoint folder")

    def folder(self, name: str) -> str:
        """Return the checkpoint directory of the named query."""
        return f"{self.checkpoint_root}/{name}"

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        output_mode: str,
        write_batch: BatchWriter,
        every_seconds: int = 0,
    ) -> StreamingQuery:
        """Pass each micro-batch to `write_batch`, back to back unless `every_seconds` is given."""
        query_name = self._identity(stream.sparkSession, name)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                write_batch(batch, sequential_batch_name(query_name, batch_id))
            if self.after_batch:
                self.after_batch()

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(stream.sparkSession, name, writer, every_seconds)

    def to_parquet(self, name: str, stream: DataFrame, path: str) -> StreamingQuery:
        """Append a stream to a Parquet directory, exactly once."""
        writer = stream.writeStream.format("parquet").option("path", path)
        return self._start(stream.sparkSession, name, writer, every_seconds=0)

    def _start(
        self,
        spark: SparkSession,
        name: str,
        writer: DataStreamWriter,
        every_seconds: int,
    ) -> StreamingQuery:
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every_seconds} seconds")
        writer = writer.queryName(self._identity(spark, name))
        # A query copies the session configuration when it starts.
        with _query_start_lock, session_settings(
            spark, _REQUIRED_CONF, _preferred_settings(spark)
        ):
            return writer.start(checkpointLocation=self.folder(name))

    def _identity(self, spark: SparkSession, name: str) -> str:
        """Return a stable query name per checkpoint, since a new checkpoint reuses batch IDs."""
        path = f"{self.folder(name)}/identity"
        return storage.get_or_create_value(
            spark, path, lambda: f"{name}-{uuid.uuid4().hex[:12]}"
        )


def skip_empty_batches(write_batch: BatchWriter) -> BatchWriter:
    """Wrap a writer to skip empty batches, the usual case while waiting for windows to close."""

    def write_if_not_empty(batch_df: DataFrame, batch: str) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                write_batch(batch_df, batch)
        finally:
            batch_df.unpersist()

    return write_if_not_empty


def get_late_input_counts(query: StreamingQuery) -> dict[int, int]:
    """Return the number of rows dropped by the watermark for each recent batch that dropped any.

    Spark counts after partial aggregation, so the unit is a group of ratings, not a rating.
    """
    dropped_counts = {
        progress.batchId: sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        for progress in query.recentProgress
        if progress.numInputRows
    }
    return {batch_id: count for batch_id, count in dropped_counts.items() if count}


def log_late_input(batch: str, group_count: int) -> None:
    """Log a warning that the named batch contained late ratings for closed windows."""
    query_name, _, batch_id = batch.rpartition("#")
    logger.warning(
        "%s dropped %d groups of late ratings in batch %s",
        query_name,
        group_count,
        batch_id,
    )


def await_termination(query: StreamingQuery) -> None:
    """Block until a self-terminating query finishes."""
    supervise([query], wait_for_all=True)


def supervise(queries: Sequence[StreamingQuery], *, wait_for_all: bool) -> None:
    """Block until any query terminates, or all do with `wait_for_all`, logging late input.

    A query failure is raised immediately. All queries are stopped on exit, whatever the cause.
    """
    last_logged_batch_ids = {query.id: -1 for query in queries}
    last_logged_at = time.monotonic()
    try:
        while True:
            active_queries = [query for query in queries if query.isActive]
            for query in queries:
                if (error := query.exception()) is not None:
                    raise error
            if not active_queries or (
                len(active_queries) < len(queries) and not wait_for_all
            ):
                return
            active_queries[0].awaitTermination(_POLL_SECONDS)
            if time.monotonic() - last_logged_at >= _REPORT_SECONDS:
                _log_new_late_input(queries, last_logged_batch_ids)
                last_logged_at = time.monotonic()
    finally:
        for query in queries:
            query.stop()
        _log_new_late_input(queries, last_logged_batch_ids)


def _log_new_late_input(
    queries: Sequence[StreamingQuery], last_logged_batch_ids: dict[str, int]
) -> None:
    for query in queries:
        for batch_id, group_count in get_late_input_counts(query).items():
            if batch_id > last_logged_batch_ids[query.id]:
                last_logged_batch_ids[query.id] = batch_id
                log_late_input(sequential_batch_name(query.name, batch_id), group_count)


def _preferred_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return _PREFERRED_CONF | _PREFERRED_CLUSTER_CONF
    # Use one shuffle partition per core: each has a state store, and AQE never coalesces them.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _PREFERRED_CONF | _PREFERRED_LOCAL_CONF | shuffle_conf
