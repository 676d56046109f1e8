"""Base class for streaming jobs: startup, checkpoint recovery, and backfill from a static table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast import workspace
from tillcast.sources.partitioned_table import BUCKETS, PartitionedTable
from tillcast.sources.tables import ORDER_LINES, Table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _create_stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Create a session with the config of ``spark`` and ``state_partitions`` state stores (RocksDB by default)."""
    session = spark.newSession()
    for key, value in {
        **_STATE_STORE_SETTINGS,
        **spark.conf.getAll,
        _SHUFFLE_PARTITIONS_KEY: state_partitions,
    }.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def _inherit_shuffle_settings(
    spark: SparkSession, batch_session: SparkSession
) -> Iterator[None]:
    """Temporarily apply the shuffle partition and AQE settings of ``spark`` to ``batch_session``.

    This is safe because a micro-batch's stateful operators are planned before ``foreachBatch`` receives it.
    """
    original_conf = {
        key: batch_session.conf.get(key)
        for key in (_SHUFFLE_PARTITIONS_KEY, "spark.sql.adaptive.enabled")
    }
    for key in original_conf:
        batch_session.conf.set(key, spark.conf.get(key))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            batch_session.conf.set(key, value)


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and tables under ``folder`` and resumes from them on restart.

    Spark retries an incomplete micro-batch with the same batch ID, and tables skip IDs they have already committed.
    Together these give exactly-once semantics.

    State and tables not partitioned by month are split into ``num_partitions`` partitions. This count is fixed when the
    folder is first used, so size it for the expected data growth.
    """

    source: ClassVar[Table] = ORDER_LINES
    arrival: ClassVar[str] = "loaded_at"

    def __init__(self, spark: SparkSession, folder: str, num_partitions: int = BUCKETS):
        self.spark = spark
        self.folder = folder
        self.partitions = num_partitions
        self._tables: list[PartitionedTable] = []

    @abstractmethod
    def totals(self, stream_df: DataFrame) -> DataFrame:
        """Define the stateful aggregation over the source stream."""

    def side_outputs(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        """Return additional streams to append to Parquet sinks, keyed by output directory name."""
        return {}

    @abstractmethod
    def absorb(self, updates_df: DataFrame, batch_id: str) -> None:
        """Apply a micro-batch's updated aggregates to the tables. Must be safe to retry after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, inbox: str, files_per_batch: int | None = None, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start streaming Parquet files from ``inbox``, using any trigger that ``writeStream`` accepts."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        session = _create_stream_session(self.spark, self.partitions)
        stream_df = self.source.read_stream(
            session, inbox, recursiveFileLookup="true", **options
        )

        def process_batch(updates_df: DataFrame, batch_id: int) -> None:
            # Spark commits state only when a batch is fully evaluated, so materialize even a replayed batch.
            updates_df = workspace.materialize(updates_df)
            with _inherit_shuffle_settings(self.spark, updates_df.sparkSession):
                for table in self._tables:
                    table.recover()
                self.absorb(updates_df, str(batch_id))

        writers = {
            "tables": self.totals(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        }
        for name, output_df in self.side_outputs(stream_df).items():
            writers[name] = output_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )

        def start_query(name: str, writer: DataStreamWriter) -> StreamingQuery:
            writer = writer.trigger(**trigger) if trigger else writer
            return writer.start(checkpointLocation=f"{self.folder}/checkpoints/{name}")

        return [start_query(name, writer) for name, writer in writers.items()]

    def catch_up(self, inbox: str, files_per_batch: int | None = None) -> None:
        """Process the files currently available in ``inbox``, then stop."""
        queries = self.start(inbox, files_per_batch, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def backfill(self, df: DataFrame, deliveries: int = 3) -> DataFrame:
        """Replay a static table through the job in arrival order and return the result.

        The input is split into equal arrival-time intervals. Each is published atomically to the job's inbox as a
        numbered delivery, then processed by resuming the stream from its checkpoint. A restarted backfill skips
        existing deliveries. A different row count, time range or delivery count is rejected to prevent double counting.
        """
        inbox = f"{self.folder}/inbox"
        arrival_time = F.col(self.arrival)
        min_arrival, max_arrival, row_count = df.agg(
            F.min(arrival_time), F.max(arrival_time), F.count("*")
        ).first()
        if min_arrival is None:
            return self.result()
        plan = f"{row_count} rows from {min_arrival} to {max_arrival} in {deliveries} deliveries"
        plan_file = f"{self.folder}/backfill.txt"
        if not workspace.exists(self.spark, plan_file):
            workspace.publish_file(self.spark, plan_file, plan.encode())
        if (
            existing_plan := workspace.read_file(self.spark, plan_file).decode()
        ) != plan:
            raise ValueError(
                f"{self.folder} holds a backfill of {existing_plan}, not of {plan}"
            )

        start_times = [
            min_arrival + (max_arrival - min_arrival) * index / deliveries
            for index in range(deliveries)
        ]
        start_filters = [
            arrival_time >= F.lit(start.isoformat(" ")).cast("timestamp_ntz")
            for start in start_times
        ]
        for index, (at_or_after_start, at_or_after_end) in enumerate(
            pairwise([*start_filters, F.lit(False)])
        ):
            if not workspace.exists(self.spark, path := f"{inbox}/delivery-{index}"):
                df.filter(at_or_after_start & ~at_or_after_end).write.parquet(
                    staging_path := workspace.make_staging_path(path)
                )
                workspace.publish(self.spark, staging_path, path)
            self.catch_up(inbox)
        return self.result()

    def _table(
        self, name: str, schema: str, *keys: str, month: str | None = None
    ) -> PartitionedTable:
        self._tables.append(
            PartitionedTable(
                self.spark,
                f"{self.folder}/{name}",
                schema,
                keys,
                month,
                self.partitions,
            )
        )
        return self._tables[-1]
