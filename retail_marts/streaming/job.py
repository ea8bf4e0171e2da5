"""Base classes for Structured Streaming jobs."""

from __future__ import annotations

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retail_marts.sources.keyed_table import KeyedTable
from retail_marts.sources.paths import SharedPath

_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming query with a directory for its checkpoint and tables. Reuse the directory to resume."""

    source_table: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = SharedPath(spark, folder)

    def query_id(self) -> str:
        """Return the unique query ID, which is stable across restarts. Only available after the first start."""
        return json.loads((self.folder / "_checkpoint" / "metadata").read_text())["id"]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of `prepare` output to the tables. May be retried until `is_stored` is true."""

    @abstractmethod
    def is_stored(self, batch_id: int) -> bool:
        """Return whether `store` has committed its final write for the micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as `processingTime="1 minute"`, or with Spark's default trigger."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.folder / "_checkpoint"))
            .foreachBatch(self._store_once)
        )
        with _use_local_state_partitions(stream_df.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the `result`."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_stored(batch_id):
            # The state store only advances if the batch is evaluated, even when its output is not needed.
            batch_df.write.format("noop").mode("append").save()
        else:
            # A small batch may span many date partitions, which a single coalesced task would write sequentially.
            # The batch uses a cloned session, so this setting only affects this query.
            batch_df.sparkSession.conf.set(
                "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
            )
            self.store(batch_df, batch_id)


class UpsertJob(StreamJob):
    """A streaming job whose result is a single keyed table. By default, each micro-batch is upserted unchanged."""

    columns: str
    keys: Sequence[str]
    day: str | None = None

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            self.folder / "table", self.columns, self.keys, self.day
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def is_stored(self, batch_id: int) -> bool:
        return batch_id <= self.table.last_batch()

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _use_local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, temporarily use one shuffle partition per core unless the count is explicitly configured.

    AQE cannot coalesce state store partitions, and each one writes files in every micro-batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    with _query_start_lock, ExitStack() as cleanup:
        if sc.master.startswith("local") and spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, sc.defaultParallelism)
            cleanup.callback(spark.conf.unset, conf_key)
        yield
