"""Base class and helpers for streaming jobs: file source, checkpointing, and exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import defaults
from tallyhouse.sources.batch_tables import BatchTable
from tallyhouse.sources.scratch import cached

# Arbitrarily late data must be processed, so there are no watermarks and state is never evicted. RocksDB keeps state
# on disk, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1000


class StreamingJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in ``folder``.

    On restart, Spark retries the unfinished micro-batch with the same ID. Table writes are idempotent per batch
    number, so no rows are lost or duplicated. Batch number 0 is reserved for a table's initial load.
    """

    source_schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. Joins belong in :meth:`condense`, where a batch's hot keys can be found."""
        return stream_df

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a transformed micro-batch to the data :meth:`store` needs. Only this result is cached."""
        return batch_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        """Update the job's tables with one micro-batch returned by :meth:`condense`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored result."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on any stream matching :attr:`source_schema`. The trigger defaults to ``availableNow``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
            .trigger(**(trigger or {"availableNow": True}))
        )
        partition_config = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with defaults(self.spark, STATE_STORE_CONFIG | partition_config):
            return writer.start()

    def catch_up(self, input_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Resume from the checkpoint, process the new Parquet files in ``input_dir``, and stop."""
        reader = self.spark.readStream.schema(self.source_schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        self.start(reader.parquet(input_dir)).awaitTermination()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Append archived batches to the job's input directory, run the job after each, and return its result."""
        input_dir = f"{self.folder}/inbox"
        for batch_df in batches:
            batch_df.write.mode("append").parquet(input_dir)
            self.catch_up(input_dir)
        return self.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.condense(batch_df)) as condensed_df:
            # State only advances when a batch is fully evaluated, so force this even if its output is already stored.
            condensed_df.count()
            self.store(condensed_df, batch_id + 1)


def deduplicate_updates(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a change feed by ``update_id``, regardless of how often or how late an update is redelivered."""
    return deduplicate_within_batches(stream_df).dropDuplicates(["update_id"])


def deduplicate_within_batches(stream_df: DataFrame) -> DataFrame:
    """Deduplicate updates within each Arrow batch.

    Streaming deduplication has no map-side step, so all duplicates of an update would otherwise shuffle to one task.
    """

    def is_first_occurrence(update_ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(update_ids), bool)
        mask[
            np.unique(update_ids.to_numpy(zero_copy_only=False), return_index=True)[1]
        ] = True
        return pa.array(mask)

    return stream_df.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()("update_id")
    )


def update_running_max(
    max_table: BatchTable, batch_number: int, batch_df: DataFrame
) -> None:
    """Merge a batch into a single-row table that holds the running maximum of each column."""
    columns = max_table.schema.names
    candidates = max_table.read(before=batch_number).union(batch_df.select(*columns))
    max_table.replace(
        batch_number, candidates.agg(*[F.max(name).alias(name) for name in columns])
    )
