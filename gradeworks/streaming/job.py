"""Shared streaming utilities: the file source, deduplication, and a base class that starts and resumes queries."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gradeworks.session import default_settings
from gradeworks.sources.batches import DEFAULT_BUCKETS, BatchLog
from gradeworks.storage import is_file, join

_STATE_STORE = "spark.sql.streaming.stateStore"
# Keys never expire, so keep state off-heap in RocksDB and checkpoint only each micro-batch's changes.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream.

    A backlog is split into several micro-batches, so an interruption loses only the work on the current one.
    """
    if is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, file_name = posixpath.split(path)
        path = join(parent_dir, f"{{{file_name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, no matter how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to the same task. Each Arrow batch is
    therefore deduplicated before the shuffle, so that a hot key does not overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


class StreamJob(ABC):
    """Base class for jobs that transform a stream and write each micro-batch to tables under ``folder``.

    Mutable tables are split into at most ``n_buckets`` buckets, and a batch rewrites only the affected ones.
    """

    n_buckets = DEFAULT_BUCKETS

    def __init__(self, source: DataFrame, folder: str, n_buckets: int | None = None):
        self.spark = source.sparkSession
        self.folder = folder
        self.progress = join(folder, "progress")
        self.n_buckets = n_buckets or self.n_buckets
        self._changes = self.transform(source)

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Define the streaming transformation. Each output micro-batch contains the new or updated rows."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because an interrupted batch is replayed on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self._changes.writeStream.outputMode("update").foreachBatch(
            self.write_batch
        )
        writer = writer.option("checkpointLocation", self.progress)
        # A query copies the session config when it starts.
        with default_settings(self.spark, _STATE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def log(self, name: str, schema: StructType | str | None = None) -> BatchLog:
        """Return the job's append-only table ``name``. The schema defaults to that of the output micro-batches."""
        return BatchLog(
            self.spark, join(self.folder, name), schema or self._changes.schema
        )
