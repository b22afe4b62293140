"""Plain Parquet tables with idempotent writes keyed by batch ID.

Replaying a batch after an interruption produces the same table, which gives exactly-once semantics when
writing from ``foreachBatch``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeworks.sources.parquet import use_concurrent_writers, write_parquet
from gradeworks.storage import exists, is_complete, join, list_names, create_small_table

BUCKET = "bucket"
# Buckets per table, unless overridden by the job. The count must not change during the table's lifetime.
DEFAULT_BUCKETS = 1024

_BATCH = "batch"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch to its partition and read it back."""
        return write_parquet(df, join(self.path, f"{_BATCH}={batch_id}"))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        if not list_names(self.spark, self.path):
            return create_small_table(self.spark, [], self.schema)
        df = self.spark.read.schema(_add_long_field(self.schema, _BATCH)).parquet(
            self.path
        )
        return (df if before is None else df.filter(F.col(_BATCH) < before)).drop(
            _BATCH
        )


@dataclass(frozen=True)
class VersionedTable:
    """A small table that is fully rewritten by each batch. A version becomes visible once its write completes."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def replace(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as the full table version for ``batch_id`` and read it back."""
        return write_parquet(df, self._folder(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one preceding batch ``before``."""
        if (batch_id := self.last(before)) is None:
            return create_small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id))

    def last(self, before: int | None = None) -> int | None:
        """Return the batch ID of the latest complete version, or None if there is none."""
        names = list_names(self.spark, self.path)
        batch_ids = (
            int(name.removeprefix("version-"))
            for name in names
            if name.startswith("version-")
        )
        candidate_ids = sorted(
            (batch for batch in batch_ids if before is None or batch < before),
            reverse=True,
        )
        return next(
            (
                batch
                for batch in candidate_ids
                if is_complete(self.spark, self._folder(batch))
            ),
            None,
        )

    def _folder(self, batch_id: int) -> str:
        return join(self.path, f"version-{batch_id}")


@dataclass(frozen=True)
class BucketedTables:
    """Tables under ``folder`` that are updated together and partitioned by the same key ``bucket`` expression.

    A batch rewrites only the affected buckets. New data is staged first, so an interrupted overwrite
    loses nothing: the replayed batch reuses the staged data and retries the overwrite.
    """

    spark: SparkSession
    folder: str
    schemas: Mapping[str, StructType | str]
    bucket: Column

    def read(self, name: str, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the named table, optionally filtered to the given buckets."""
        if not exists(self.spark, join(self.folder, name)):
            return create_small_table(self.spark, [], self.schemas[name])
        df = self._scan(name, join(self.folder, name))
        return (
            df if buckets is None else df.filter(F.col(BUCKET).isin(*buckets))
        ).drop(BUCKET)

    def fill(self, name: str, df: DataFrame) -> None:
        """Overwrite the entire named table."""
        write_parquet(
            self._by_bucket(df), join(self.folder, name), partition_by=[BUCKET]
        )

    def merge(
        self,
        batch_id: int,
        changes_df: DataFrame,
        merge_fn: Callable[..., Sequence[DataFrame]],
    ) -> None:
        """Overwrite the buckets affected by ``changes_df`` with the result of ``merge_fn`` on their existing rows.

        ``changes_df`` must be materialized. ``merge_fn`` takes and returns one DataFrame per schema, in order.
        """
        buckets = [
            bucket for bucket, in changes_df.select(self.bucket).distinct().collect()
        ]
        if not buckets:
            return
        staging_paths = {
            name: join(self.folder, "staged", name) for name in self.schemas
        }
        marker_path = join(self.folder, "staged", "batch")
        if (
            not is_complete(self.spark, marker_path)
            or self.spark.read.parquet(marker_path).first()[0] != batch_id
        ):
            merged_dfs = merge_fn(*(self.read(name, buckets) for name in staging_paths))
            for path, df in zip(staging_paths.values(), merged_dfs, strict=True):
                write_parquet(self._by_bucket(df), path, partition_by=[BUCKET])
            write_parquet(
                create_small_table(
                    self.spark, [{_BATCH: batch_id}], f"{_BATCH} bigint"
                ),
                marker_path,
            )

        for name, path in staging_paths.items():
            df = self._scan(name, path)
            target = join(self.folder, name)
            with use_concurrent_writers(self.spark):
                df.write.option("partitionOverwriteMode", "dynamic").parquet(
                    target, "overwrite", partitionBy=BUCKET
                )
            unstaged_partitions = set(list_names(self.spark, target)) - set(
                list_names(self.spark, path)
            )
            for stale_partition in unstaged_partitions & {
                f"{BUCKET}={bucket}" for bucket in buckets
            }:
                write_parquet(
                    create_small_table(self.spark, [], self.schemas[name]),
                    join(target, stale_partition),
                )

    def _scan(self, name: str, path: str) -> DataFrame:
        return self.spark.read.schema(
            _add_long_field(self.schemas[name], BUCKET)
        ).parquet(path)

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket to reduce the number of output files; Spark splits skewed buckets across tasks."""
        return df.withColumn(BUCKET, self.bucket).hint("rebalance", BUCKET)


def id_bucket(id_col: str, neighbours: int, n_buckets: int) -> Column:
    """Assign each range of ``neighbours`` consecutive IDs to a bucket, so a batch of recent IDs affects few buckets."""
    return F.pmod(
        F.call_function("div", F.col(id_col), F.lit(neighbours)), F.lit(n_buckets)
    )


def _add_long_field(schema: StructType | str, name: str) -> StructType:
    return StructType(
        [*(StructType.fromDDL(schema) if isinstance(schema, str) else schema)]
    ).add(name, "long")
