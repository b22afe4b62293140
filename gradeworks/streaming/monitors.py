"""Streaming KPIs and data quality metrics.

These jobs use no watermark, because rows must be counted no matter how late they arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.keys import row_key
from gradeworks.operators.ranking import get_latest_per_key
from gradeworks.operators.stacking import union_by_name
from gradeworks.plans.kpis import SCHOOL_AND_SUBJECT, final_grade_stats
from gradeworks.plans.rules import STUDENT_KEY_COLUMN, check_rows
from gradeworks.sources.batches import BucketedTables
from gradeworks.storage import cached, exists, join
from gradeworks.streaming.job import StreamJob, deduplicate_stream


class RunningAggregate(StreamJob):
    """A streaming aggregation that upserts updated groups into a stored table."""

    keys: tuple[str, ...]
    # Version column: a count that increases with every update to a group, used to select the latest row.
    revision: str
    # Groups are hash-bucketed, so use few buckets to avoid writing one small file per group.
    n_buckets = 8

    def to_stored(self, aggregated_df: DataFrame) -> DataFrame:
        """Convert aggregated rows to their storage format."""
        return aggregated_df

    def from_stored(self, stored_df: DataFrame) -> DataFrame:
        """Convert stored rows back to the aggregation format; the inverse of :meth:`to_stored`."""
        return stored_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert(stored_df: DataFrame) -> list[DataFrame]:
            return [
                self.to_stored(
                    get_latest_per_key(
                        self.from_stored(stored_df).union(batch_df),
                        self.keys,
                        [self.revision],
                    )
                )
            ]

        with cached(batch_df):
            self._groups.merge(batch_id, self.to_stored(batch_df), upsert)

    def result(self) -> DataFrame:
        return self._groups.read("groups")

    @property
    def _groups(self) -> BucketedTables:
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.n_buckets))
        return BucketedTables(
            self.spark,
            self.folder,
            {"groups": self.to_stored(self._changes).schema},
            bucket,
        )


class RunningKpis(RunningAggregate):
    """Maintains the mean, standard deviation and count of final grades per school and subject as gold rows arrive."""

    keys = SCHOOL_AND_SUBJECT
    revision = "total_students"

    def transform(self, source: DataFrame) -> DataFrame:
        return final_grade_stats(source)


class RepeatedKeys(RunningAggregate):
    """Tracks duplicate student keys across all gold rows seen so far.

    Every distinct key is shuffled and kept in state, so keys are packed into 16 bytes. The output uses 32 hex digits.
    """

    keys = (STUDENT_KEY_COLUMN,)
    revision = "n_repeats"

    def __init__(self, source: DataFrame, folder: str, n_buckets: int | None = None):
        # The state key format cannot change, so a job with an existing "progress" checkpoint keeps its hex keys.
        self._has_short_keys = not exists(source.sparkSession, join(folder, "progress"))
        super().__init__(source, folder, n_buckets)
        if self._has_short_keys:
            self.progress = join(folder, "short_key_progress")

    def transform(self, source: DataFrame) -> DataFrame:
        key_stats = source.groupBy(
            self._state_key(row_key(source, pupils.STUDENT_KEY)).alias(
                STUDENT_KEY_COLUMN
            )
        ).agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            (F.count("*") - 1).alias("n_repeats"),
        )
        return key_stats.filter("n_repeats > 0")

    def to_stored(self, aggregated_df: DataFrame) -> DataFrame:
        key = F.col(STUDENT_KEY_COLUMN)
        return aggregated_df.withColumn(
            STUDENT_KEY_COLUMN, F.lower(F.hex(key)) if self._has_short_keys else key
        )

    def from_stored(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.withColumn(
            STUDENT_KEY_COLUMN, self._state_key(F.col(STUDENT_KEY_COLUMN))
        )

    def _state_key(self, hex_key: Column) -> Column:
        # Spark's fast aggregation hash map supports string keys but not binary ones. The cast preserves the bytes.
        return F.unhex(hex_key).cast("string") if self._has_short_keys else hex_key


class DailyVerdicts(RunningAggregate):
    """Maintains a daily data quality verdict on deduplicated corrections, updating it as late data arrives."""

    keys = ("change_date",)
    revision = "total_rows"

    def transform(self, source: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_stream(
            source.dropna(subset="changed_at"), "update_id"
        )
        return check_rows(deduplicated_df).verdict(
            [F.to_date("changed_at").alias("change_date")]
        )


class CorrectionRouter(StreamJob):
    """Deduplicates corrections and routes each to ``accepted``, or to ``quarantine`` with its ``failed_rules``."""

    routes = ("accepted", "quarantine")

    def transform(self, source: DataFrame) -> DataFrame:
        validation = check_rows(deduplicate_stream(source, "update_id"))
        route = F.when(validation.passed, self.routes[0]).otherwise(self.routes[1])
        return validation.frame.select(
            *source.columns,
            route.alias("route"),
            validation.failed_rules.alias("failed_rules")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for route in self.routes:
                self.log(route).append(
                    batch_id, batch_df.filter(F.col("route") == route)
                )

    def result(self) -> DataFrame:
        return union_by_name(self.log(route).read() for route in self.routes)
