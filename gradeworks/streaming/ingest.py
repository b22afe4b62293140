"""Streaming ingestion of subject files into the gold table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.operators.joins import join_lookup
from gradeworks.operators.ranking import get_latest_per_key
from gradeworks.operators.stacking import union_sources
from gradeworks.plans.gold import with_gold_types
from gradeworks.sources.batches import BatchLog, BucketedTables, id_bucket
from gradeworks.sources.delimited import OK, CheckedFiles
from gradeworks.sources.landing import (
    FILE_KEY,
    LEGACY,
    is_standard_file,
    standard_subject,
)
from gradeworks.storage import materialize
from gradeworks.streaming.job import StreamJob

_UPSERT_KEY = ("delivery_id", "subject")
_SCHEMAS = {
    "gold": f"delivery_id bigint, file_id bigint, record_no bigint, {pupils.GOLD_FIELDS}",
    "uploads": "delivery_id bigint, subject string, file_id bigint",
}
_QUARANTINE_SCHEMA = (
    "delivery_id bigint, origin string, file_id bigint, subject string, status string"
)
_DELIVERY_ID_RANGE_SIZE = 256


class FileIngest(StreamJob):
    """Upserts the latest readable legacy upload (highest file id) for each delivery and subject into ``gold``.

    The ``uploads`` table tracks that upload even if it has no records, so an older one cannot replace it.
    """

    def transform(self, source: DataFrame) -> DataFrame:
        subject_files = source.filter(is_standard_file(LEGACY))
        return subject_files.select(
            *FILE_KEY, standard_subject().alias("subject"), "file_bytes"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        files = CheckedFiles.of(batch_df)
        is_readable = F.col("status") == OK
        self._quarantine.append(
            batch_id,
            files.facts.filter(~is_readable).select(*FILE_KEY, "subject", "status"),
        )
        incoming_uploads = files.facts.filter(is_readable).select(
            *_UPSERT_KEY, "file_id"
        )

        def upsert(
            gold_df: DataFrame, stored_uploads: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            all_uploads = union_sources(
                {"arrived": incoming_uploads, "stored": stored_uploads}, "seen"
            )
            latest_uploads = materialize(
                get_latest_per_key(all_uploads, _UPSERT_KEY, ["file_id", "seen"])
            )
            new_uploads = latest_uploads.filter("seen = 'arrived'")
            new_files = files.narrowed(
                lambda blocks: join_lookup(
                    blocks, new_uploads.select("file_id"), ["file_id"], "left_semi"
                )
            )
            records = with_gold_types(
                new_files.records([*_UPSERT_KEY, "file_id"], pupils.COLUMNS)
            )
            return join_lookup(
                gold_df, new_uploads.select(*_UPSERT_KEY), _UPSERT_KEY, "left_anti"
            ).unionByName(records), latest_uploads.drop("seen")

        self._tables.merge(batch_id, incoming_uploads, upsert)

    def result(self) -> DataFrame:
        return self._tables.read("gold")

    def quarantined(self) -> DataFrame:
        """Return the unreadable uploads, each with its ``status``."""
        return self._quarantine.read()

    @property
    def _tables(self) -> BucketedTables:
        bucket = id_bucket("delivery_id", _DELIVERY_ID_RANGE_SIZE, self.n_buckets)
        return BucketedTables(self.spark, self.folder, _SCHEMAS, bucket)

    @property
    def _quarantine(self) -> BatchLog:
        return self.log("quarantine", _QUARANTINE_SCHEMA)
