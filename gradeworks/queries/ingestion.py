"""Queries over the landing zone: ``landing_files`` and ``landing_archives``."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from gradeworks.functions.text import is_csv
from gradeworks.plans import gold, loading, open_schema, refresh, uploads
from gradeworks.plans.rules import check_rows
from gradeworks.sources.delimited import CheckedFiles
from gradeworks.sources.landing import LEGACY, Landing, get_latest_contents
from gradeworks.sources.parquet import load_table
from gradeworks.storage import materialize, create_small_table, new_work_folder


def load_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery's records as strings from the first source with both subjects and write them as CSV."""
    return loading.load_unified(
        Landing.from_tables(spark, data_dir), new_work_folder(spark, "load")
    ).unified


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, unfiltered records of every accepted delivery as Parquet."""
    return gold.build_gold(
        Landing.from_tables(spark, data_dir), new_work_folder(spark, "gold")
    ).gold


def load_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader and build the clean table from its unified CSV output."""
    return refresh.load_and_clean(
        Landing.from_tables(spark, data_dir), new_work_folder(spark, "load-and-clean")
    ).clean


def gated_refresh(
    spark: SparkSession, data_dir: str, run_ts: str = "20250701_080000"
) -> DataFrame:
    """Build gold and the report from raw files, run the quality gate and return a one-row summary.

    A FAIL status is returned rather than raised.
    """
    landing = Landing.from_tables(spark, data_dir)
    output_dir = new_work_folder(spark, "refresh")
    result = refresh.run_gated_refresh(landing, output_dir, run_ts, stop_on_fail=False)
    return create_small_table(spark, [asdict(result)], refresh.REFRESH_SCHEMA)


def source_fallback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sources attempted for each delivery, in order, with their outcomes."""
    return loading.source_attempts(Landing.from_tables(spark, data_dir))


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful source for each delivery, or the last error if all sources failed."""
    return source_fallback_log(spark, data_dir).filter("is_last").drop("is_last")


def raw_copy_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a raw copy, per subject, of the legacy files that gold is built from."""
    deliveries = gold.select_delivery_files(Landing.from_tables(spark, data_dir))
    legacy_files = deliveries.chosen.narrowed(
        lambda files: files.filter(files.origin == LEGACY)
    )
    records = gold.get_accepted_records(
        legacy_files, materialize(gold.get_rejected_deliveries(deliveries.decisions))
    )
    return gold.save_raw_copy(records, new_work_folder(spark, "raw-copy"))


def delivery_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deliveries rejected from gold, with reasons, so schools can be asked to resubmit them."""
    return gold.get_rejected_deliveries(
        gold.select_delivery_files(Landing.from_tables(spark, data_dir)).decisions
    )


def dq_delivery_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and return the quality status per delivery, to trace a failed run to its source deliveries."""
    return check_rows(build_gold(spark, data_dir)).verdict(["delivery_id"])


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an upload from an earlier delivery and would double-count pupils."""
    return uploads.repeated_uploads(_load_landing_files(spark, data_dir))


REPEATED_UPLOADS_SQL = """
SELECT delivery_id, origin, file_id, file_path,
    min(delivery_id) OVER same AS first_delivery_id, count(*) OVER same AS n_copies
FROM (
    SELECT * FROM landing_files WHERE file_path ILIKE '%.csv'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY delivery_id, origin, file_path)
)
WHERE octet_length(file_bytes) > 0 WINDOW same AS (PARTITION BY file_bytes) QUALIFY delivery_id > first_delivery_id
"""


def source_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the files in each raw folder with a subject, inferred from file name with a fallback to size."""
    return gold.label_raw_folders(_load_landing_files(spark, data_dir))


def archive_member_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each archive's Math and Portuguese members by name."""
    return loading.select_archive_members(_load_landing_archives(spark, data_dir))


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable CSV archive members, skipping corrupt archives."""
    return uploads.scan_archives(
        _load_landing_archives(spark, data_dir),
        new_work_folder(spark, "archive-errors"),
    ).records


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest version of every CSV file, standalone or inside an archive, with its size."""
    return uploads.file_manifest(Landing.from_tables(spark, data_dir))


def csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every readable CSV upload, decoded as UTF-8 with a fallback to Latin-1."""
    return uploads.scan_uploads(_load_landing_files(spark, data_dir))


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV upload's encoding and shape, or the reason it cannot be read."""
    return uploads.check_files(_load_landing_files(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per upload to show where malformed or fractional values change the schema."""
    return uploads.infer_column_types(_load_landing_files(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts that schools send, with their missing and unknown columns."""
    return uploads.header_layouts(_load_landing_files(spark, data_dir))


def dq_missing_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric quality rule failures per upload. A missing column fails every record."""
    return uploads.rule_failures_per_file(_load_landing_files(spark, data_dir))


def mirror_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each mirror file contains the same records as its legacy original."""
    return uploads.compare_mirror(_load_landing_files(spark, data_dir))


def open_schema_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest version of every CSV upload into one table, regardless of schema, and profile its columns."""
    latest_files = get_latest_contents(
        _load_landing_files(spark, data_dir).filter(is_csv("file_path"))
    ).select("file_id", "file_bytes")
    return open_schema.ingest_files(
        CheckedFiles.of(latest_files), "file_id", new_work_folder(spark, "open-schema")
    )


def _load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "landing_files")


def _load_landing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "landing_archives")
