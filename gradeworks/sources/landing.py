"""The landing zone: the loose files and archives in which schools submit their grades.

A delivery is one submission of both subjects. It may arrive as loose files from three origins (``legacy``,
its ``mirror``, and the delivery's ``local`` raw folder) and as one ZIP archive.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.errors import MissingInputError
from gradeworks.functions.columns import first_match
from gradeworks.functions.text import is_csv
from gradeworks.operators.joins import materialize_with_join_hint
from gradeworks.operators.ranking import get_latest_per_key
from gradeworks.sources.archives import read_csv_members
from gradeworks.sources.contents import STORED_AT, content_column
from gradeworks.sources.folders import locate_files
from gradeworks.sources.parquet import load_table, table_path
from gradeworks.storage import exists

logger = logging.getLogger(__name__)

LEGACY = "legacy"
MIRROR = "mirror"
LOCAL = "local"
ARCHIVE = "archive"

FILES_SCHEMA = "file_id bigint, delivery_id bigint, origin string, file_path string, modified_at timestamp_ntz, file_bytes binary"
# The path of each subject's file in the legacy and mirror origins.
STANDARD_PATHS = {pupils.MATH: "student-mat.csv", pupils.PORTUGUESE: "student-por.csv"}
# The substring that identifies the subject in any other file name.
SUBJECT_KEYWORDS = {pupils.MATH: "mat", pupils.PORTUGUESE: "por"}
# The unique key of a loose file or archive member. A member's ``file_id`` is its position in the archive.
FILE_KEY = ("delivery_id", "origin", "file_id")

_DELIVERY_FILE = rf"(?s)\A(\d{{1,18}})/({LEGACY}|{MIRROR}|{LOCAL})/(.+)"
_DELIVERY_ARCHIVE = r"\A(\d{1,18})\.zip\z"
_NAMED_IN_WARNING = 20


@dataclass(frozen=True)
class Landing:
    """The table of loose files and the table of archives, each with its content in ``file_bytes``.

    When read from plain files, ``ignored`` lists those that match no layout, and jobs fail if no delivery
    is found, since the input folder is probably wrong. If ``is_single`` is set, all files belong to one
    delivery, whose local files are used whether or not it has an archive. Plain files also
    have ``size_bytes`` and ``stored_at``, so that jobs need not load their full contents.
    """

    files: DataFrame
    archives: DataFrame
    ignored: DataFrame | None = None
    is_single: bool = False

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Landing":
        """Read the landing tables at ``location`` if they exist, otherwise its plain files."""
        has_tables = exists(spark, table_path(location, "landing_files"))
        return (
            cls.from_tables(spark, location)
            if has_tables
            else cls.from_folder(spark, location)
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Read the Parquet tables ``landing_files`` and ``landing_archives`` from ``data_dir``."""
        return cls(
            load_table(spark, data_dir, "landing_files"),
            load_table(spark, data_dir, "landing_archives"),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Landing":
        """Read plain files laid out as ``<delivery_id>/<origin>/<file_path>`` and ``<delivery_id>.zip``.

        If there are none, treat ``root`` as a single delivery: a ZIP, or a folder with CSV files at any depth
        and at most one ZIP. Raise ``MissingInputError`` if nothing matches either layout.
        """
        listing = locate_files(spark, root)
        path = F.col("file_path")
        is_loose, is_archive, is_zip = map(
            path.rlike, (_DELIVERY_FILE, _DELIVERY_ARCHIVE, r"(?i)\.zip\z")
        )
        n_matched, n_csv, n_zip = listing.agg(
            *map(F.count_if, (is_loose | is_archive, is_csv(path), is_zip))
        ).first()
        if n_matched:
            delivery_id = F.regexp_extract(path, r"\A\d+", 0).try_cast("bigint")
            origins = F.array(F.regexp_extract(path, _DELIVERY_FILE, 2))
            relative_path = F.regexp_extract(path, _DELIVERY_FILE, 3)
        elif n_csv or n_zip == 1:
            is_loose = is_csv(path)
            is_archive = is_zip & (n_zip == 1)
            delivery_id = F.lit(0).cast("bigint")
            relative_path = path
            origins = F.when(
                path.isin(*STANDARD_PATHS.values()), F.lit([LOCAL, LEGACY])
            ).otherwise(F.lit([LOCAL]))
        else:
            raise MissingInputError(
                f"{root} holds neither deliveries, nor CSV files, nor a single ZIP."
            )

        ignored = listing.filter(~is_loose & ~is_archive).select(
            "file_path", "size_bytes"
        )
        if examples := ignored.orderBy(path).take(_NAMED_IN_WARNING):
            logger.warning(
                "Files that fit no layout are ignored, such as: %s",
                ", ".join(row[0] for row in examples),
            )
        columns = ("modified_at", "file_bytes", "size_bytes", STORED_AT)
        files = listing.filter(is_loose).select(
            F.xxhash64(path), delivery_id, F.explode(origins), relative_path, *columns
        )
        archives = listing.filter(is_archive).select(
            delivery_id.alias("delivery_id"), *columns
        )
        files = files.toDF("file_id", "delivery_id", "origin", "file_path", *columns)
        return cls(files, archives, ignored, is_single=not n_matched)


def select_loose_files(files: DataFrame, condition: Column) -> DataFrame:
    """Select loose files matching ``condition``, including superseded ones, in the :func:`read_archive_members` schema."""
    content = content_column(files)
    size = (
        "size_bytes"
        if content == STORED_AT
        else F.octet_length(content).cast("bigint").alias("size_bytes")
    )
    return files.filter(condition).select(
        *FILE_KEY, "file_path", size, F.lit(False).alias("corrupt"), content
    )


def read_archive_members(archives: DataFrame, with_bytes: bool = True) -> DataFrame:
    """Return CSV members with origin ``archive``, plus one status row (no file) per archive with its ``corrupt`` flag."""
    return read_csv_members(archives, "delivery_id", with_bytes).select(
        "delivery_id",
        F.lit(ARCHIVE).alias("origin"),
        F.col("member_no").alias("file_id"),
        F.col("member_name").alias("file_path"),
        "size_bytes",
        "corrupt",
        content_column(archives),
    )


def standard_subject() -> Column:
    """Return the subject of a file at a standard path, or null for any other path."""
    return first_match(
        {
            subject: F.col("file_path") == path
            for subject, path in STANDARD_PATHS.items()
        }
    )


def is_standard_file(*origins: str) -> Column:
    """Return whether a loose file has a standard path in one of ``origins``."""
    return F.col("origin").isin(*origins) & F.col("file_path").isin(
        *STANDARD_PATHS.values()
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest upload of each path. Drop ``file_bytes`` first to avoid shuffling the contents."""
    return get_latest_per_key(
        files, ["delivery_id", "origin", "file_path"], ["file_id"]
    )


def get_latest_contents(files: DataFrame) -> DataFrame:
    """Return the latest upload of each path with its content, which is not shuffled if the IDs can be broadcast."""
    latest_ids = get_latest_files(files.select(*FILE_KEY, "file_path")).select(
        "file_id"
    )
    return files.join(materialize_with_join_hint(latest_ids), "file_id", "left_semi")
