"""An append-only log of data quality runs, stored as Parquet or CSV."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradeworks.sources.csv_tables import csv_reader, write_csv
from gradeworks.sources.parquet import write_parquet
from gradeworks.storage import exists, join, create_small_table

SCHEMA = (
    "run_ts string, status string, total_rows bigint, failed_rows bigint, failed_ratio double, "
    "threshold_ratio double, fail_detail_path string, uniqueness_enabled boolean"
)


@dataclass(frozen=True)
class RunLog:
    """A run log that writes each append to its own folder, so concurrent runs never conflict."""

    spark: SparkSession
    path: str
    as_csv: bool = False

    def append(self, entry: Mapping, run_id: str | None = None) -> DataFrame:
        """Log one run and return its row. Logging the same ``run_id`` again overwrites that row."""
        return self.extend(create_small_table(self.spark, [entry], SCHEMA), run_id)

    def extend(self, entries: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append multiple rows at once, for example to import another log."""
        write = write_csv if self.as_csv else write_parquet
        return write(entries, join(self.path, f"entry-{run_id or uuid.uuid4().hex}"))

    def read(self) -> DataFrame:
        """Read all rows. Columns added to the schema after a row was logged are null in that row."""
        if not exists(self.spark, self.path):
            return create_small_table(self.spark, [], SCHEMA)
        reader = (
            csv_reader(self.spark) if self.as_csv else self.spark.read.format("parquet")
        )
        return reader.load(self.path, schema=SCHEMA, recursiveFileLookup=True)
