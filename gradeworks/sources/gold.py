"""Gold table I/O for each storage layout: single file, folder tree, partitioned, or versioned by run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeworks import pupils
from gradeworks.errors import MissingInputError, OutputConflictError
from gradeworks.functions.columns import holds
from gradeworks.sources.parquet import (
    read_parquet,
    use_concurrent_writers,
    write_parquet,
)
from gradeworks.sources.snapshots import RUN_TS, latest_run_ts, snapshot_path
from gradeworks.storage import is_file, join, list_names, materialize

# Not every string is a safe partition value: Spark reads an empty one as null, and some stores ignore case or
# limit the length. Rows with a non-standard subject go to the null partition and keep their subject in this column.
_OTHER_SUBJECT = "other_subject"


def gold_folder(spark: SparkSession, location: str) -> str:
    """Return the path of the latest complete version if ``location`` is versioned by run, otherwise ``location``."""
    if not any(name.startswith(f"{RUN_TS}=") for name in list_names(spark, location)):
        return location
    if (run_ts := latest_run_ts(spark, location)) is None:
        raise MissingInputError(f"No version of gold below {location} is finished yet.")
    return snapshot_path(location, run_ts)


def read_gold(spark: SparkSession, location: str) -> DataFrame:
    """Read the current gold table. Partition columns keep their gold schema types and support partition pruning."""
    gold_fields = {
        field.name: field for field in StructType.fromDDL(pupils.GRADEBOOK_SCHEMA)
    }
    gold = read_parquet(spark, gold_folder(spark, location), gold_fields)
    if _OTHER_SUBJECT not in gold.columns:
        return gold
    other_subject_rows = gold.filter(F.isnull("subject")).withColumn(
        "subject", F.col(_OTHER_SUBJECT)
    )
    return gold.dropna(subset="subject").union(other_subject_rows).drop(_OTHER_SUBJECT)


def read_subject(spark: SparkSession, root: str, subject: str) -> DataFrame:
    """Read only the Math or Portuguese partition of a table written by :func:`write_by_subject`."""
    return (
        read_parquet(spark, root)
        .filter(F.col("subject") == subject)
        .drop(_OTHER_SUBJECT)
    )


def write_by_subject(gold: DataFrame, root: str) -> None:
    """Overwrite ``root`` with ``gold``, partitioned into Math, Portuguese and a null partition for other subjects."""
    is_standard = holds(F.col("subject").isin(*pupils.SUBJECTS))
    columns = {
        "subject": F.when(is_standard, F.col("subject")),
        _OTHER_SUBJECT: F.when(~is_standard, F.col("subject")),
    }
    with use_concurrent_writers(gold.sparkSession):
        write_parquet(gold.withColumns(columns), root, partition_by=["subject"])
    for subject in pupils.SUBJECTS:
        if f"subject={subject}" not in list_names(gold.sparkSession, root):
            write_parquet(
                gold.withColumns(columns).drop("subject").limit(0),
                join(root, f"subject={subject}"),
            )


def replace_subject(root: str, subject: str, rows: DataFrame) -> None:
    """Overwrite one subject's partition with ``rows``, cast to the table's schema. Other files are left unchanged."""
    spark = rows.sparkSession
    if subject not in pupils.SUBJECTS:
        raise ValueError(
            f"Only {' and '.join(pupils.SUBJECTS)} have a folder of their own, not {subject!r}."
        )
    target_schema = read_parquet(spark, root).drop("subject").schema
    if is_file(spark, root) or not any(
        name.startswith("subject=") for name in list_names(spark, root)
    ):
        raise OutputConflictError(f"The table at {root} is not partitioned by subject.")
    padded_rows = rows.withColumn(_OTHER_SUBJECT, F.lit(None))
    # Materialize before overwriting: the new rows may be derived from the old ones, or the cast may fail.
    typed_rows = materialize(
        padded_rows.select(
            *(F.col(field.name).cast(field.dataType) for field in target_schema)
        )
    )
    write_parquet(typed_rows, join(root, f"subject={subject}"))
