"""Merge corrections into the gold table and build its change history.

A correction either updates a row's values or withdraws (soft-deletes) the row. Corrections can arrive late,
out of order and more than once, so precedence depends only on their event time and update id.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.columns import get_missing_columns, holds, alias_columns
from gradeworks.functions.numbers import finite
from gradeworks.operators.joins import broadcast_if_small
from gradeworks.operators.key_filter import MAY_MATCH_COLUMN, KeyFilter
from gradeworks.operators.ranking import get_latest_per_key
from gradeworks.operators.stacking import union_by_name
from gradeworks.operators.windows import lead_value, running_total, with_window_columns
from gradeworks.sources.gold import gold_folder, read_gold
from gradeworks.sources.parquet import read_parquet, write_parquet
from gradeworks.sources.snapshots import latest_run_ts, snapshot_path
from gradeworks.storage import is_complete, join, list_names, materialize

UPDATES_SCHEMA = (
    "update_id bigint, row_id bigint, changed_at timestamp_ntz, withdrawn boolean, school string, sex string, "
    "age double, subject string, g1 double, g2 double, g3 double, absences double"
)
# The gold columns that a correction overwrites.
UPDATABLE_COLUMNS = ("school", "sex", "age", "subject", "g1", "g2", "g3", "absences")
# Sort key for a row's corrections; the highest value is the latest.
UPDATE_ORDER_COLUMNS = ("changed_at", "update_id")
# Metadata columns in merged gold that store the sort key of the last applied correction.
_MERGE_COLUMN_TYPES = {"last_changed_at": "timestamp_ntz", "last_update_id": "bigint"}


@dataclass(frozen=True)
class UpsertResult:
    """The merged gold table and the quarantined updates, both as written, and the revisions from :class:`MergeResult`."""

    gold: DataFrame
    rejected: DataFrame
    revisions: DataFrame | None = None


class MergeResult(NamedTuple):
    """The merged gold table, its withdrawn rows and, optionally, the ``revisions`` of rows targeted by updates.

    A revision is a ``row_id`` with its ``old`` and ``new`` updatable values, each null if the row is absent from gold.
    """

    gold: DataFrame
    withdrawn: DataFrame
    revisions: DataFrame | None


def is_valid_update() -> Column:
    """Return whether an update has a non-null ``row_id`` and ``changed_at``."""
    return F.isnotnull("row_id") & F.isnotnull("changed_at")


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates with a null ``row_id`` or ``changed_at``."""
    return updates.filter(~is_valid_update()).distinct()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per row. Withdrawals are kept as tombstones to supersede older updates."""
    return get_latest_per_key(
        updates.filter(is_valid_update()), ["row_id"], UPDATE_ORDER_COLUMNS
    )


def with_merge_columns(gold: DataFrame) -> DataFrame:
    """Add ``last_changed_at`` and ``last_update_id`` if missing. Both are null until a row is corrected."""
    return gold.withColumns(
        {
            name: F.lit(None).cast(_MERGE_COLUMN_TYPES[name])
            for name in get_missing_columns(gold, _MERGE_COLUMN_TYPES)
        }
    )


def merge_updates(
    gold: DataFrame,
    withdrawn_df: DataFrame | None,
    latest_updates: DataFrame,
    with_revisions: bool = False,
) -> MergeResult:
    """Merge the materialized ``latest_updates`` into gold and its withdrawn rows, applying :func:`with_merge_columns`.

    A withdrawn row retains its values and last update metadata, so an older correction cannot restore it,
    a newer one restores it in full, and the result does not depend on how updates are batched. Only rows
    that may match an update are shuffled, once for both tables; all others bypass the join.
    """
    gold = with_merge_columns(gold)
    target_df = gold.withColumn("withdrawn", F.lit(False))
    if withdrawn_df is not None:
        target_df = target_df.unionByName(
            withdrawn_df.withColumn("withdrawn", F.lit(True)), allowMissingColumns=True
        )
    latest_updates = latest_updates.withColumnsRenamed(
        dict(zip(UPDATE_ORDER_COLUMNS, _MERGE_COLUMN_TYPES))
    )
    source_df = latest_updates.select(
        "row_id",
        F.struct(*_MERGE_COLUMN_TYPES, *UPDATABLE_COLUMNS, "withdrawn").alias(
            "_winner"
        ),
    )
    flagged_df = KeyFilter.of(latest_updates, "row_id").mark(target_df, "row_id")

    update = F.col("_winner")
    should_apply = update.isNotNull() & (
        F.struct(*(update[name] for name in _MERGE_COLUMN_TYPES))
        >= F.struct(*_MERGE_COLUMN_TYPES)
    )
    columns_to_update = (*UPDATABLE_COLUMNS, *_MERGE_COLUMN_TYPES, "withdrawn")
    assignments = {
        name: F.when(should_apply, update[name]).otherwise(F.col(name))
        for name in columns_to_update
    }
    joined_df = flagged_df.filter(MAY_MATCH_COLUMN).join(
        source_df.hint("merge"), "row_id", "full"
    )
    if with_revisions:
        was_in_gold = F.col("withdrawn").eqNullSafe(False)
        joined_df = joined_df.withColumns(
            {
                "_named": update.isNotNull(),
                "_old": F.when(was_in_gold, F.struct(*UPDATABLE_COLUMNS)),
            }
        )
    upserted_df = materialize(
        joined_df.withColumns(assignments).drop("_winner", MAY_MATCH_COLUMN)
    )
    merged_df = union_by_name(
        [flagged_df.filter(~F.col(MAY_MATCH_COLUMN)), upserted_df]
    )
    is_withdrawn = holds(F.col("withdrawn"))
    revision_columns = alias_columns(
        {"old": "_old", "new": F.when(~is_withdrawn, F.struct(*UPDATABLE_COLUMNS))}
    )
    return MergeResult(
        gold=merged_df.filter(~is_withdrawn).select(*gold.columns),
        withdrawn=merged_df.filter(is_withdrawn).select(*gold.columns),
        revisions=(
            upserted_df.filter("_named").select("row_id", *revision_columns)
            if with_revisions
            else None
        ),
    )


def gold_as_of(gold: DataFrame, updates: DataFrame, as_of_ts: str) -> DataFrame:
    """Return gold with the corrections made at or before a local timestamp such as ``2025-01-31 23:59:59``."""
    updates_as_of = updates.filter(
        F.col("changed_at") <= F.lit(as_of_ts).cast("timestamp_ntz")
    )
    return merge_updates(
        gold, None, materialize(get_latest_updates(updates_as_of))
    ).gold


def correction_effects(gold: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize how corrections changed final grades, by the originally submitted school and subject.

    Legitimate corrections move grades in both directions. Comparing ``n_now_passing`` with ``n_now_failing``
    reveals schools whose corrections mostly raise pupils to a passing grade.
    """
    latest_updates = get_latest_updates(
        updates.select("row_id", *UPDATE_ORDER_COLUMNS, "withdrawn", "g3")
    )
    is_withdrawn = holds(F.col("withdrawn"))
    corrected_grades = materialize(
        latest_updates.select(
            "row_id", "withdrawn", F.when(~is_withdrawn, finite("g3")).alias("new_g3")
        )
    )
    old_grade = finite("g3")
    new_grade = F.col("new_g3")
    return (
        gold.join(broadcast_if_small(corrected_grades), "row_id")
        .groupBy("school", "subject")
        .agg(
            F.count("*").alias("n_corrected"),
            F.count_if(is_withdrawn).alias("n_withdrawn"),
            F.count_if(new_grade > old_grade).alias("n_raised"),
            F.count_if(new_grade < old_grade).alias("n_lowered"),
            F.count_if(
                (old_grade < pupils.PASS_MARK) & (new_grade >= pupils.PASS_MARK)
            ).alias("n_now_passing"),
            F.count_if(
                (old_grade >= pupils.PASS_MARK) & (new_grade < pupils.PASS_MARK)
            ).alias("n_now_failing"),
            F.avg(new_grade - old_grade).alias("avg_change"),
        )
    )


def upsert_gold(
    gold: DataFrame,
    updates: DataFrame,
    output: str,
    run_ts: str,
    withdrawn_df: DataFrame | None = None,
    with_revisions: bool = False,
) -> UpsertResult:
    """Write the merged ``gold``, ``withdrawn`` and ``rejected`` tables as snapshots for ``run_ts``.

    The input and earlier snapshots are never modified, so they stay readable if the job is interrupted.
    Rerunning with the same timestamp is idempotent: it finishes an incomplete merge or returns the existing
    result. In the latter case nothing is merged, so there are no revisions.

    Previously merged gold needs its withdrawn rows (see :func:`read_withdrawn_rows`). If ``withdrawn_df``
    is omitted, that gold is assumed to be the latest snapshot under ``output``.
    """
    spark = gold.sparkSession
    paths = {
        table: snapshot_path(join(output, table), run_ts)
        for table in ("gold", "withdrawn", "rejected")
    }
    if is_complete(spark, paths["gold"]):
        return UpsertResult(
            read_parquet(spark, paths["gold"]), read_parquet(spark, paths["rejected"])
        )
    if (
        withdrawn_df is None
        and not get_missing_columns(gold, _MERGE_COLUMN_TYPES)
        and latest_run_ts(spark, join(output, "gold"))
    ):
        withdrawn_df = read_withdrawn_rows(spark, join(output, "gold"))
    rejected_df = write_parquet(get_rejected_updates(updates), paths["rejected"])
    merge_result = merge_updates(
        gold, withdrawn_df, materialize(get_latest_updates(updates)), with_revisions
    )
    write_parquet(merge_result.withdrawn, paths["withdrawn"])
    return UpsertResult(
        write_parquet(merge_result.gold, paths["gold"]),
        rejected_df,
        merge_result.revisions,
    )


def read_latest_gold(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest complete gold snapshot written by :func:`upsert_gold` under ``output``."""
    return read_gold(spark, join(output, "gold"))


def read_withdrawn_rows(spark: SparkSession, gold_location: str) -> DataFrame | None:
    """Read the withdrawn rows that a batch or streaming merge wrote alongside this gold table; return None if absent."""
    withdrawn_path, n_replacements = re.subn(
        r"(?<![^/])gold(?=(/run_ts=[^/]+)?/*$)",
        "withdrawn",
        gold_folder(spark, gold_location),
    )
    return (
        read_parquet(spark, withdrawn_path)
        if n_replacements
        and list_names(spark, withdrawn_path) not in ([], ["_SUCCESS"])
        else None
    )


def change_history(gold: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every version of each row, numbered from 1, with its validity interval.

    The gold row, if there is one, is the first version and has a null ``valid_from``.
    """
    output_columns = ["school", "subject", *pupils.GRADES]
    changes = (
        updates.filter(is_valid_update())
        .select("row_id", *UPDATE_ORDER_COLUMNS, "withdrawn", *output_columns)
        .distinct()
    )
    versions = union_by_name(
        [materialize(changes), gold.select("row_id", *output_columns)]
    )
    history_df = with_window_columns(
        versions,
        ["row_id"],
        UPDATE_ORDER_COLUMNS,
        version_no=running_total(F.lit(1)),
        valid_to=lead_value("changed_at"),
    )
    is_withdrawn = holds(F.col("withdrawn"))
    return history_df.select(
        "row_id",
        "version_no",
        "update_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        is_withdrawn.alias("withdrawn"),
        (F.isnull("valid_to") & ~is_withdrawn).alias("is_current"),
        *output_columns,
    )
