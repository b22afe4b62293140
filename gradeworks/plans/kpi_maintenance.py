"""Update KPIs incrementally from corrections and backfill past days without re-aggregating gold each time.

Both jobs convert a correction into two signed deltas: -1 for the old values and +1 for the new values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.errors import MissingInputError
from gradeworks.functions.columns import holds, alias_columns, explode_structs
from gradeworks.functions.numbers import finite
from gradeworks.functions.statistics import total, weighted_mean
from gradeworks.operators.joins import broadcast_if_small
from gradeworks.operators.quantiles import (
    FREQUENCY_COLUMN,
    VALUE_COLUMN,
    build_histogram,
)
from gradeworks.operators.ranking import get_latest_per_key
from gradeworks.operators.stacking import union_by_name, union_sources
from gradeworks.plans.corrections import (
    UPDATE_ORDER_COLUMNS,
    is_valid_update,
    get_latest_updates,
)
from gradeworks.plans.kpis import SCHOOL_AND_SUBJECT
from gradeworks.session import shuffle_partitions
from gradeworks.sources.batches import BatchLog, VersionedTable
from gradeworks.storage import join, materialize

_COUNTS_SCHEMA = (
    f"school string, subject string, {VALUE_COLUMN} double, {FREQUENCY_COLUMN} bigint"
)
_APPLIED_SCHEMA = (
    "row_id bigint, changed_at timestamp_ntz, update_id bigint, withdrawn boolean, "
    "school string, subject string, g3 double"
)
# A double is an integer multiple of 2^(exponent - 52), and of 2^-1074. Two extra bits allow for rounding error in log2.
_FRACTION_BITS = 54
_LEAST_EXPONENT = -1074


@dataclass(frozen=True)
class SchoolAverages:
    """Incrementally maintained row counts and mean final grades per school and subject.

    State is stored as a grade histogram, so retracting a row needs only integer arithmetic and the
    averages match a full recomputation after any number of batches.
    """

    spark: SparkSession
    path: str

    def initialise(self, gold: DataFrame) -> None:
        """Store the grade histogram of uncorrected gold as version 0, unless already initialised."""
        if self._counts.last() is None:
            self._counts.replace(0, build_histogram(gold, SCHOOL_AND_SUBJECT, "g3"))

    def apply(self, gold: DataFrame, updates: DataFrame) -> None:
        """Apply a batch of updates. ``gold`` is the uncorrected table; only its affected rows are used.

        An update has no effect unless it is newer than those already applied to its row, so batches can be
        replayed or arrive out of order. The new counts are written last, which commits the batch.
        """
        last_version = self._counts.last()
        if last_version is None:
            raise MissingInputError(f"No averages are stored at {self.path} yet.")
        version = last_version + 1
        value_columns = [*SCHOOL_AND_SUBJECT, "g3"]
        latest_updates = get_latest_updates(
            updates.select("row_id", *UPDATE_ORDER_COLUMNS, "withdrawn", *value_columns)
        )
        batch = self._applied.append(version, latest_updates)
        history_df = union_by_name(
            [self._applied.read(before=version), gold.select("row_id", *value_columns)]
        )
        affected_df = history_df.join(
            broadcast_if_small(batch.select("row_id")), "row_id", "left_semi"
        )

        state = F.struct("withdrawn", *value_columns)
        sort_key = F.struct(*UPDATE_ORDER_COLUMNS)
        by_row = union_sources(
            {"earlier": affected_df, "batch": batch}, "seen"
        ).groupBy("row_id")
        changes = by_row.agg(
            F.max_by(state, F.when(F.col("seen") == "earlier", sort_key)).alias("old"),
            F.max_by(state, sort_key).alias("new"),
        )
        deltas = _to_signed_deltas(changes, []).select(
            *SCHOOL_AND_SUBJECT, finite("g3").alias(VALUE_COLUMN), FREQUENCY_COLUMN
        )
        counts = (
            self._counts.read()
            .union(deltas)
            .groupBy(*SCHOOL_AND_SUBJECT, VALUE_COLUMN)
            .agg(F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN))
        )
        self._counts.replace(version, counts.filter(F.col(FREQUENCY_COLUMN) != 0))

    def read(self) -> DataFrame:
        """Return the row count and unrounded mean per school and subject, before and after all updates."""
        stages = {"before": self._counts.read(before=1), "after": self._counts.read()}
        aggregates = {}
        for stage in stages:
            frequency = F.when(F.col("stage") == stage, F.col(FREQUENCY_COLUMN))
            aggregates |= {
                f"n_{stage}": total(frequency),
                f"avg_{stage}": weighted_mean(VALUE_COLUMN, frequency),
            }
        return (
            union_sources(stages, "stage")
            .groupBy(*SCHOOL_AND_SUBJECT)
            .agg(*alias_columns(aggregates))
        )

    @property
    def _counts(self) -> VersionedTable:
        return VersionedTable(
            self.spark, join(self.path, "grade_counts"), _COUNTS_SCHEMA
        )

    @property
    def _applied(self) -> BatchLog:
        return BatchLog(self.spark, join(self.path, "applied_updates"), _APPLIED_SCHEMA)


def daily_kpis(gold: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each subject's end-of-day row count, pass count and mean final grade for every day with a correction.

    Gold is aggregated once and each day adds its net delta, which avoids rescanning gold for every day.
    Grades are summed exactly, as integer multiples of a power-of-two unit, so retracting even an extreme
    outlier leaves no rounding error. The running totals operate on one row per subject, day and unit.
    """
    g3 = finite("g3")
    frequency = F.col(FREQUENCY_COLUMN)
    unit = F.pow(
        2,
        F.greatest(F.floor(F.log2(F.abs(g3))) - _FRACTION_BITS, F.lit(_LEAST_EXPONENT)),
    )
    metrics = {
        "n": frequency,
        "n_passed": F.when(g3 >= pupils.PASS_MARK, frequency),
        "n_graded": F.when(g3.isNotNull(), frequency),
        "units": (frequency * (g3 / unit).cast("bigint")).cast("decimal(28, 0)"),
    }
    subject_window = Window.partitionBy("subject")
    unit_window = Window.partitionBy("subject", "unit").orderBy("day")
    last_valid_day = F.coalesce(
        F.lead("day").over(unit_window) - 1, F.max("day").over(subject_window)
    )
    running_totals = (
        _build_daily_deltas(gold, updates)
        .filter(F.col("subject").isin(*pupils.SUBJECTS))
        .groupBy("subject", "report_date", unit.alias("unit"))
        .agg(*alias_columns({name: total(metric) for name, metric in metrics.items()}))
        .withColumn("day", F.dense_rank().over(subject_window.orderBy("report_date")))
        .withColumns(
            {name: F.sum(name).over(unit_window) for name in metrics}
            | {"last_day": last_valid_day}
        )
    )
    by_subject_and_day = running_totals.withColumn(
        "day", F.explode(F.sequence("day", "last_day"))
    ).groupBy("subject", "day")
    totals = by_subject_and_day.agg(
        F.max("report_date").alias("report_date"),
        F.sum("n").alias("n"),
        F.sum("n_passed").alias("n_passed"),
        F.try_divide(F.sum(F.col("units") * F.col("unit")), F.sum("n_graded")).alias(
            "avg_g3"
        ),
    )
    return totals.dropna(subset="report_date").select(
        "report_date", "subject", "n", "n_passed", "avg_g3"
    )


def backfill_daily_kpis(gold: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Write :func:`daily_kpis` partitioned by day, overwriting only the affected partitions, and return the KPIs."""
    kpis = materialize(daily_kpis(gold, updates))
    partitioned_df = kpis.repartition(
        shuffle_partitions(gold.sparkSession), "report_date"
    )
    partitioned_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy="report_date"
    )
    return kpis


def _build_daily_deltas(gold: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the undated gold baseline, the daily signed deltas, and a zero-count placeholder per day and subject."""
    value_columns = ["subject", "g3"]
    report_date = F.to_date("changed_at").alias("report_date")
    dated_updates = updates.filter(is_valid_update()).select(
        "row_id", report_date, *UPDATE_ORDER_COLUMNS, "withdrawn", *value_columns
    )
    # Only a row's last update per day matters, so the number of days bounds each window partition below.
    daily_updates = materialize(
        get_latest_per_key(
            dated_updates, ["row_id", "report_date"], UPDATE_ORDER_COLUMNS
        ).drop(*UPDATE_ORDER_COLUMNS)
    )
    original_rows = gold.select("row_id", *value_columns).join(
        broadcast_if_small(daily_updates.select("row_id")), "row_id", "left_semi"
    )
    state = F.struct("withdrawn", *value_columns)
    previous_state = F.lag(state).over(
        Window.partitionBy("row_id").orderBy("report_date")
    )
    changes = union_by_name([daily_updates, original_rows]).select(
        "report_date", previous_state.alias("old"), state.alias("new")
    )
    return union_by_name(
        [
            _to_signed_deltas(changes.dropna(subset="report_date"), ["report_date"]),
            gold.select(*value_columns, F.lit(1).alias(FREQUENCY_COLUMN)),
            daily_updates.select(
                "report_date",
                F.explode(F.lit(list(pupils.SUBJECTS))).alias("subject"),
                F.lit(0).alias(FREQUENCY_COLUMN),
            ),
        ]
    )


def _to_signed_deltas(
    changes: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode the ``old`` and ``new`` states into -1 and +1 delta rows, skipping null or withdrawn states."""
    signed_states = (
        F.col(state).withField(FREQUENCY_COLUMN, F.lit(sign))
        for state, sign in (("old", -1), ("new", 1))
    )
    deltas = changes.select(*passthrough_columns, explode_structs(signed_states))
    return deltas.filter(
        F.isnotnull(FREQUENCY_COLUMN) & ~holds(F.col("withdrawn"))
    ).drop("withdrawn")
