"""KPI aggregations over the gold table. No rows are filtered out; NaN and infinite values are treated as null."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.columns import alias_columns
from gradeworks.functions.numbers import finite, round_half_away
from gradeworks.functions.statistics import pearson
from gradeworks.operators.quantiles import exact_percentiles
from gradeworks.operators.ranking import ascending, descending
from gradeworks.session import run_concurrently
from gradeworks.sources.csv_tables import write_csv
from gradeworks.sources.snapshots import snapshot_path
from gradeworks.storage import join, materialize

SCHOOL_AND_SUBJECT = ("school", "subject")
KPI_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
GRADE_PAIRS = {
    "corr_g1_g3": ("g1", "g3"),
    "corr_g2_g3": ("g2", "g3"),
    "corr_g1_g2": ("g1", "g2"),
}
DECIMAL_PLACES = 2


def final_grade_stats(gold: DataFrame) -> DataFrame:
    """Return the row count and rounded final grade mean and sample standard deviation per school and subject.

    Uses a single aggregation, so it also supports streaming DataFrames.
    """
    return gold.groupBy(*SCHOOL_AND_SUBJECT).agg(
        *alias_columns(_final_grade_aggregates())
    )


def sorted_final_grade_stats(gold: DataFrame) -> DataFrame:
    """Return :func:`final_grade_stats` sorted by mean in descending order."""
    return _sort_by_mean_desc(final_grade_stats(gold))


def grade_summaries(
    gold: DataFrame,
    pairs: Mapping[str, tuple[str, str]],
    groupings: Sequence[Sequence[str]],
) -> list[DataFrame]:
    """Compute :func:`final_grade_stats` and one :func:`grade_correlations` table per grouping in a single scan.

    Groupings may only use the school and subject columns.
    """
    correlations = {
        name: pearson(finite(x), finite(y)) for name, (x, y) in pairs.items()
    }
    grouped = gold.groupingSets([SCHOOL_AND_SUBJECT, *groupings], *SCHOOL_AND_SUBJECT)
    grouping_label = F.concat_ws(
        " ", *(F.when(F.grouping(key) == 0, key) for key in SCHOOL_AND_SUBJECT)
    ).alias("keys")
    aggregated = materialize(
        grouped.agg(
            grouping_label, *alias_columns(_final_grade_aggregates() | correlations)
        )
    )

    def select_grouping_set(keys: Sequence[str], metrics: Iterable[str]) -> DataFrame:
        df = aggregated.filter(F.col("keys") == " ".join(keys))
        # The global aggregate must return a row even when the gold table is empty.
        return (
            df.select(*keys, *metrics)
            if keys
            else df.agg(*(F.max(name).alias(name) for name in metrics))
        )

    return [
        select_grouping_set(SCHOOL_AND_SUBJECT, _final_grade_aggregates()),
        *(select_grouping_set(keys, correlations) for keys in groupings),
    ]


def final_grade_averages(gold: DataFrame) -> DataFrame:
    """Return the rounded mean ``avg_g3`` and row count ``n`` per school and subject."""
    return as_averages(final_grade_stats(gold))


def as_averages(stats: DataFrame) -> DataFrame:
    """Project the output of :func:`final_grade_stats` to the :func:`final_grade_averages` schema."""
    return stats.selectExpr(
        *SCHOOL_AND_SUBJECT, "avg_final AS avg_g3", "total_students AS n"
    )


def pivot_averages_by_subject(gold: DataFrame) -> DataFrame:
    """Pivot the rounded mean final grade to one row per school and one column per subject."""
    means = {
        subject: F.avg(F.when(F.col("subject") == subject, finite("g3")))
        for subject in pupils.SUBJECTS
    }
    return gold.groupBy("school").agg(
        *(
            round_half_away(mean, DECIMAL_PLACES).alias(f"avg_{subject.lower()}")
            for subject, mean in means.items()
        )
    )


def grade_correlations(
    gold: DataFrame,
    pairs: Mapping[str, tuple[str, str]] = GRADE_PAIRS,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute the Pearson correlation of each named pair of grades, overall or per group."""
    return gold.groupBy(*group_columns).agg(
        *(pearson(finite(x), finite(y)).alias(name) for name, (x, y) in pairs.items())
    )


def final_grade_percentiles(
    gold: DataFrame, percentiles: Mapping[str, float] = KPI_PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of the final grade and the row count ``n`` per subject."""
    return exact_percentiles(gold, ["subject"], "g3", percentiles).select(
        "subject", *percentiles, "n"
    )


def export_kpis(gold: DataFrame, output: str, run_ts: str) -> dict[str, DataFrame]:
    """Write each KPI table as CSV under its name and the run timestamp, and return the written tables."""
    (stats, correlations), percentiles = run_concurrently(
        gold.sparkSession,
        lambda: grade_summaries(gold, GRADE_PAIRS, [()]),
        lambda: final_grade_percentiles(gold),
    )
    tables = {
        "kpi_avg_by_school_subject": _sort_by_mean_desc(stats),
        "kpi_corr": correlations,
        "kpi_percentiles": percentiles.orderBy(*ascending("subject")),
    }
    write_tasks = (
        partial(write_csv, df, snapshot_path(join(output, name), run_ts))
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(gold.sparkSession, *write_tasks)))


def _final_grade_aggregates() -> dict[str, Column]:
    return {
        "avg_final": round_half_away(F.avg(finite("g3")), DECIMAL_PLACES),
        "total_students": F.count("*"),
        "stddev_final": round_half_away(F.stddev_samp(finite("g3")), DECIMAL_PLACES),
    }


def _sort_by_mean_desc(stats: DataFrame) -> DataFrame:
    return stats.orderBy(*descending("avg_final"), *ascending(*SCHOOL_AND_SUBJECT))
