"""Grade analytics by school and background attribute. Rows with out-of-range grades are excluded."""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeworks import pupils
from gradeworks.functions.columns import record, explode_structs
from gradeworks.functions.features import threshold_flag
from gradeworks.functions.statistics import pearson, snap_to_zero
from gradeworks.operators import quantiles
from gradeworks.operators.joins import join_null_safe
from gradeworks.operators.quantiles import FREQUENCY_COLUMN, VALUE_COLUMN
from gradeworks.operators.ranking import RANK_COLUMN, rank_with_ties, top_k_with_ties
from gradeworks.plans.kpis import KPI_PERCENTILES, SCHOOL_AND_SUBJECT
from gradeworks.plans.report import RANKING_COLUMNS, TOP_K
from gradeworks.plans.rules import valid_grades
from gradeworks.storage import materialize

BACKGROUND_COLUMNS = tuple(name for name in pupils.CATEGORIES if name != "subject")


def report_cards(gold: DataFrame) -> DataFrame:
    """Compute KPIs per school and subject, and rank schools by mean final grade within each subject."""
    valid_df = gold.filter(valid_grades("g3"))
    kpis_df = valid_df.groupBy(*SCHOOL_AND_SUBJECT).agg(
        *_outcome_aggregates(),
        snap_to_zero(pearson(F.when(valid_grades("g1"), F.col("g1")), "g3")).alias(
            "corr_g1_g3"
        ),
    )
    ranked_df = rank_with_ties(
        materialize(kpis_df), ["subject"], ["avg_g3"]
    ).withColumnRenamed(RANK_COLUMN, "school_rank")
    percentiles_df = quantiles.exact_percentiles(
        valid_df, SCHOOL_AND_SUBJECT, "g3", KPI_PERCENTILES
    ).drop("n")
    return join_null_safe(ranked_df, percentiles_df, SCHOOL_AND_SUBJECT).select(
        *SCHOOL_AND_SUBJECT,
        "n",
        "avg_g3",
        "pass_rate",
        *KPI_PERCENTILES,
        "corr_g1_g3",
        "school_rank",
    )


def honour_roll(gold: DataFrame) -> DataFrame:
    """Return the top ten rows per school and subject, including ties."""
    valid_df = gold.filter(valid_grades(*pupils.GRADES)).select(
        "row_id", *SCHOOL_AND_SUBJECT, *pupils.GRADES
    )
    return top_k_with_ties(valid_df, SCHOOL_AND_SUBJECT, RANKING_COLUMNS, TOP_K)


def kpi_cube(gold: DataFrame) -> DataFrame:
    """Compute final-grade KPIs for every grouping set of school, subject and sex.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: school = 4, subject = 2, sex = 1. Subtotals
    are computed from the grade histogram to avoid expanding or shuffling the input rows.
    """
    dimensions = [*SCHOOL_AND_SUBJECT, "sex"]
    histogram_df = quantiles.build_histogram(
        gold.filter(valid_grades("g3")), dimensions, "g3"
    )
    grouping_sets = [
        [VALUE_COLUMN, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    counts_df = histogram_df.groupingSets(grouping_sets, VALUE_COLUMN, *dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN),
    )
    cube_df = quantiles.summarize_histogram(
        materialize(counts_df),
        ["rolled_up", *dimensions],
        {"median_g3": 0.5},
        n=quantiles.row_count(),
        avg_g3=quantiles.mean_value(),
        pass_rate=quantiles.share_at_least(pupils.PASS_MARK),
    )
    return cube_df.select(
        "rolled_up", *dimensions, "n", "avg_g3", "median_g3", "pass_rate"
    )


def attribute_pass_rates(gold: DataFrame) -> DataFrame:
    """Compute KPIs per subject and background attribute value, with the lift over the subject's pass rate."""
    valid_df = gold.filter(valid_grades("g3"))
    unpivoted_df = valid_df.unpivot(
        ["subject", "g3"], list(BACKGROUND_COLUMNS), "attribute_name", "attribute_value"
    )
    rates_df = unpivoted_df.groupBy("subject", "attribute_name", "attribute_value").agg(
        *_outcome_aggregates()
    )
    baseline_df = (
        valid_df.groupBy("subject")
        .agg(*_outcome_aggregates())
        .selectExpr("subject", "pass_rate AS subject_rate")
    )
    joined_df = join_null_safe(rates_df, baseline_df, ["subject"])
    return joined_df.withColumn(
        "pass_lift", F.try_divide("pass_rate", "subject_rate")
    ).drop("subject_rate")


def grade_progression(gold: DataFrame) -> DataFrame:
    """Count integer grade transitions between periods, with each one's share of its starting grade's total."""

    def build_transition(from_column: str, to_column: str) -> Column:
        from_grade, to_grade = (
            F.floor(grade).cast("int") for grade in (from_column, to_column)
        )
        transition = record(
            step=F.lit(f"{from_column}_{to_column}"),
            from_grade=from_grade,
            to_grade=to_grade,
        )
        return F.when(valid_grades(from_column, to_column), transition)

    transitions_df = gold.select(
        "subject",
        explode_structs(build_transition(*pair) for pair in pairwise(pupils.GRADES)),
    ).dropna(subset="step")
    partition_keys = ["subject", "step", "from_grade"]
    counts_df = transitions_df.groupBy(*partition_keys, "to_grade").agg(
        F.count("*").alias("n")
    )
    # Window partitions are bounded: each has at most one row per integer grade.
    return counts_df.withColumn(
        "from_share", F.col("n") / F.sum("n").over(Window.partitionBy(*partition_keys))
    )


def _outcome_aggregates() -> list[Column]:
    passed = threshold_flag("g3", pupils.PASS_MARK)
    return [
        F.count("*").alias("n"),
        F.avg("g3").alias("avg_g3"),
        F.avg(passed).alias("pass_rate"),
    ]
