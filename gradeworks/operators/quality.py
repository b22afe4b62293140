"""Row-level data quality rules, pass/fail statuses and failure breakdowns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gradeworks.errors import EmptyTableError
from gradeworks.functions.columns import (
    get_missing_columns,
    all_of,
    get_float_columns,
    holds,
    alias_columns,
    quoted,
    record,
    with_expensive_columns,
)
from gradeworks.functions.keys import row_key
from gradeworks.functions.statistics import total
from gradeworks.operators.key_filter import MAY_MATCH_COLUMN, KeyFilter
from gradeworks.operators.stacking import union_by_name
from gradeworks.operators.windows import with_first_and_count
from gradeworks.storage import materialize

PASS = "PASS"
FAIL = "FAIL"
# Maximum fraction of failed rows that a table can have and still pass.
DEFAULT_THRESHOLD = 0.02


@dataclass(frozen=True)
class Rule:
    """A data quality condition that every row should satisfy.

    A row also fails if the condition is null or any of ``inputs`` is NaN. If an input column is
    missing, every row fails and the rule is reported as ``name_if_absent``, when set.
    """

    name: str
    condition: Column
    inputs: Sequence[str]
    name_if_absent: str | None = None


def not_null(column: str) -> Rule:
    """Build a rule that requires a non-null value. Blank strings pass."""
    return Rule(f"not_null_{column}", F.col(column).isNotNull(), [column])


def between(name: str, column: str, lower: float, upper: float) -> Rule:
    """Build a rule that requires a value within inclusive bounds."""
    return Rule(
        name, F.col(column).between(lower, upper), [column], f"missing_col_{column}"
    )


def at_least(name: str, column: str, lower: float) -> Rule:
    """Build a rule that requires a value greater than or equal to ``lower``."""
    return Rule(name, F.col(column) >= lower, [column], f"missing_col_{column}")


def check_column(rule_name: str) -> str:
    """Return the name of a rule's result column."""
    return f"check_{rule_name.lower()}"


def get_quality_status(failed_ratio: Column, threshold: float) -> Column:
    """Return PASS if the ratio is at most the threshold, FAIL if it is higher, and null if it is null."""
    return F.when(failed_ratio <= threshold, PASS).when(failed_ratio > threshold, FAIL)


def with_quality_status(counts_df: DataFrame, threshold: float) -> DataFrame:
    """Add the unrounded ``failed_ratio`` and ``status``, derived from ``total_rows`` and ``failed_rows``."""
    ratio = F.try_divide("failed_rows", "total_rows")
    return counts_df.withColumns(
        {"failed_ratio": ratio, "status": get_quality_status(ratio, threshold)}
    )


def require_non_empty(df: DataFrame) -> None:
    """Raise if the DataFrame is empty, since it would otherwise pass every rule."""
    if df.isEmpty():
        raise EmptyTableError("The table to check has no rows.")


@dataclass(frozen=True)
class CheckedRows:
    """A batch or streaming DataFrame with one non-null boolean column per rule (true if the row passed).

    ``n_rows`` is populated once a uniqueness check has scanned the data.
    """

    frame: DataFrame
    rule_names: tuple[str, ...]
    n_rows: int | None = None

    @property
    def passed(self) -> Column:
        """Whether the row passes every rule."""
        return all_of(self._result(name) for name in self.rule_names)

    @property
    def failed_rules(self) -> Column:
        """Comma-separated names of the rules that the row fails."""
        return F.concat_ws(
            ",", *(F.when(~self._result(name), name) for name in self.rule_names)
        )

    def failing(self) -> DataFrame:
        """Return the rows that fail any rule, with all input columns and rule results."""
        return self.frame.filter(~self.passed)

    def with_unique_key(
        self, name: str, columns: Sequence[str], position_col: str, key_col: str
    ) -> "CheckedRows":
        """Hash ``columns`` into ``key_col`` and add a uniqueness rule on that key.

        Only the first row per key, ordered by ``position_col``, passes. Duplicates are detected once,
        using only keys and positions. Full rows are shuffled only if they may be duplicates or fail
        another rule.
        """
        keyed_df = self.frame.withColumn(key_col, F.unhex(row_key(self.frame, columns)))
        positions_df = with_first_and_count(
            keyed_df.select(key_col, position_col),
            [key_col],
            position_col,
            "_first",
            "_count",
        )
        observation = Observation()
        positions_df = positions_df.select(position_col, "_first").observe(
            observation, F.count("*").alias("rows")
        )
        duplicates_df = materialize(
            positions_df.filter(F.col(position_col) != F.col("_first"))
            .select(position_col)
            .toDF("_repeat")
        )
        flagged_df = KeyFilter.of(duplicates_df, "_repeat").mark(
            self.frame, position_col
        )
        may_fail = F.col(MAY_MATCH_COLUMN) | ~self.passed
        candidates_df = flagged_df.filter(may_fail).join(
            duplicates_df.hint("merge"), F.col(position_col) == F.col("_repeat"), "left"
        )
        # Literal results let Spark prune the scan of valid rows when a query selects only failed rows.
        valid_df = flagged_df.filter(~may_fail).withColumns(
            {check_column(rule): F.lit(True) for rule in self.rule_names}
        )
        results = {
            key_col: row_key(self.frame, columns),
            check_column(name): F.isnull("_repeat"),
        }
        checked_df = (
            union_by_name([candidates_df, valid_df])
            .withColumns(results)
            .drop("_repeat", MAY_MATCH_COLUMN)
        )
        return CheckedRows(
            checked_df, (*self.rule_names, name), observation.get.get("rows")
        )

    def verdict(
        self, groups: Sequence[str | Column] = (), threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return ``total_rows``, ``failed_rows`` (each counted once), ``failed_ratio`` and ``status`` per group."""
        return with_quality_status(
            self.frame.groupBy(*groups).agg(*self._counts()), threshold
        )

    def tally(self, weight_col: str | None = None) -> DataFrame:
        """Aggregate ``total_rows``, ``failed_rows`` and ``rules`` (most failures first) into one row in one scan.

        If the rows are already grouped by rule results, ``weight_col`` holds each group's row count.
        """
        failures = {
            name: _count_where(~self._result(name), weight_col)
            for name in self.rule_names
        }
        entries = [
            record(order=-count, rule_name=F.lit(name), failed_rows=count)
            for name, count in failures.items()
        ]
        sorted_rules = F.transform(
            F.sort_array(F.array(*entries)), lambda entry: entry.dropFields("order")
        )
        return self.frame.agg(*self._counts(weight_col), sorted_rules.alias("rules"))

    def rule_counts(self) -> DataFrame:
        """Return each rule's failed row count and rank ``rk``. A row is counted under every rule it fails."""
        ranked_df = self.tally().select(F.posexplode("rules"))
        return ranked_df.select("col.*", (F.col("pos") + 1).cast("bigint").alias("rk"))

    def rule_verdicts(
        self, threshold: float = DEFAULT_THRESHOLD, overall_name: str = "any"
    ) -> DataFrame:
        """Return the status of each rule, plus the table-level status in a row named ``overall_name``."""
        entries = F.array_append(
            "rules", record(rule_name=F.lit(overall_name), failed_rows="failed_rows")
        )
        counts_df = self.tally().select("total_rows", F.explode(entries).alias("entry"))
        return with_quality_status(
            counts_df.select("entry.rule_name", "total_rows", "entry.failed_rows"),
            threshold,
        )

    def _counts(self, weight_col: str | None = None) -> list[Column]:
        total_rows = F.count("*") if weight_col is None else total(weight_col)
        return alias_columns(
            {
                "total_rows": total_rows,
                "failed_rows": _count_where(~self.passed, weight_col),
            }
        )

    @staticmethod
    def _result(rule_name: str) -> Column:
        return F.expr(quoted(check_column(rule_name)))


def _count_where(condition: Column, weight_col: str | None) -> Column:
    return (
        F.count_if(condition)
        if weight_col is None
        else total(F.when(condition, F.col(weight_col)))
    )


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> CheckedRows:
    """Evaluate all rules on all rows in a single projection."""
    float_cols = get_float_columns(df)
    results = {}
    for rule in rules:
        if get_missing_columns(df, rule.inputs):
            results[rule.name_if_absent or rule.name] = F.lit(False)
        elif rule.name in results:
            raise ValueError(f"Two rules are named {rule.name}.")
        else:
            has_no_nan = all_of(
                ~F.isnan(name) for name in rule.inputs if name.lower() in float_cols
            )
            results[rule.name] = holds(rule.condition & has_no_nan)
    checks = {check_column(name): result for name, result in results.items()}
    return CheckedRows(df.withColumns(checks), tuple(results))


def evaluate_quality_gate(
    df: DataFrame, rules: Sequence[Rule], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Validate a DataFrame against ``rules``, returning one status row per rule and an overall row named ``any``."""
    require_non_empty(df)
    return apply_rules(df, rules).rule_verdicts(threshold)


def estimate_quality_status(
    checked: CheckedRows, row_id: str, rate: float, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Estimate the quality status from a sample of the rows, with sampling fraction ``rate``.

    Rows are sampled by a hash of their ID, so the sample is independent of their values and
    partitioning, and is deterministic across task retries.
    """
    is_sampled = F.shiftrightunsigned(F.xxhash64(row_id), 11) < F.lit(rate * 2**53)
    ratio = F.try_divide("sample_failed", "sample_rows")
    sample_counts_df = checked.frame.filter(is_sampled).agg(
        F.count("*").alias("sample_rows"),
        F.count_if(~checked.passed).alias("sample_failed"),
    )
    # The total row count reads no columns, so rules are evaluated only on the sampled rows.
    combined_df = union_by_name(
        [checked.frame.agg(F.count("*").alias("total_rows")), sample_counts_df]
    )
    counts_df = combined_df.agg(
        *(F.max(name).alias(name) for name in combined_df.columns)
    )
    return counts_df.withColumns(
        {
            "est_failed_ratio": ratio,
            "likely_status": get_quality_status(ratio, threshold),
        }
    )


def count_domain_values(
    df: DataFrame, conditions: Mapping[str, Column], row_id: str
) -> DataFrame:
    """Count missing (null or NaN), valid and invalid values per column, and report the first invalid row ID."""
    float_cols = get_float_columns(df)

    def build_validity_flag(name: str) -> Column:
        value = F.nanvl(name, F.lit(None)) if name.lower() in float_cols else name
        return F.when(F.isnotnull(value), holds(conditions[name]))

    def build_counts(name: str) -> Column:
        first_invalid = F.expr(
            f"min(if(NOT {quoted(name)}, {quoted(row_id)}, NULL)) AS first_invalid_row_id"
        )
        fields = {
            "column_name": F.lit(name),
            "n_known": F.count(name),
            "n_valid": F.count_if(name),
        }
        return F.struct(*alias_columns(fields), first_invalid)

    flagged_df = with_expensive_columns(
        df, {name: build_validity_flag(name) for name in conditions}, per_step=12
    )
    totals_df = flagged_df.agg(
        F.count("*").alias("n_rows"),
        F.array(*map(build_counts, conditions)).alias("columns"),
    )
    return totals_df.select("n_rows", F.inline("columns")).selectExpr(
        "column_name",
        "n_rows - n_known AS n_null",
        "n_valid",
        "n_known - n_valid AS n_invalid",
        "first_invalid_row_id",
    )
