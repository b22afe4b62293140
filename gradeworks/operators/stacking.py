"""Helpers to union DataFrames with different sources or schemas and extract sections from the result."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_source(df: DataFrame, source_col: str, label: str) -> DataFrame:
    """Add a column that identifies the source of the rows."""
    return df.withColumn(source_col, F.lit(label))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping first-seen column order and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sources(sources: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, appending each source's label as ``source_col``. Duplicates are preserved."""
    return union_by_name(
        tag_source(df, source_col, label) for label, df in sources.items()
    )


def stack_sections(
    sections: Mapping[str, DataFrame], section_col: str = "section"
) -> DataFrame:
    """Union DataFrames with different schemas, prepending each section's name as ``section_col``."""
    return union_by_name(
        df.select(F.lit(name).alias(section_col), "*") for name, df in sections.items()
    )


def select_section(
    df: DataFrame,
    name: str,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    drop_incomplete: bool = False,
    section_col: str = "section",
) -> DataFrame:
    """Select ``keep`` and ``columns`` from one section, optionally dropping rows with null or NaN in ``columns``."""
    section_df = df.filter(F.col(section_col) == name).select(*keep, *columns)
    return section_df.dropna(subset=list(columns)) if drop_incomplete else section_df
