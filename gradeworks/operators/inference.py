"""Type inference for string columns, based on all of their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.columns import with_expensive_columns
from gradeworks.functions.numbers import parse_double, parse_plain_integer

# Ordered from narrowest to widest: each type can represent all values of the preceding types.
_TYPES = ("empty", "integer", "double", "string")
_PARSERS = {"integer": parse_plain_integer, "double": parse_double}


def inferred_type(column: str) -> Column:
    """Aggregate to the narrowest of ``empty``, ``integer``, ``double`` and ``string`` that fits all values."""
    type_index = (
        F.when(F.isnull(column), 0)
        .when(parse_plain_integer(column).isNotNull(), 1)
        .when(parse_double(column).isNotNull(), 2)
        .otherwise(3)
    )
    return F.lit(list(_TYPES))[F.coalesce(F.max(type_index), F.lit(0))]


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns whose values are all numeric to their inferred type. Inference takes one scan."""
    values_df = df.select(F.posexplode(F.array(*columns).cast("array<string>")))
    types = {
        columns[pos]: dtype
        for pos, dtype in values_df.groupBy("pos").agg(inferred_type("col")).collect()
    }
    numeric_columns = {
        name: _PARSERS[dtype](name)
        for name, dtype in types.items()
        if dtype in _PARSERS
    }
    return with_expensive_columns(df, numeric_columns, per_step=8)
