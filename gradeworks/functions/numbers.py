"""Number parsing, rounding and formatting.

A valid numeric string has an optional sign, ASCII digits with an optional decimal point, and an optional
exponent. Its value must be finite, and surrounding ASCII whitespace is allowed. Anything else is invalid.
Spark's casts are too permissive (``12d``, ``NaN``, ``0x1p3``), so every cast is guarded by a regex.

The parsers are applied to dozens of columns per job. They are written as SQL strings, which need a single
call to Spark, whereas building the same expression with the Column API takes hundreds.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeworks.functions.columns import ColumnOrName, as_column, quoted

_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_PLAIN_INTEGER = r"\A\s*+[+-]?+\d++\s*+\z"
_ZERO = r"\A[^1-9eE]*+(?:[eE]|\z)"
_OVER_19_DIGITS = r"\A[^1-9eE]*+[1-9](?:\.?+\d){18}[0.]*+[1-9]"
_MAX_EXACT_INTEGER = float(2**53)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value.cast("double")) <= sys.float_info.max, value)


def parse_double(column: str) -> Column:
    """Parse a numeric string as a double, returning null for invalid input."""
    text = f"string({quoted(column)})"
    value = f"try_cast({text} AS DOUBLE)"
    return F.expr(
        f"if({text} RLIKE r'{_NUMBER}' AND abs({value}) < double('inf'), {value}, NULL)"
    )


def parse_plain_integer(column: str) -> Column:
    """Parse an integer string (no decimal point or exponent) as a bigint; null if invalid or out of range."""
    text = f"string({quoted(column)})"
    return F.expr(
        f"if({text} RLIKE r'{_PLAIN_INTEGER}', try_cast({text} AS BIGINT), NULL)"
    )


def parse_bigint(column: str) -> Column:
    """Parse a numeric string such as ``12.0`` or ``120E-1`` as a bigint; null unless the conversion is exact.

    Doubles lose precision above 2**53, so the double cast is only a range check, needed because Spark's decimal
    cast fails on extreme exponents. Remaining values have at most 19 digits and fit ``decimal(38,19)`` exactly.
    """
    text = f"string({quoted(column)})"
    decimal_value = f"try_cast({text} AS DECIMAL(38, 19))"
    return F.expr(f"""CASE
            WHEN {text} RLIKE r'{_PLAIN_INTEGER}' THEN try_cast({text} AS BIGINT)
            WHEN {text} NOT RLIKE r'{_NUMBER}' OR {text} RLIKE r'{_OVER_19_DIGITS}' THEN NULL
            WHEN {text} RLIKE r'{_ZERO}' THEN 0
            WHEN abs(try_cast({text} AS DOUBLE)) NOT BETWEEN 1 AND 1E19 THEN NULL
            WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS BIGINT)
        END""")


def round_half_away(value: ColumnOrName, decimals: int) -> Column:
    """Round a double to ``decimals`` places by scaling it, with ties rounded away from zero.

    Spark's ``round`` uses the decimal representation, so it returns 1.01 for the double 1.005, whose binary
    value is just below the midpoint. Published KPIs round the binary value, which gives 1.0.
    """
    scale = float(10**decimals)
    value = as_column(value)
    return F.when(
        F.abs(value) < _MAX_EXACT_INTEGER, F.round(value * scale) / scale
    ).otherwise(value)


def round_ratio_half_even(
    numerator: Column, denominator: Column, decimals: int
) -> Column:
    """Round the exact quotient of two integers half to even; null unless the denominator is positive.

    Using floating-point division first would shift an exact tie, such as 10.075, off the midpoint.
    """
    divisor = F.when(denominator > 0, denominator)
    scaled = numerator * 10**decimals
    remainder = F.pmod(scaled, divisor)
    quotient = F.call_function("div", scaled - remainder, divisor)
    should_round_up = 2 * remainder + F.pmod(quotient, 2) > divisor
    return (quotient + should_round_up.cast("int")) / float(10**decimals)


def plain_decimal(column: str) -> Column:
    """Format a double without an exponent or redundant digits (``15``, ``9.75``, ``inf``); null for NaN.

    Before version 19, Java may print more digits than a double needs, such as 1.9999999999999998E23 for
    2E23. Output of up to 15 digits is already minimal; beyond that, search for the shortest that round-trips.
    """
    value = f"double({quoted(column)})"
    abs_value = f"abs({value})"
    return F.expr(f"""CASE
            WHEN {abs_value} < {_MAX_EXACT_INTEGER}D AND {value} = rint({value}) THEN string(bigint({value}))
            WHEN {abs_value} >= 0.001D AND {abs_value} < 1E7 AND length(string({value})) <= 16 THEN string({value})
            WHEN {abs_value} = double('inf') THEN if({value} < 0, '-inf', 'inf')
            WHEN {abs_value} < double('inf') THEN if({value} < 0, '-', '') || {_expand_exponent_sql(_shortest_scientific_sql(abs_value))}
        END""")


def _shortest_scientific_sql(abs_value: str) -> str:
    """Build SQL that formats a positive double in the shortest scientific notation that round-trips.

    Java's formatting already rounds large integers, so their digits are taken from the exact bigint value.
    """
    int_value = f"bigint({abs_value})"
    divisor = "bigint(pow(10, 18 - step))"
    candidate = f"""if(
        {abs_value} >= {_MAX_EXACT_INTEGER}D AND {abs_value} < {float(2**63)}D,
        ({int_value} div {divisor} + int({int_value} % {divisor} * 2 > {divisor})) || 'e' || (18 - step),
        format_string('%.' || step || 'e', {abs_value})
    )"""
    return f"filter(transform(sequence(0, 18), step -> {candidate}), text -> double(text) = {abs_value})[0]"


def _expand_exponent_sql(text: str) -> str:
    """Build SQL that converts scientific notation such as ``1.25e-3`` to plain decimal notation."""
    digits = "replace(split_part(text, 'e', 1), '.')"
    decimal_pos = "(regexp_instr(text, '[.e]') - 1 + int(split_part(text, 'e', 2)))"
    expanded = f"""CASE
        WHEN {decimal_pos} <= 0 THEN '0.' || repeat('0', -{decimal_pos}) || {digits}
        WHEN {decimal_pos} >= length({digits}) THEN rpad({digits}, {decimal_pos}, '0')
        ELSE left({digits}, {decimal_pos}) || '.' || substr({digits}, {decimal_pos} + 1)
    END"""
    return f"transform(array({text}), text -> {expanded})[0]"
