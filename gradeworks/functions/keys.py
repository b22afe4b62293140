"""Fixed-width hash keys derived from multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.columns import quoted
from gradeworks.functions.numbers import plain_decimal


def row_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build the published row key: the MD5 hex digest of the column values joined by ``|``.

    Strings are used as is, numbers are formatted as plain decimals, null and NaN become ``nan``, and
    missing columns become empty strings. An integer value gives the same key regardless of column type.
    """
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}

    def format_key_part(name: str) -> Column:
        dtype = dtypes.get(name.lower())
        if dtype is None:
            return F.lit("")
        text = (
            plain_decimal(name)
            if dtype in ("float", "double")
            else F.col(name).cast("string")
        )
        return F.coalesce(text, F.lit("nan"))

    return F.md5(F.concat_ws("|", *map(format_key_part, columns)))


def as_json_array(columns: Sequence[str]) -> Column:
    """Encode string and numeric columns as a JSON array. Results match exactly when all columns do (null-safe)."""
    return F.to_json(
        F.expr(f"array({', '.join(f'string({quoted(name)})' for name in columns)})")
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash the columns into a 16-byte fingerprint for null-safe equality comparison.

    Shuffling the hash instead of dozens of columns, some of them free text, keeps rows narrow. It is a
    truncated SHA-256 of an unambiguous encoding, so the risk of accidental collisions is negligible.
    """
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), 1, 16)
