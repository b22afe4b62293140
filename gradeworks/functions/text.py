"""Column expressions for strings and file paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeworks.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def base_name(path: ColumnOrName) -> Column:
    """Return the last path component, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def contains_keyword(text: ColumnOrName, keyword: str) -> Column:
    """Check whether the text contains the ASCII keyword (case-insensitive)."""
    return as_column(text).rlike(f"(?i){re.escape(keyword)}")


def is_csv(path: ColumnOrName) -> Column:
    """Check whether the path ends in ``.csv`` (case-insensitive)."""
    return as_column(path).rlike(r"(?i)\.csv\z")
