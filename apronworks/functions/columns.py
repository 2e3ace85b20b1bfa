"""Column helpers for surrogate keys and boolean flags."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

ColumnOrName = Column | str

# Null placeholder and separator for surrogate keys. Changing either invalidates stored keys.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name."""
    return col(column) if isinstance(column, str) else column


def flag(column: ColumnOrName, value: object) -> Column:
    """Compare the column to ``value`` with null-safe equality, so the result is never null."""
    return as_column(column).eqNullSafe(value)


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Build a deterministic MD5 key from the columns, distinguishing null from an empty string."""
    parts = [coalesce(as_column(c).cast("string"), lit(NULL_KEY_PART)) for c in columns]
    return md5(concat_ws(KEY_SEPARATOR, *parts))
