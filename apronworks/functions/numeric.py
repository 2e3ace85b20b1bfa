"""Column functions for monetary amounts and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from apronworks.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(16,2)"
MONEY_TOTAL_TYPE = "decimal(26,2)"


def cents_to_dollars(cents: ColumnOrName) -> Column:
    """Convert integer cents to exact decimal dollars, so that sums can be compared for equality."""
    return (as_column(cents).cast("decimal(16,0)") * expr("0.01BD")).cast(MONEY_TYPE)


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int | None = None
) -> Column:
    """Divide two columns, returning null on a zero denominator. Round half up if ``scale`` is given."""
    ratio = try_divide(numerator, denominator)
    return ratio if scale is None else F.round(ratio, scale)
