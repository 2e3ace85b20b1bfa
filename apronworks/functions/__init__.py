"""Column functions. All are native Spark expressions except the p-value pandas UDFs."""

from apronworks.functions.columns import ColumnOrName, as_column, flag, surrogate_key
from apronworks.functions.documents import parse_object, quoted_numbers
from apronworks.functions.numeric import cents_to_dollars, safe_ratio
from apronworks.functions.temporal import (
    boundary_diff,
    epoch_micros,
    iso_date,
    iso_time,
)

__all__ = [
    "ColumnOrName",
    "as_column",
    "boundary_diff",
    "cents_to_dollars",
    "epoch_micros",
    "flag",
    "iso_date",
    "iso_time",
    "parse_object",
    "quoted_numbers",
    "safe_ratio",
    "surrogate_key",
]
