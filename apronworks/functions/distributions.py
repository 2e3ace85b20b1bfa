"""Tail probabilities for test statistics, which Spark has no built-in functions for.

The column functions are pandas UDFs, intended for data already aggregated to one row per test.
The expansions follow the NIST Digital Library of Mathematical Functions, chapter 8.
"""

import math
from itertools import count

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from apronworks.functions.columns import ColumnOrName

_TOLERANCE = 1e-15
_TINY = 1e-300

# Above this many degrees of freedom, Student's t uses the normal approximation with a first-order
# correction, which is then more accurate than a difference of log-gamma values.
_NORMAL_APPROX_DOF = 1e5


def _incomplete_beta(a: float, b: float, x: float, complement: float) -> float:
    """Evaluate the regularised incomplete beta function at ``x``, given ``complement`` = 1 - x."""
    if x == 0:
        return 0.0
    if x * (b + 1) > complement * (a + 1):
        return 1 - _incomplete_beta(b, a, complement, x)
    continued_fraction = 1.0
    lentz_c = 1.0
    lentz_d = 0.0
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        lentz_c = (1 + term / lentz_c) or _TINY
        lentz_d = 1 / ((1 + term * lentz_d) or _TINY)
        continued_fraction *= lentz_c * lentz_d
        if abs(lentz_c * lentz_d - 1) < _TOLERANCE:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(complement) - log_beta) / (
        a * continued_fraction
    )


def two_sided_t_tail(t: float, dof: float) -> float:
    """Return the two-sided tail probability of Student's t with ``dof`` degrees of freedom."""
    t, t_squared = abs(t), t * t
    if math.isinf(t_squared):
        return 0.0
    if dof > _NORMAL_APPROX_DOF:
        density = math.exp(-t_squared / 2) / math.sqrt(2 * math.pi)
        return math.erfc(t / math.sqrt(2)) + density * t * (t_squared + 1) / (2 * dof)
    return _incomplete_beta(
        dof / 2, 0.5, dof / (dof + t_squared), t_squared / (dof + t_squared)
    )


def chi_square_tail(statistic: float, dof: float) -> float:
    """Return the chi-square upper tail probability, computed as a finite sum for integer ``dof``."""
    if dof == 0 or statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    powers = (dof / 2 - step for step in range(1, int(dof) // 2 + 1))
    series_sum = math.fsum(
        math.exp(p * math.log(half_statistic) - half_statistic - math.lgamma(p + 1))
        for p in powers
    )
    return min(
        1.0, series_sum + (math.erfc(math.sqrt(half_statistic)) if dof % 2 else 0.0)
    )


def _p_value(tail_fn, statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    @pandas_udf("double")
    def p_value(statistics: pd.Series, dofs: pd.Series) -> pd.Series:
        p_values = [
            None if pd.isna(s) or pd.isna(d) else tail_fn(s, d)
            for s, d in zip(statistics, dofs)
        ]
        return pd.Series(p_values, dtype="float64")

    return p_value(statistic, dof)


def t_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of a t statistic; null if either input is null."""
    return _p_value(two_sided_t_tail, statistic, dof)


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the p-value of a chi-square statistic; 1 if ``dof`` is 0."""
    return _p_value(chi_square_tail, statistic, dof)
