"""Significance tests and confidence intervals, computed per ``by`` group or globally if ``by`` is empty."""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    try_element_at,
    var_samp,
    when,
)

from apronworks.functions import safe_ratio
from apronworks.functions.distributions import chi_square_p_value, t_p_value
from apronworks.operators.reshape import attach

ALPHA = 0.05


def welch_t_test(
    df: DataFrame,
    arm_col: str,
    value_col: str,
    arms: Mapping[str, object],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Test whether the mean of ``value_col`` differs between two arms, without assuming equal variance.

    ``arms`` maps an output column prefix to each arm's value in ``arm_col``. The t-statistic is the first arm
    minus the second. The result is null if an arm has fewer than two values or both have zero variance.
    """
    first_arm, second_arm = arms
    samples = {
        name: when(col(arm_col) == level, col(value_col))
        for name, level in arms.items()
    }
    moments = df.groupBy(*by).agg(
        *[count(sample).alias(f"{name}_n") for name, sample in samples.items()],
        *[avg(sample).alias(f"{name}_mean") for name, sample in samples.items()],
        array(*[safe_ratio(var_samp(s), count(s)) for s in samples.values()]).alias(
            "_errors"
        ),
        greatest(*[F.min(s) < F.max(s) for s in samples.values()]).alias("_varies"),
    )
    squared_std_errors = [col("_errors")[index] for index in range(2)]
    variance = when(col("_varies"), squared_std_errors[0] + squared_std_errors[1])
    mean_diff = col(f"{first_arm}_mean") - col(f"{second_arm}_mean")
    dof_terms = [
        safe_ratio(se_sq**2, col(f"{name}_n") - 1)
        for name, se_sq in zip(arms, squared_std_errors)
    ]
    return (
        moments.withColumn("t_statistic", safe_ratio(mean_diff, sqrt(variance)))
        .withColumn("dof", safe_ratio(variance**2, dof_terms[0] + dof_terms[1]))
        .withColumn("p_value", t_p_value("t_statistic", "dof"))
        .withColumn("significant", col("p_value") < alpha)
        .drop("_errors", "_varies")
    )


def contingency_table(
    df: DataFrame, row_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``observed`` and ``expected`` counts for all combinations of values present, including empty cells.

    ``label_col`` should be the low-cardinality column, such as an outcome. Rows with a null in either
    column are excluded.
    """
    cell_counts = (
        df.dropna(subset=[row_col, label_col])
        .groupBy(*by, row_col, label_col)
        .agg(count("*").alias("n"))
    )
    counts_by_label = map_from_entries(collect_list(struct(label_col, "n")))
    row_totals = cell_counts.groupBy(*by, row_col).agg(
        counts_by_label.alias("_cells"), F.sum("n").alias("_row_total")
    )
    label_totals = (
        cell_counts.groupBy(*by, label_col)
        .agg(F.sum("n").alias("n"))
        .groupBy(*by)
        .agg(counts_by_label.alias("_label_totals"), F.sum("n").alias("_grand_total"))
    )
    all_cells = attach(row_totals, label_totals, by).select(
        "*", explode("_label_totals").alias(label_col, "_total")
    )
    observed = coalesce(try_element_at("_cells", col(label_col)), lit(0))
    expected = col("_row_total").cast("double") * col("_total") / col("_grand_total")
    return all_cells.select(
        *by, row_col, label_col, observed.alias("observed"), expected.alias("expected")
    )


def chi_square_test(
    df: DataFrame,
    row_col: str,
    label_col: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Test two columns for independence, with Yates' correction at one degree of freedom."""
    abs_diff = F.abs(col("observed") - col("expected"))
    table_stats = (
        contingency_table(df, row_col, label_col, by)
        .groupBy(*by)
        .agg(
            coalesce(F.sum("observed"), lit(0)).alias("n"),
            count("*").alias("_cells"),
            size(collect_set(label_col)).alias("_labels"),
            F.sum(abs_diff**2 / col("expected")).alias("_plain"),
            F.sum(greatest(abs_diff - 0.5, lit(0)) ** 2 / col("expected")).alias(
                "_corrected"
            ),
        )
    )
    dof = ((safe_ratio("_cells", "_labels") - 1) * (col("_labels") - 1)).cast("int")
    statistic = (
        when(dof == 0, 0.0).when(dof == 1, col("_corrected")).otherwise(col("_plain"))
    )
    return (
        table_stats.select(*by, "n", dof.alias("dof"), statistic.alias("statistic"))
        .withColumn("p_value", chi_square_p_value("statistic", "dof"))
        .withColumn("significant", col("p_value") < alpha)
    )


def wilson_interval(
    df: DataFrame, label_col: str, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Compute the rate of a 0/1 label, its Wilson score interval and the error bar lengths."""
    z = NormalDist().inv_cdf(1 - alpha / 2)
    n = col("n")
    failures = col("failures")
    rate = col("failure_rate")
    centre = (failures + z * z / 2) / (n + z * z)
    half_width = z * sqrt(failures * (1 - rate) + z * z / 4) / (n + z * z)
    return (
        df.groupBy(*by)
        .agg(
            count(label_col).alias("n"), count_if(col(label_col) == 1).alias("failures")
        )
        .withColumn("failure_rate", safe_ratio(failures, n))
        .withColumn("ci_low", when(rate == 0, 0.0).otherwise(centre - half_width))
        .withColumn("ci_high", when(rate == 1, 1.0).otherwise(centre + half_width))
        .withColumns(
            {"error_low": rate - col("ci_low"), "error_high": col("ci_high") - rate}
        )
    )
