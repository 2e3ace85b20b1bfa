"""Exact area under the ROC curve (AUC)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from apronworks.functions import safe_ratio
from apronworks.operators.segments import with_running_totals


def roc_auc(
    df: DataFrame, is_positive: Column, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC per group as the fraction of correctly ranked positive-negative pairs, counting ties as half.

    Uses a cumulative count of negatives over the distinct scores, so no pairwise join or binning
    is needed. Rows where the score or ``is_positive`` is null are excluded.
    """
    score_counts = (
        df.filter(col(score_col).isNotNull())
        .groupBy(*by, score_col)
        .agg(
            count_if(is_positive).alias("_positives"),
            count_if(~is_positive).alias("_negatives"),
        )
    )
    cumulative_counts = with_running_totals(
        score_counts, by, [score_col], {"_not_above": col("_negatives")}
    )
    concordant_pairs = col("_positives") * (col("_not_above") - col("_negatives") / 2)
    positives, negatives = (
        coalesce(F.sum(c), lit(0)) for c in ("_positives", "_negatives")
    )
    return cumulative_counts.groupBy(*by).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        safe_ratio(F.sum(concordant_pairs), positives.cast("double") * negatives).alias(
            "auc"
        ),
    )
