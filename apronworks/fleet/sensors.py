"""Sensor statistics by component status: operating ranges and ROC AUC for alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from apronworks.fleet.vocabulary import SENSORS, STATUSES, has_status, is_alert
from apronworks.operators.reshape import melt, fill_missing_groups
from apronworks.operators.sketches import aggregate_in_stages
from apronworks.stats.roc import roc_auc

RANGE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _unpivot_sensors(telemetry: DataFrame) -> DataFrame:
    return melt(
        telemetry.filter(has_status(*STATUSES)), SENSORS, "sensor", keep=["status"]
    )


def compute_operating_ranges(
    telemetry: DataFrame, sketch_size: int = 8_000
) -> DataFrame:
    """Compute the count, min, max and KLL sketch quantiles per sensor and known status.

    At the default sketch size, 99% of the estimates have a rank error below 0.0004.
    """
    sketch = kll_sketch_agg_double("value", sketch_size)
    aggregations = {
        "n": (count("*"), F.sum),
        "min": (F.min("value"), F.min),
        "max": (F.max("value"), F.max),
        "sketch": (sketch, lambda name: kll_merge_agg_double(name, sketch_size)),
    }
    ranges = aggregate_in_stages(
        _unpivot_sensors(telemetry), ["sensor", "status"], aggregations
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit(list(RANGE_QUANTILES.values()))
    )
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(RANGE_QUANTILES)
    ]
    return ranges.select("sensor", "status", "n", "min", *quantiles, "max")


def compute_sensor_auc(telemetry: DataFrame) -> DataFrame:
    """Compute each sensor's exact ROC AUC for distinguishing alerts from other known statuses.

    The AUC is below 0.5 for a sensor whose value decreases with wear.
    """
    auc_scores = roc_auc(
        _unpivot_sensors(telemetry), is_alert(), "value", by=["sensor"]
    )
    return fill_missing_groups(
        auc_scores, "sensor", SENSORS, counts=["positives", "negatives"]
    )
