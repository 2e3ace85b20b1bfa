"""Component degradation analysis: status history, funnel, transitions and alert episodes."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    when,
)

from apronworks.fleet.staging import expand_properties
from apronworks.fleet.trends import SERIES_KEYS, SERIES_ORDER
from apronworks.fleet.vocabulary import (
    ALERT_STATUSES,
    CRITICAL,
    SEVERITY,
    STATUSES,
    has_status,
    is_alert,
    reading_date,
)
from apronworks.functions import epoch_micros, safe_ratio
from apronworks.functions.temporal import MICROS_PER_HOUR
from apronworks.operators.segments import Segments, file_position, drop_segment_columns
from apronworks.operators.selection import drop_nulls
from apronworks.sources.scratch import materialize


def build_status_history(telemetry: DataFrame) -> DataFrame:
    """Return the first date each component was seen in each status. ``days_in_status`` counts readings."""
    return telemetry.groupBy("component_id", "component_type", "status").agg(
        F.min(reading_date()).alias("first_seen_date"),
        count("*").alias("days_in_status"),
    )


def build_degradation_funnel(telemetry: DataFrame) -> DataFrame:
    """Count components ever seen in each status, per type, with ratios between consecutive stages.

    Reading order is ignored, so a ratio can exceed 1; :func:`compute_status_transitions` is order-aware.
    """
    stages = [status.lower() for status in STATUSES]
    counts = [
        count(when(has_status(status), col("component_id"))).alias(f"{stage}_count")
        for status, stage in zip(STATUSES, stages)
    ]
    rates = {
        f"{from_stage}_to_{to_stage}_rate": safe_ratio(
            f"{to_stage}_count", f"{from_stage}_count", scale=4
        )
        for from_stage, to_stage in pairwise(stages)
    }
    return (
        build_status_history(telemetry)
        .groupBy("component_type")
        .agg(*counts)
        .withColumns(rates)
    )


def _with_previous_status(
    telemetry: DataFrame, total: int | None, alert_fields: Sequence[str] = ()
) -> tuple[Segments, DataFrame]:
    """Add ``from_status`` to deduplicated readings that have a component, timestamp and known status."""
    valid_readings = drop_nulls(
        telemetry.filter(has_status(*STATUSES)), ["component_id", "reading_timestamp"]
    )
    parse_alerts = partial(expand_properties, fields=alert_fields, only_if=is_alert())

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "from_status": lag("status").over(window),
            # Duplicates are adjacent in window order, so deduplication needs no extra shuffle.
            "_is_copy": lag("reading_id").over(window).eqNullSafe(col("reading_id")),
        }

    segments = Segments.plan(telemetry, SERIES_KEYS, SERIES_ORDER, total)
    segmented_readings = segments.place(valid_readings, file_position(valid_readings))
    lagged_readings = segments.look_back(
        segmented_readings, 1, ["status"], build_lag_columns, parse_alerts
    )
    return segments, lagged_readings.filter(~col("_is_copy"))


def compute_status_transitions(
    telemetry: DataFrame, total: int | None = None
) -> DataFrame:
    """Compute status transition counts and probabilities per component type."""
    _, lagged_readings = _with_previous_status(telemetry, total)
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("component_type", "from_status")
    )
    return (
        lagged_readings.filter(col("from_status").isNotNull())
        .groupBy("component_type", "from_status", col("status").alias("to_status"))
        .agg(
            count("*").alias("transitions"),
            count_distinct("component_id").alias("components"),
        )
        .withColumn("probability", col("transitions") / outgoing_total)
    )


def alert_episodes(telemetry: DataFrame, total: int | None = None) -> DataFrame:
    """Group each component's consecutive alerts into episodes, with recovery time and the preceding gap."""
    segments, lagged_readings = _with_previous_status(telemetry, total, [SEVERITY])
    alert = is_alert()
    timestamp = col("reading_timestamp")
    follows_alert = coalesce(col("from_status").isin(*ALERT_STATUSES), lit(False))
    is_start = ~follows_alert
    running_window = segments.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = lagged_readings.filter(alert | follows_alert).withColumn(
        "_begun", count_if(is_start).over(running_window)
    )

    # The remaining non-alert rows are recoveries. Each ends one episode and starts the gap before the next.
    current_episode = col("_begun")
    episode_number = col("episode_number")
    target_episodes = when(alert, array(current_episode)).otherwise(
        array(current_episode, current_episode + 1)
    )
    aggregations = {
        "started_at": (F.min, when(alert, timestamp)),
        "last_alert_at": (F.max, when(alert, timestamp)),
        "alerts": (F.sum, alert.cast("int")),
        "criticals": (F.sum, has_status(CRITICAL).cast("int")),
        "max_severity": (F.max, when(alert, col(SEVERITY))),
        "recovered_at": (
            F.min,
            when(~alert & (episode_number == current_episode), timestamp),
        ),
        "_quiet_since": (F.min, when(episode_number > current_episode, timestamp)),
        "_starts": (F.sum, is_start.cast("int")),
    }
    episodes = (
        events.withColumn("episode_number", explode(target_episodes))
        .groupBy(*segments.partition, episode_number)
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregations.items()
            ]
        )
    )
    if segments.cuts:
        # Episode numbers are local to each segment. Renumber to merge episodes that span a boundary.
        partial_episodes = materialize(episodes)
        episodes = (
            segments.with_offsets(
                partial_episodes, partial_episodes, {"episodes": col("_starts")}
            )
            .groupBy(
                "component_id",
                (episode_number + col("episodes_before")).alias("episode_number"),
            )
            .agg(
                *[
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregations.items()
                ]
            )
        )
    gap_micros = epoch_micros("started_at") - epoch_micros("_quiet_since")
    return (
        drop_segment_columns(episodes.filter(col("alerts") > 0))
        .withColumn("hours_since_previous", gap_micros / MICROS_PER_HOUR)
        .drop("_quiet_since", "_starts")
    )
