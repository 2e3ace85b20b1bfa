"""Streaming jobs that maintain fleet tables from raw telemetry or inbox lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
    year,
)

from apronworks.fleet import inbox, staging
from apronworks.fleet.costs import cost_tier, reading_cost
from apronworks.fleet.health import distinct_count_inputs
from apronworks.fleet.trends import MEAN_WINDOW_SIZE, SERIES_ORDER
from apronworks.fleet.vocabulary import (
    ALERT_STATUSES,
    CRITICAL,
    SEVERITY,
    WARNING,
    has_status,
    is_alert,
    reading_date,
)
from apronworks.functions import boundary_diff, safe_ratio
from apronworks.operators.reshape import melt, alias_columns, union_all
from apronworks.operators.selection import top_n_per_group
from apronworks.streaming.runner import LiveTable, Sink, deduplicate_stream

_ESCAPED_CAPITAL = r"\\u00[45]"
_RECENT_FIELDS = (*SERIES_ORDER, "status", "pressure_psi", "temp_c")
_STATE_SCHEMA = (
    "component_id string, total_readings bigint, last_reading_id string, "
    "last_reading timestamp_ntz, last_status string, pressure_7d_avg double, temp_7d_avg double, "
    "max_severity int, first_alert_time timestamp_ntz, "
    "recent array<struct<reading_timestamp timestamp_ntz, reading_id string, status string, "
    "pressure_psi double, temp_c double>>"
)


def stage_telemetry(raw: DataFrame, sink: Sink) -> LiveTable:
    """Append typed, deduplicated readings to ``stg_telemetry``. Staging first keeps JSON out of the shuffle."""
    return sink.append(
        deduplicate_stream(staging.stage_telemetry(raw), ["reading_id"]),
        "stg_telemetry",
    )


def fleet_health(raw: DataFrame, sink: Sink) -> LiveTable:
    """Upsert health metrics per date into ``fleet_health_daily``.

    Streaming does not support distinct counts, so ids are deduplicated per date and measure and
    then counted. The cost of a batch depends on its size, not on how many past dates it updates.
    """
    readings = staging.stage_telemetry(raw, [SEVERITY]).withColumn(
        "date", reading_date()
    )
    dated_readings = readings.dropna(subset="date")
    id_exprs = distinct_count_inputs()
    melted_ids = melt(
        dated_readings.select("date", *alias_columns(id_exprs)),
        list(id_exprs),
        "measure",
        keep=["date"],
    )
    events = union_all(
        [
            deduplicate_stream(melted_ids, melted_ids.columns),
            dated_readings.select("date", SEVERITY),
        ]
    )
    counts = {name: count_if(col("measure") == name) for name in id_exprs}
    health = events.groupBy("date").agg(
        safe_ratio(counts["healthy_components"], counts["components_monitored"]).alias(
            "health_ratio"
        ),
        counts["aircraft_with_alerts"].alias("aircraft_with_alerts"),
        avg(SEVERITY).alias("fleet_avg_severity"),
        counts["components_monitored"].alias("total_components_monitored"),
    )
    return sink.upsert(health, "fleet_health_daily", ["date"])


def maintenance_costs(raw: DataFrame, sink: Sink) -> LiveTable:
    """Upsert costs per aircraft and year into ``yearly_costs``, deduplicating redelivered readings."""
    keys = ["aircraft_id", "year"]
    readings = staging.parse_reading_timestamps(raw).withColumn(
        "year", year("reading_timestamp")
    )
    unique_readings = deduplicate_stream(
        readings.select("reading_id", "status", *keys), ["reading_id"]
    )
    costs = (
        unique_readings.dropna(subset=keys)
        .groupBy(keys)
        .agg(
            F.sum(reading_cost()).alias("annual_maintenance_cost"),
            count_if(has_status(CRITICAL)).alias("unplanned_events"),
            count_if(has_status(WARNING)).alias("warning_events"),
        )
    )
    tiered_costs = costs.withColumn("cost_tier", cost_tier("annual_maintenance_cost"))
    return sink.upsert(tiered_costs, "yearly_costs", keys)


def component_state(raw: DataFrame, sink: Sink) -> LiveTable:
    """Upsert each component's latest reading, rolling means and totals into ``component_state``.

    The state (a few totals and the seven latest readings) is stored in the table itself, because a
    stateful operator would send all of a component's readings in a batch to a single task.
    """
    table = sink.table(
        raw.sparkSession, "component_state", _STATE_SCHEMA, ["component_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = staging.stage_telemetry(
            batch_df, [SEVERITY, "pressure_psi", "temp_c"]
        )
        readings = readings.select("component_id", SEVERITY, *_RECENT_FIELDS).persist()
        try:
            table.upsert(_update_state(table.read(), readings), batch_id)
        finally:
            readings.unpersist()

    query = sink.for_each_batch(raw, "component_state", upsert_batch)
    return LiveTable([query], lambda: table.read().drop("recent"))


def _update_state(stored_state: DataFrame, staged_readings: DataFrame) -> DataFrame:
    """Return the updated state of the components present in ``staged_readings``."""
    readings = staged_readings.dropna(subset=["component_id", "reading_timestamp"])
    batch_totals = readings.groupBy("component_id").agg(
        count("*").alias("total_readings"),
        F.max(SEVERITY).alias("max_severity"),
        F.min(when(is_alert(), col("reading_timestamp"))).alias("first_alert_time"),
    )
    latest_readings = top_n_per_group(
        readings, ["component_id"], [desc(c) for c in SERIES_ORDER], MEAN_WINDOW_SIZE
    )
    batch_recent = latest_readings.select(
        "component_id", array(struct(*_RECENT_FIELDS)).alias("recent")
    )
    previous_state = stored_state.join(
        readings.select("component_id").distinct(), "component_id", "left_semi"
    )
    sorted_recent = sort_array(flatten(collect_list("recent")), asc=False)
    merged_state = (
        union_all([previous_state, batch_totals, batch_recent])
        .groupBy("component_id")
        .agg(
            F.sum("total_readings").alias("total_readings"),
            F.max("max_severity").alias("max_severity"),
            F.min("first_alert_time").alias("first_alert_time"),
            F.slice(sorted_recent, 1, MEAN_WINDOW_SIZE).alias("recent"),
        )
    )
    last_reading = col("recent")[0]
    return merged_state.withColumns(
        {
            "last_reading_id": last_reading["reading_id"],
            "last_reading": last_reading["reading_timestamp"],
            "last_status": last_reading["status"],
            "pressure_7d_avg": _array_mean(col("recent.pressure_psi")),
            "temp_7d_avg": _array_mean(col("recent.temp_c")),
        }
    )


def _array_mean(values: Column) -> Column:
    non_null_values = array_compact(values)
    return safe_ratio(
        aggregate(non_null_values, lit(0.0), lambda acc, x: acc + x),
        size(non_null_values),
    )


def alert_feed(
    delivered: DataFrame, sink: Sink, components: DataFrame, aircraft: DataFrame
) -> LiveTable:
    """Append alerts parsed from inbox lines to ``alert_feed`` and invalid lines to ``quarantine``.

    Each alert is enriched with the component's age and the aircraft's operator and base from the staged
    registries. The feed is stateless, so adaptive query execution can split a skewed join.
    """
    # The quarantine must parse every line, but the feed can prefilter to lines that may contain an alert status.
    candidates = delivered.filter(
        col("line").rlike("|".join([*ALERT_STATUSES, _ESCAPED_CAPITAL]))
    )
    alerts = staging.parse_reading_timestamps(
        inbox.filter_valid_lines(inbox.parse_lines(candidates)).filter(is_alert())
    )
    feed = (
        staging.expand_properties(alerts, [SEVERITY])
        .join(components.select("component_id", "install_date"), "component_id", "left")
        .join(
            aircraft.select("aircraft_id", "operator", "base_location"),
            "aircraft_id",
            "left",
        )
        .select(
            "line_id",
            "reading_id",
            "component_id",
            "aircraft_id",
            "status",
            "reading_timestamp",
            SEVERITY,
            boundary_diff("day", "install_date", "reading_timestamp").alias(
                "component_age_days"
            ),
            "operator",
            "base_location",
        )
    )
    feed_table = sink.append(feed, "alert_feed")
    quarantine_table = sink.append(
        inbox.rejected(inbox.parse_lines(delivered)), "quarantine"
    )
    return LiveTable([*feed_table.queries, *quarantine_table.queries], feed_table.read)
