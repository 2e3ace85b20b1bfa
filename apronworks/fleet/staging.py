"""Stage raw fleet tables as typed tables. All rows are kept; unparseable values become null."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from apronworks.fleet.vocabulary import ATTRIBUTES, PROPERTY_FIELDS, SENSORS, SEVERITY
from apronworks.functions import iso_date, iso_time, parse_object, quoted_numbers
from apronworks.operators.selection import DateRange

_READING_COLUMNS = (
    "reading_id",
    "component_id",
    "aircraft_id",
    "component_type",
    "status",
    "reading_timestamp",
    "flight_hours_at_reading",
)
_SCALAR_TYPES = {SEVERITY: "int"} | dict.fromkeys(ATTRIBUTES, "string")


def stage_aircraft(raw_df: DataFrame) -> DataFrame:
    """Parse the aircraft registry's ``install_date`` as a date."""
    return raw_df.withColumn("install_date", iso_date("install_date"))


def stage_components(raw_df: DataFrame) -> DataFrame:
    """Parse the component registry's ``install_date`` as a date."""
    return raw_df.withColumn("install_date", iso_date("install_date"))


def prefilter_by_period(raw_df: DataFrame, period: DateRange) -> DataFrame:
    """Filter raw readings to a date range by comparing the ``timestamp`` string.

    ISO timestamps sort lexicographically, and unlike a filter on the parsed timestamp, this one is
    pushed down to the scan. Malformed timestamps may pass, so the typed filter is still needed.
    """
    start_date, end_date = period
    end_exclusive = end_date + datetime.timedelta(days=1)
    return raw_df.filter(
        (col("timestamp") >= start_date.isoformat())
        & (col("timestamp") < end_exclusive.isoformat())
    )


def parse_reading_timestamps(raw_df: DataFrame) -> DataFrame:
    """Replace the ``timestamp`` string with a typed ``reading_timestamp``, if not already parsed."""
    if "timestamp" not in raw_df.columns:
        return raw_df
    return raw_df.withColumn("reading_timestamp", iso_time("timestamp")).drop(
        "timestamp"
    )


def expand_properties(
    rows: DataFrame,
    fields: Sequence[str] = PROPERTY_FIELDS,
    only_if: Column | None = None,
) -> DataFrame:
    """Replace the ``properties`` JSON with the requested fields, all null if it is malformed.

    JSON parsing is the most expensive step of most fleet jobs, and Spark cannot prune fields inside
    it. Request only the required fields, as late as possible, and use ``only_if`` to skip rows that
    do not need them. Already staged rows are returned unchanged.
    """
    if unknown_fields := set(fields) - set(PROPERTY_FIELDS):
        raise ValueError(
            f"not fields of a reading's properties: {sorted(unknown_fields)}"
        )
    passthrough_columns = [name for name in rows.columns if name != "properties"]
    if not fields or "properties" not in rows.columns:
        return rows.select(passthrough_columns)

    ddl_fields = [
        f"{name} {_SCALAR_TYPES[name]}" for name in fields if name in _SCALAR_TYPES
    ]
    if sensor_fields := [f"{name} double" for name in fields if name in SENSORS]:
        ddl_fields.append(f"sensor_readings struct<{', '.join(sensor_fields)}>")
    json_text = "properties" if only_if is None else when(only_if, col("properties"))
    return (
        rows.withColumn("properties", parse_object(json_text, ", ".join(ddl_fields)))
        .withColumn("_quoted", quoted_numbers(col("properties"), "$.sensor_readings"))
        .select(
            *passthrough_columns,
            *[
                _extract_property(name, "properties.sensor_readings", "properties.")
                for name in fields
            ],
        )
    )


def _extract_property(name: str, sensors_path: str, prefix: str = "") -> Column:
    """Select a parsed property, handling sensor values that some gateways send as quoted numbers."""
    if name in SENSORS:
        return coalesce(f"{sensors_path}.{name}", f"_quoted.{name}").alias(name)
    return col(f"{prefix}{name}")


def stage_telemetry(
    telemetry: DataFrame, fields: Sequence[str] = PROPERTY_FIELDS
) -> DataFrame:
    """Return one typed row per reading, with the requested property fields as columns.

    Accepts raw, timestamp-parsed or already staged readings.
    """
    return expand_properties(parse_reading_timestamps(telemetry), fields).select(
        *_READING_COLUMNS, *fields
    )


def stage_flat_telemetry(flat_df: DataFrame) -> DataFrame:
    """Stage the output of :func:`flatten_telemetry` into the same rows as :func:`stage_telemetry`."""
    sensor_schema = ", ".join(f"{name} double" for name in SENSORS)
    return (
        parse_reading_timestamps(flat_df)
        .withColumn("sensor_readings", parse_object("sensor_readings", sensor_schema))
        .withColumn("_quoted", quoted_numbers(col("sensor_readings")))
        .select(
            *_READING_COLUMNS,
            *[_extract_property(name, "sensor_readings") for name in PROPERTY_FIELDS],
        )
    )


def flatten_telemetry(raw_df: DataFrame) -> DataFrame:
    """Flatten top-level properties into columns for flat files, keeping sensors as a JSON string.

    ``properties`` keeps its value only where it is not a single valid JSON object, and is otherwise null.
    """
    field_types = {"sensor_readings": "string"} | _SCALAR_TYPES
    schema = ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())
    parsed_df = raw_df.withColumn("_parsed", parse_object("properties", schema))
    result_df = parsed_df.withColumn(
        "properties", when(col("_parsed").isNull(), col("properties"))
    )
    return result_df.select(
        *raw_df.columns, *[f"_parsed.{name}" for name in field_types]
    )
