"""Test that streaming results match their batch equivalents across restarts and a replayed micro-batch."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from apronworks.fleet import costs, inbox, staging, trends
from apronworks.fleet import queries as batch
from apronworks.fleet.vocabulary import SEVERITY, is_alert
from apronworks.shop.queries import customer_order_summary
from apronworks.sources.tables import read_table
from apronworks.streaming import fleet, shop
from apronworks.streaming.runner import Sink, read_stream
from tests.support import (
    simulate_large_tables,
    assert_same,
    make_reading,
    collect_records,
    write_parquet,
)


def distinct_readings(spark, source):
    return batch.stg_telemetry(spark, source).distinct()


def dated_health(spark, source):
    return batch.fleet_health_daily(spark, source).dropna(subset="date")


def yearly_costs(spark, source):
    readings = distinct_readings(spark, source).dropna(subset="aircraft_id")
    costs_2023, costs_2024 = (
        costs.maintenance_costs(
            readings, (f"{year}-01-01", f"{year}-12-31")
        ).withColumn("year", lit(year))
        for year in (2023, 2024)
    )
    return costs_2023.union(costs_2024).drop("avg_severity")


def component_state(spark, source):
    readings = batch.stg_telemetry(spark, source).dropna(subset="reading_timestamp")
    totals = readings.groupBy("component_id").agg(
        count("*").alias("total_readings"),
        F.max(SEVERITY).alias("max_severity"),
        F.min(when(is_alert(), col("reading_timestamp"))).alias("first_alert_time"),
    )
    renames = {
        "reading_id": "last_reading_id",
        "reading_timestamp": "last_reading",
        "status": "last_status",
    }
    latest = trends.latest_readings(readings).drop(SEVERITY, "severity_14d_std")
    return latest.withColumnsRenamed(renames).join(totals, "component_id")


def alert_feed(spark, source):
    valid_lines = inbox.filter_valid_lines(
        inbox.parse_lines(read_table(spark, source, "telemetry_inbox"))
    )
    return spark.sql(
        """
        SELECT line_id, reading_id, component_id, l.aircraft_id, status, reading_timestamp,
               alert_severity_score, datediff(reading_timestamp, c.install_date) AS component_age_days,
               operator, base_location
        FROM {lines} l
        LEFT JOIN {components} c USING (component_id)
        LEFT JOIN {aircraft} a ON a.aircraft_id = l.aircraft_id
        WHERE status IN ('WARNING', 'CRITICAL')
        """,
        lines=staging.expand_properties(
            staging.parse_reading_timestamps(valid_lines), [SEVERITY]
        ),
        components=batch.stg_components(spark, source),
        aircraft=batch.stg_aircraft(spark, source),
    )


def delete_last_commit(sink_path: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between a micro-batch's write and commit."""
    for commits_dir in sink_path.glob("progress/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("start", "table", "twin"),
    [
        (fleet.stage_telemetry, "raw_telemetry", distinct_readings),
        (fleet.fleet_health, "raw_telemetry", dated_health),
        (fleet.maintenance_costs, "raw_telemetry", yearly_costs),
        (fleet.component_state, "raw_telemetry", component_state),
        (fleet.alert_feed, "telemetry_inbox", alert_feed),
        (shop.customer_lifetime, "raw_orders", customer_order_summary),
    ],
)
def test_stream_matches_batch_after_restart(
    spark, messy_tables, messy_source, tmp_path, start, table, twin
):
    rows = random.Random(2).sample(messy_tables[table], len(messy_tables[table]))
    lookup_queries = (
        [batch.stg_components, batch.stg_aircraft] if start is fleet.alert_feed else []
    )

    def run_stream(*file_indices: int):
        for index in file_indices:
            write_parquet(
                tmp_path / "arrivals" / f"{index}.parquet", table, rows[index::3]
            )
        stream_df = read_stream(
            spark, str(tmp_path / "arrivals"), table, files_per_batch=1
        )
        lookups = [query(spark, messy_source) for query in lookup_queries]
        return start(stream_df, Sink(str(tmp_path / "sink")), *lookups).result()

    assert not run_stream(0, 1).isEmpty()
    delete_last_commit(tmp_path / "sink")
    assert_same(run_stream(2), collect_records(twin(spark, messy_source)))
    if start is fleet.alert_feed:
        rejected_df = inbox.rejected(
            inbox.parse_lines(read_table(spark, messy_source, table))
        )
        assert_same(
            read_table(spark, str(tmp_path / "sink"), "quarantine"),
            collect_records(rejected_df),
        )


def test_running_jsonl_stream_updates_after_each_file(spark, tmp_path):
    (tmp_path / "arrivals").mkdir()
    stream_df = read_stream(
        spark, str(tmp_path / "arrivals"), "raw_telemetry", file_format="json"
    )
    job = fleet.maintenance_costs(
        stream_df, Sink(str(tmp_path / "sink"), "100 milliseconds")
    )
    tiers = []
    try:
        for index, number in enumerate([1, 1, 2]):
            temp_file = tmp_path / f"{index}.jsonl"
            temp_file.write_text(
                json.dumps(make_reading(number, "2024-06-01T12:00:00", "WARNING"))
            )
            temp_file.rename(tmp_path / "arrivals" / temp_file.name)
            job.queries[0].processAllAvailable()
            tiers.append(job.read().first().cost_tier)
    finally:
        job.stop()
    assert tiers == ["Low", "Low", "Medium"]


def test_alert_feed_splits_skewed_join_partitions(spark, tmp_path, capsys):
    def make_inbox_row(number: int) -> dict:
        key = number if number % 3 else 0
        alert = make_reading(
            number,
            "2024-06-01T12:00:00",
            "WARNING",
            component_id=f"C{key}",
            aircraft_id=f"A{key}",
        )
        encoded_status = "WARNING" if number else r"\u0057ARNING"
        return {
            "line_id": number,
            "line": json.dumps(alert).replace("WARNING", encoded_status),
        }

    for part in range(6):
        lines = [
            make_inbox_row(number) for number in range(6000 * part, 6000 * (part + 1))
        ]
        write_parquet(
            tmp_path / "arrivals" / f"{part}.parquet", "telemetry_inbox", lines
        )
    ids = spark.range(36_000)
    components = ids.selectExpr(
        "concat('C', id) AS component_id", "DATE '2024-05-31' AS install_date"
    )
    aircraft = ids.selectExpr(
        "concat('A', id) AS aircraft_id",
        "'North' AS operator",
        "'Hub' AS base_location",
    )
    with simulate_large_tables(spark):
        stream_df = read_stream(spark, str(tmp_path / "arrivals"), "telemetry_inbox")
        feed = fleet.alert_feed(
            stream_df, Sink(str(tmp_path / "sink")), components, aircraft
        )
        assert (
            feed.result()
            .filter("component_age_days = 1 AND operator = 'North'")
            .count()
            == 36_000
        )
    feed.queries[0].explain()
    assert capsys.readouterr().out.count("skew=true") == 2
