"""Test the shuffle volume, write volume and per-task load of the telemetry jobs."""

import datetime
import gzip
import json
import random
from collections import Counter

import pytest

from apronworks.fleet import queries as fleet
from apronworks.jobs import incremental, ingest, warehouse
from apronworks.ml.early_warning import build_warning_features
from apronworks.session import session_settings
from apronworks.sources.tables import table_path
from tests.support import (
    CLEAN_TABLES,
    assert_same,
    logged_tasks,
    make_raw_df,
    make_reading,
    write_delivery,
    write_parquet,
    write_source,
)

READINGS = 2_000
COMPONENTS = 100
TRACE_BYTES = 2_000
PAYLOAD_BYTES = READINGS * TRACE_BYTES


def make_reading_with_trace(number: int) -> dict:
    """Build a reading with a synthetic sensor trace that dominates row size and resists shuffle compression."""
    rng = random.Random(number)
    timestamp = datetime.datetime(2024, 1, 1) + datetime.timedelta(
        hours=rng.randrange(24 * 120)
    )
    fields = {
        "sensors": {"trace": rng.randbytes(TRACE_BYTES // 2).hex()},
        "severity": rng.randrange(100),
    }
    status = rng.choice(["NORMAL", "WARNING", "CRITICAL"])
    return make_reading(
        number,
        timestamp.isoformat(),
        status,
        component_id=f"C{number % COMPONENTS}",
        **fields,
    )


@pytest.fixture(scope="module")
def wide_source(tmp_path_factory):
    """Write a source of wide readings, including a few duplicate, invalid or corrected records."""
    readings = [
        make_reading_with_trace(number) for number in (*range(READINGS), 1, 2, 2)
    ] + [make_reading_with_trace(READINGS) | {"status": "?"}]
    inbox = [
        {
            "line_id": n,
            "line": json.dumps(make_reading_with_trace(n) | {"status": "NORMAL"}),
        }
        for n in range(0, READINGS, 99)
    ]
    components = [
        {"component_id": f"C{number}", "aircraft_id": "A1"}
        for number in range(COMPONENTS)
    ]
    tables = {
        "raw_telemetry": readings,
        "telemetry_inbox": inbox,
        "raw_components": components,
    }
    return write_source(tmp_path_factory.mktemp("wide"), **CLEAN_TABLES | tables)


@pytest.fixture(scope="module")
def text_bytes(messy_tables):
    """Return the size of the messy readings as uncompressed JSON Lines."""
    return sum(len(json.dumps(row)) for row in messy_tables["raw_telemetry"])


@pytest.fixture(autouse=True)
def outgrown_session(spark, monkeypatch):
    """Simulate large tables: many input splits, no broadcast joins and too few shuffle partitions."""
    monkeypatch.setattr("apronworks.session.ROWS_PER_TASK", 200, raising=False)
    settings = {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.openCostInBytes": "16k",
    }
    with session_settings(spark, settings):
        yield


def test_upsert_shuffles_readings_only_for_sorting(spark, wide_source, tmp_path):
    with logged_tasks(spark) as tasks:
        assert (
            len(
                incremental.upsert_telemetry(
                    spark, wide_source, str(tmp_path)
                ).collect()
            )
            == READINGS + 1
        )
    assert sum(task.shuffled_bytes for task in tasks) < 1.5 * PAYLOAD_BYTES


def test_load_bounds_task_size_when_sorting_and_counting(spark, messy_tables, tmp_path):
    registries = {
        name: messy_tables[name] for name in ("raw_aircraft", "raw_components")
    }
    source = write_delivery(
        tmp_path,
        raw_telemetry=[make_reading_with_trace(number) for number in range(READINGS)],
        **registries,
    )
    with logged_tasks(spark) as tasks:
        totals = ingest.load_fleet_files(spark, source, source).collect()
    assert [
        row.distinct_count for row in totals if row.column_name == "properties"
    ] == [READINGS]
    assert max(task.fetched_bytes for task in tasks) < PAYLOAD_BYTES / 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_corrections_are_shuffled_only_for_ranking_and_writing(spark, tmp_path):
    lines = [
        {"line_id": n, "line": json.dumps(make_reading_with_trace(n))}
        for n in range(READINGS)
    ]
    store = incremental.TelemetryStore(spark, str(tmp_path))
    older = lines[0] | {"line_id": -1}
    duplicate = lines[1]
    newer = lines[2] | {"line_id": READINGS}
    store.apply(make_raw_df(spark, "telemetry_inbox", [older, duplicate, newer]))
    with logged_tasks(spark) as tasks:
        store.apply(make_raw_df(spark, "telemetry_inbox", lines))
    assert sorted(
        row.source_line_id for row in store.readings.changes(since=0).collect()
    ) == [0, *range(3, READINGS)]
    assert sum(task.shuffled_bytes for task in tasks) < 2.5 * PAYLOAD_BYTES


def test_quarantine_writes_valid_readings_once_without_shuffling(
    spark, wide_source, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "16k")
    with logged_tasks(spark) as tasks:
        quarantined_rows = warehouse.build_with_quarantine(
            session, wide_source, str(tmp_path)
        ).collect()
    assert sorted(row.reason for row in quarantined_rows) == [
        "bad_status",
        "copy",
        "copy",
        "copy",
    ]
    assert (
        sum(task.shuffled_bytes + task.written_bytes for task in tasks) < PAYLOAD_BYTES
    )


def test_export_and_flatten_write_less_than_uncompressed_size(
    spark, messy_tables, messy_source, text_bytes, tmp_path
):
    with logged_tasks(spark) as tasks:
        ingest.export_telemetry(spark, messy_source, str(tmp_path))
        flattened_df = ingest.flatten_telemetry_files(
            spark, str(tmp_path), str(tmp_path)
        )
    assert flattened_df.count() == len(messy_tables["raw_telemetry"])
    assert sum(task.written_bytes for task in tasks) < text_bytes


def test_health_refresh_bounds_shuffle_bytes_per_task(spark, wide_source, tmp_path):
    with logged_tasks(spark) as tasks:
        assert (
            incremental.refresh_fleet_health(spark, wide_source, str(tmp_path)).count()
            == 120
        )
    assert max(task.fetched_bytes for task in tasks) < PAYLOAD_BYTES / 4


@pytest.mark.parametrize("merging", [False, True])
def test_health_refresh_bounds_rows_per_task_even_for_narrow_rows(
    spark, tmp_path, merging
):
    readings = [make_reading_with_trace(number) for number in range(READINGS)]
    inbox = [
        {"line_id": n, "line": json.dumps(row | {"status": "NORMAL"})}
        for n, row in enumerate(readings)
    ]
    source = write_source(tmp_path, raw_telemetry=readings, telemetry_inbox=inbox)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": merging,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": False,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    with session_settings(spark, settings), logged_tasks(spark) as tasks:
        daily_health = incremental.refresh_fleet_health(
            spark, source, str(tmp_path / "store")
        ).collect()
    assert [
        (row.health_ratio, row.aircraft_with_alerts, row.refreshed)
        for row in daily_health
    ] == [(1, 0, True)] * 120
    assert max(task.fetched_rows for task in tasks) < READINGS / 4


@pytest.mark.parametrize(("plain", "unpack"), [(False, gzip.decompress), (True, bytes)])
def test_export_is_readable_without_spark(
    spark, messy_tables, messy_source, text_bytes, tmp_path, plain, unpack
):
    ingest.export_telemetry(spark, messy_source, str(tmp_path), plain)
    parts = [
        part.read_bytes() for part in (tmp_path / "raw_telemetry.jsonl").glob("part-*")
    ]
    expected = messy_tables["raw_telemetry"]
    lines = [line for part in parts for line in unpack(part).splitlines()]
    assert_same(
        [
            dict.fromkeys(expected[0]) | json.loads(line.decode("utf-8"))
            for line in lines
        ],
        expected,
    )
    assert plain or sum(map(len, parts)) < text_bytes / 4


def test_latest_readings_bounds_task_size_when_components_span_many_files(
    spark, tmp_path
):
    readings = [
        make_reading_with_trace(number) | {"component_id": f"C{number % 8}"}
        for number in range(READINGS)
    ]
    for start in range(0, READINGS, 100):
        path = f"{table_path(str(tmp_path), 'raw_telemetry')}/{start}.parquet"
        write_parquet(path, "raw_telemetry", readings[start : start + 100])
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "256k"}
    ), logged_tasks(spark) as tasks:
        latest = fleet.latest_readings(spark, str(tmp_path)).collect()
    sorted_readings = sorted(
        readings, key=lambda row: (row["timestamp"], row["reading_id"])
    )
    assert dict(row[:2] for row in latest) == {
        row["component_id"]: row["reading_id"] for row in sorted_readings
    }
    assert max(task.fetched_bytes for task in tasks) < PAYLOAD_BYTES / 4


def test_daily_rows_exploded_by_cutoff_are_aggregated_without_shuffling(
    spark, wide_source
):
    cutoffs = [
        datetime.date(2024, 3, 1) + datetime.timedelta(days=n) for n in range(60)
    ]
    staged_dfs = fleet.stg_components(spark, wide_source), fleet.reading_severities(
        spark, wide_source
    )
    with logged_tasks(spark) as tasks:
        assert len(
            build_warning_features(*staged_dfs, cutoffs).collect()
        ) == COMPONENTS * len(cutoffs)
    assert sum(task.shuffled_rows for task in tasks) < 2.5 * READINGS


def test_validation_matches_for_gzipped_and_plain_files(
    spark, messy_tables, messy_source, text_bytes, tmp_path
):
    registries = {
        name: messy_tables[name] for name in ("raw_aircraft", "raw_components")
    }
    plain_dir = write_delivery(
        tmp_path, raw_telemetry=messy_tables["raw_telemetry"], **registries
    )
    gzip_dir = tmp_path / "gzipped"
    with logged_tasks(spark) as tasks:
        ingest.export_telemetry(spark, messy_source, str(gzip_dir))
        findings = ingest.validate_fleet_files(
            spark, write_delivery(gzip_dir, **registries)
        ).collect()
    assert Counter(findings) == Counter(
        ingest.validate_fleet_files(spark, plain_dir).collect()
    )
    assert sum(task.written_bytes for task in tasks) < text_bytes / 4
