"""Tests for the file ingestion jobs, using input files written by Python's csv and json modules."""

import csv
import json
import re
from collections import Counter
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from apronworks.fleet.vocabulary import ATTRIBUTES, SEVERITY
from apronworks.jobs import ingest
from apronworks.jobs.warehouse import build_fleet
from apronworks.plain_sql import render_sql
from apronworks.quality.profiles import compute_control_totals
from apronworks.session import session_settings
from apronworks.sources.schemas import FLEET_TABLES, SHOP_TABLES
from apronworks.sources.tables import read_table
from tests.support import (
    assert_same,
    collect_column,
    make_reading,
    collect_records,
    run_plain_sql,
    write_delivery,
    write_parquet,
    write_source,
)

FLATTENED_FIELDS = ["sensor_readings", SEVERITY, *ATTRIBUTES]


@pytest.fixture(scope="module")
def delivery(messy_tables, tmp_path_factory):
    tables = {name: messy_tables[name] for name in (*FLEET_TABLES, *SHOP_TABLES)}
    return write_delivery(tmp_path_factory.mktemp("delivery"), **tables)


def nullify_empty_strings(record: dict) -> dict:
    return {name: None if value == "" else value for name, value in record.items()}


def parse_record_properties(record: dict) -> dict | None:
    try:
        properties = json.loads(record["properties"])
    except (TypeError, ValueError):
        return None
    return properties if isinstance(properties, dict) else None


@pytest.mark.parametrize(
    ("load", "names"),
    [(ingest.load_shop_files, SHOP_TABLES), (ingest.load_fleet_files, FLEET_TABLES)],
)
def test_load_is_idempotent_and_matches_source_rows(
    spark, messy_tables, delivery, tmp_path, load, names
):
    load(spark, delivery, str(tmp_path))
    totals = {row[:2]: row for row in load(spark, delivery, str(tmp_path)).collect()}
    for name in names:
        rows = messy_tables[name]
        rows = (
            rows
            if name == "raw_telemetry"
            else [nullify_empty_strings(row) for row in rows]
        )
        assert_same(read_table(spark, str(tmp_path), name), rows)
        for field in rows[0]:
            values = [row[field] for row in rows if row[field] is not None]
            total = sum(
                len(value) if isinstance(value, str) else value for value in values
            )
            counts = (len(rows), len(rows) - len(values), len(set(values)))
            assert totals[name, field][2:] == (
                *counts,
                None if field == "tax_rate" else total,
            )


def test_flatten_matches_python_json_parsing(spark, messy_tables, delivery, tmp_path):
    expected = []
    for record in messy_tables["raw_telemetry"]:
        nested_fields = {
            name: (parse_record_properties(record) or {}).get(name)
            for name in FLATTENED_FIELDS
        }
        top_level_fields = {
            name: value for name, value in record.items() if name != "properties"
        }
        expected.append(nullify_empty_strings(top_level_fields | nested_fields))
    actual = collect_records(
        ingest.flatten_telemetry_files(spark, delivery, str(tmp_path))
    )
    for row in actual:
        row["sensor_readings"] = json.loads(row["sensor_readings"] or "null")
    assert sorted(actual, key=itemgetter("reading_id")) == sorted(
        expected, key=itemgetter("reading_id")
    )

    with next((tmp_path / "telemetry_flat.csv").glob("part-*")).open(
        encoding="utf-8"
    ) as file:
        assert next(csv.reader(file)) == list(expected[0])
    rows_with_properties = [
        row for row in messy_tables["raw_telemetry"] if row["properties"] is not None
    ]
    malformed_rows = [
        row for row in rows_with_properties if parse_record_properties(row) is None
    ]
    reported_df = spark.read.json(str(tmp_path / "unreadable.jsonl"))
    assert sorted(collect_column(reported_df, "reading_id")) == sorted(
        row["reading_id"] for row in malformed_rows
    )


def test_strict_flatten_raises_on_malformed_json_and_keeps_previous_output(
    spark, delivery, tmp_path
):
    clean_source = write_delivery(
        tmp_path,
        raw_telemetry=[make_reading(1, None), make_reading(2, None, properties=None)],
    )
    previous_df = ingest.flatten_telemetry_files(
        spark, clean_source, str(tmp_path), strict=True
    )
    with pytest.raises(ValueError, match="unreadable JSON in reading R"):
        ingest.flatten_telemetry_files(spark, delivery, str(tmp_path), strict=True)
    assert previous_df.count() == 2


def test_flatten_reports_malformed_line_with_raw_text(spark, tmp_path):
    # The malformed line is synthetic test data.
    (tmp_path / "raw_telemetry.jsonl").write_text(
        f"{json.dumps(make_reading(1, None))}\nlink reset\n"
    )
    assert (
        ingest.flatten_telemetry_files(spark, str(tmp_path), str(tmp_path)).count() == 1
    )
    assert collect_column(
        spark.read.json(str(tmp_path / "unreadable.jsonl")), "line"
    ) == ["link reset"]


def test_validation_profiles_source_files(spark, messy_tables, delivery):
    findings = {
        row[:3]: row for row in ingest.validate_fleet_files(spark, delivery).collect()
    }
    aircraft, components, telemetry = (messy_tables[name] for name in FLEET_TABLES)
    aircraft_ids = {row["aircraft_id"] for row in aircraft}
    status_counts = Counter(
        row["status"] for row in telemetry if row["status"] is not None
    )
    assert {
        key[2]: row.n for key, row in findings.items() if key[1] == "status"
    } == status_counts
    assert {key[2] for key in findings if key[1] == "column"} == set(telemetry[0])
    assert findings["telemetry", "rows", None].n == len(telemetry)
    orphan_count = sum(
        component["aircraft_id"] not in aircraft_ids for component in components
    )
    assert findings["components", "unlinked", None].n == orphan_count
    assert findings["aircraft", "missing_cells", None].n == sum(
        value in (None, "") for row in aircraft for value in row.values()
    )
    assert (
        findings["telemetry", "earliest", None].at_time
        < findings["telemetry", "latest", None].at_time
    )


def test_validation_handles_malformed_files(spark, tmp_path):
    # The malformed files are synthetic test data.
    (tmp_path / "raw_aircraft.csv").write_text("aircraft_id,model\nA1,M,op,day,many\n")
    (tmp_path / "raw_components.csv").write_text("")
    (tmp_path / "raw_telemetry.jsonl").write_text("not json\n")
    findings = {
        row[:2]: row.n
        for row in ingest.validate_fleet_files(spark, str(tmp_path)).collect()
    }
    assert [
        findings[source, "rows"] for source in ("aircraft", "components", "telemetry")
    ] == [1, 0, 1]
    assert (
        findings["aircraft", "missing_cells"],
        findings["components", "unlinked"],
    ) == (3, 0)


def test_invalid_lines_are_quarantined_with_raw_text(
    spark, messy_tables, messy_source, tmp_path
):
    lines_df = ingest.read_telemetry_lines(spark, messy_source, str(tmp_path))
    verdicts = dict(
        lines_df.filter("verdict <> 'ok'").select("line_id", "verdict").collect()
    )
    assert set(verdicts.values()) == {"blank", "malformed", "no_id"}
    invalid_lines = [
        line for line in messy_tables["telemetry_inbox"] if line["line_id"] in verdicts
    ]
    expected = [line | {"verdict": verdicts[line["line_id"]]} for line in invalid_lines]
    assert_same(read_table(spark, str(tmp_path), "quarantine"), expected)


def test_strict_read_raises_on_malformed_line(spark, messy_source):
    with pytest.raises(Exception, match=r"line \d+ of file-\d.jsonl is malformed"):
        ingest.read_telemetry_lines(spark, messy_source, strict=True)


def test_large_file_is_split_across_tasks(spark, delivery, tmp_path):
    unsplit_df = ingest.read_raw_table(spark, delivery, "raw_items", line_breaks=True)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        totals_df = ingest.load_shop_files(
            spark, delivery, str(tmp_path), single_line=["raw_items"]
        )
    assert len(list((tmp_path / "raw_items.parquet").glob("*.parquet"))) > 2
    assert_same(
        totals_df.filter(totals_df[0] == "raw_items"),
        collect_records(compute_control_totals({"raw_items": unsplit_df})),
    )
    assert_same(
        read_table(spark, str(tmp_path), "raw_items"), collect_records(unsplit_df)
    )


def test_multiline_record_is_preserved_by_default_and_raises_in_single_line_mode(
    spark, tmp_path
):
    # Read line by line, this synthetic item would parse as two valid records.
    item = {"id": "i", "order_id": "o", "sku": "first\nj,o,second"}
    source = write_delivery(tmp_path, raw_items=[item])
    assert collect_records(ingest.read_raw_table(spark, source, "raw_items")) == [item]
    with pytest.raises(ValueError, match="past the end of the line"):
        ingest.read_raw_table(spark, source, "raw_items", line_breaks=False)


def test_loaded_telemetry_is_sorted_by_timestamp(spark, delivery, tmp_path):
    ingest.load_fleet_files(spark, delivery, str(tmp_path))
    timestamps = (
        pq.read_table(tmp_path / "raw_telemetry.parquet")["timestamp"]
        .drop_null()
        .to_pylist()
    )
    assert timestamps == sorted(timestamps)


@pytest.fixture(scope="module")
def nulled_source(messy_tables, tmp_path_factory):
    """Write the messy tables with empty telemetry strings set to null, since CSV cannot distinguish the two."""
    readings = [
        nullify_empty_strings(
            row | {"properties": re.sub(r':\s*""', ":null", row["properties"] or "")}
        )
        for row in messy_tables["raw_telemetry"]
    ]
    return write_source(
        tmp_path_factory.mktemp("nulled"), **messy_tables | {"raw_telemetry": readings}
    )


def test_staging_flat_files_matches_raw_telemetry_and_runs_checks(
    spark, delivery, nulled_source, tmp_path
):
    ingest.flatten_telemetry_files(spark, delivery, str(tmp_path))
    expected = run_plain_sql(nulled_source, render_sql("stg_telemetry"))
    session = spark.newSession()
    assert_same(
        ingest.stage_flat_files(session, str(tmp_path), str(tmp_path)), expected
    )
    assert session.table("stg_telemetry").count() == len(expected)
    checks_sql = f"SELECT * FROM ({render_sql('fleet_quality_report')}) WHERE relation = 'stg_telemetry'"
    assert_same(
        read_table(spark, str(tmp_path), "stg_telemetry_checks"),
        run_plain_sql(nulled_source, checks_sql),
    )


@pytest.mark.parametrize("staged_first", [False, True])
def test_builds_fleet_from_flat_files_without_raw_telemetry(
    spark, delivery, messy_tables, nulled_source, tmp_path, staged_first
):
    source = str(tmp_path)
    ingest.flatten_telemetry_files(spark, delivery, source)
    for name in ("raw_aircraft", "raw_components"):
        write_parquet(tmp_path / f"{name}.parquet", name, messy_tables[name])
    if staged_first:
        ingest.stage_flat_files(spark.newSession(), source, source)
    summary_df = build_fleet(spark.newSession(), source, source)
    assert_same(
        summary_df, run_plain_sql(nulled_source, render_sql("fleet_build_summary"))
    )
    survival_df = read_table(spark, source, "component_survival")
    assert_same(
        survival_df, run_plain_sql(nulled_source, render_sql("component_survival"))
    )
