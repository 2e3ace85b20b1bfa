"""Test warehouse builds, data quality gates, SQL queries and reports."""

import csv
from pathlib import Path

import pytest

from apronworks.jobs import reports, warehouse
from apronworks.plain_sql import render_sql
from apronworks.plans.adhoc import run_sql
from apronworks.plans.models import MODELS
from apronworks.quality import quarantine
from apronworks.sources.tables import read_table, table_path, write_table
from tests.support import (
    CLEAN_TABLES,
    assert_same,
    collect_column,
    collect_records,
    run_plain_sql,
    write_source,
)


def get_build_outcomes(spark, source, target) -> dict[str, str]:
    return dict(
        warehouse.build_all_gated(spark, source, target)
        .select("relation", "outcome")
        .collect()
    )


def read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for part in directory.glob("part-*"):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_rebuild_recovers_from_interrupted_write_and_publishes_all_models(
    spark, messy_source, tmp_path
):
    first_build = collect_records(
        warehouse.build_fleet(spark, messy_source, str(tmp_path))
    )
    # Simulate a partial file left by an interrupted write.
    Path(
        table_path(str(tmp_path), "component_survival"), "part-99999.parquet"
    ).write_text("half")
    assert_same(warehouse.build_fleet(spark, messy_source, str(tmp_path)), first_build)
    for name in (row["relation"] for row in first_build):
        assert_same(spark.table(name), run_plain_sql(messy_source, render_sql(name)))
        assert Path(table_path(str(tmp_path), name)).exists() == MODELS[name].is_table


def test_failed_check_skips_downstream_models_and_preserves_their_tables(
    spark, tmp_path
):
    target = str(tmp_path / "marts")
    clean_source = write_source(tmp_path / "clean", **CLEAN_TABLES)
    assert get_build_outcomes(spark, clean_source, target) == dict.fromkeys(
        MODELS, "passed"
    )
    customers = collect_records(read_table(spark, target, "customers_mart"))

    discounted_orders = [
        CLEAN_TABLES["raw_orders"][0] | {"subtotal": 400, "order_total": 425}
    ]
    source = write_source(
        tmp_path / "discounted", **CLEAN_TABLES | {"raw_orders": discounted_orders}
    )
    changed_outcomes = {"orders_mart": "failed", "customers_mart": "skipped"}
    assert (
        get_build_outcomes(spark, source, target)
        == dict.fromkeys(MODELS, "passed") | changed_outcomes
    )
    assert read_table(spark, target, "orders_mart").first().subtotal_cents == 400
    assert_same(read_table(spark, target, "customers_mart"), customers)


def test_run_sql_resolves_raw_tables_and_computed_or_published_marts(
    spark, messy_source, tmp_path
):
    query = "SELECT count(*) FROM Customers_Mart JOIN raw_customers ON id = customer_id"
    assert run_sql(spark, messy_source, query).first()[0] == 60
    write_table(spark.table("customers_mart").limit(2), str(tmp_path), "customers_mart")
    assert run_sql(spark, messy_source, query, marts=str(tmp_path)).first()[0] == 2


def test_fleet_reports_read_published_marts_and_overwrite_previous_output(
    spark, messy_source, tmp_path
):
    marts_dir = str(tmp_path / "marts")
    output_dir = tmp_path / "reports"
    reports.export_fleet_reports(spark, messy_source, str(output_dir), chart_data=True)
    summary_paths = {path.stem: path for path in (output_dir / "summaries").iterdir()}
    assert len(summary_paths) == 7
    for name, path in (
        summary_paths | {n: output_dir / f"{n}.csv" for n in reports.CONTROL_COLUMNS}
    ).items():
        expected, actual = run_plain_sql(messy_source, render_sql(name)), read_csv_rows(
            path
        )
        float_fields = {
            field
            for row in expected
            for field, value in row.items()
            if isinstance(value, float)
        }

        def normalize_row(row: dict, float_fields=float_fields) -> dict:
            str_row = {
                field: "" if value is None else str(value)
                for field, value in row.items()
            }
            return str_row | {
                field: float(str_row[field]) if str_row[field] else None
                for field in float_fields
            }

        assert_same(
            [normalize_row(row) for row in actual],
            [normalize_row(row) for row in expected],
        )

    warehouse.build_fleet(
        spark, write_source(tmp_path / "clean", **CLEAN_TABLES), marts_dir
    )
    totals = reports.export_fleet_reports(
        spark, messy_source, str(output_dir), marts_dir
    )
    assert totals.filter("export_name = 'component_survival'").first().row_count == 1


def test_ab_report_exports_supporting_data(spark, sample_source, tmp_path):
    report = reports.export_ab_report(spark, sample_source, str(tmp_path)).first()
    cells = read_csv_rows(tmp_path / "contingency_table.csv")
    assert (
        sum(int(cell["observed"]) for cell in cells)
        == report.standard_n + report.predictive_n
    )
    failure_rates = {
        row["maintenance_protocol"]: row
        for row in read_csv_rows(tmp_path / "failure_rates.csv")
    }
    assert float(failure_rates["standard"]["error_low"]) == pytest.approx(
        report.standard_rate - report.standard_low
    )
    terms = read_csv_rows(tmp_path / "failure_effects.csv")
    assert (len(terms), len(read_csv_rows(tmp_path / "held_out_scores.csv"))) == (
        4,
        int(terms[0]["test_rows"]),
    )


def test_ab_report_has_zero_counts_and_null_metrics_for_empty_fleet(
    spark, empty_source
):
    report = reports.export_ab_report(spark, empty_source).first().asDict()
    assert report == dict.fromkeys(report) | {"standard_n": 0, "predictive_n": 0}


def test_ab_report_writes_error_instead_of_effects_for_single_class_labels(
    spark, tmp_path
):
    source = write_source(tmp_path / "source", **CLEAN_TABLES)
    assert reports.export_ab_report(spark, source, str(tmp_path)).count() == 1
    assert (
        "one class only" in read_csv_rows(tmp_path / "failure_effects.csv")[0]["error"]
    )


def test_quarantine_preserves_all_rows_and_all_relations_pass(
    spark, messy_source, messy_tables, tmp_path
):
    for _ in range(2):
        warehouse.build_with_quarantine(spark.newSession(), messy_source, str(tmp_path))
    row_counts = read_table(spark, str(tmp_path), "row_counts").collect()
    assert len(row_counts) == 9
    for name, *counts in row_counts:
        valid_rows = collect_records(read_table(spark, f"{tmp_path}/kept", name))
        quarantined_rows = collect_records(
            read_table(spark, f"{tmp_path}/quarantine", name).drop("reason")
        )
        assert_same(
            valid_rows + quarantined_rows, run_plain_sql(messy_source, f"FROM {name}")
        )
        assert counts == [
            len(messy_tables[name]),
            len(valid_rows),
            len(quarantined_rows),
        ]
    assert (
        collect_column(read_table(spark, str(tmp_path), "outcomes"), "outcome")
        == ["passed"] * 19
    )


def test_quarantines_all_extra_copies_of_heavily_duplicated_row(spark):
    deduplicated_df = quarantine.deduplicate_with_counts(
        spark.range(30_002).selectExpr("least(id, 1) AS id")
    )
    assert quarantine.get_quarantined_rows(deduplicated_df).groupBy(
        "id", "reason"
    ).count().collect() == [(1, "copy", 30_000)]
    assert collect_column(quarantine.kept(deduplicated_df), "id", "id") == [0, 1]
