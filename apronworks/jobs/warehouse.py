"""Jobs that build the warehouses: views in the session, marts as tables in the output folder."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from apronworks.operators.reshape import union_all
from apronworks.operators.screening import split_by_bloom_filter
from apronworks.plans.build import build, build_gated
from apronworks.plans.models import FLEET_MODELS, SHOP_MODELS, Model
from apronworks.quality import quarantine
from apronworks.session import run_concurrently
from apronworks.sources.schemas import FLEET_TABLES, SHOP_TABLES
from apronworks.sources.scratch import resolve_output_folder, temporary_folder
from apronworks.sources.tables import (
    HIGH_COMPRESSION_CODEC,
    create_literal_df,
    read_table,
    ensure_min_parallelism,
    write_table,
)


def _build_models(
    spark: SparkSession, models: Sequence[Model], source: str, output_dir: str
) -> DataFrame:
    rows = [
        (
            model.name,
            model.layer,
            "table" if model.is_table else "view",
            row_count,
            len(model.checks),
            checks_failed,
        )
        for model, _, row_count, checks_failed in build(
            spark, models, source, output_dir
        )
    ]
    schema = (
        "relation string, layer string, materialized string, row_count bigint, checks_run bigint, "
        "checks_failed bigint"
    )
    return create_literal_df(spark, rows, schema)


def build_fleet(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish and validate all fleet models, returning row and failed-check counts per model."""
    return _build_models(
        spark, FLEET_MODELS, source, resolve_output_folder(spark, output, "fleet-marts")
    )


def build_shop(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish and validate all shop models, returning row and failed-check counts per model."""
    return _build_models(
        spark, SHOP_MODELS, source, resolve_output_folder(spark, output, "shop-marts")
    )


def build_all_gated(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build both warehouses, skipping models downstream of a failed check."""
    output_dir = resolve_output_folder(spark, output, "marts")
    results = build_gated(spark, [*FLEET_MODELS, *SHOP_MODELS], source, output_dir)
    return create_literal_df(
        spark,
        [(model.name, *outcome) for model, *outcome in results],
        "relation string, outcome string, row_count bigint, checks_failed bigint",
    )


def build_with_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine raw rows that fail declared checks and build both warehouses from the valid rows.

    Returns the table name, ID and reason for each quarantined row.

    The ``quarantine`` and ``kept`` folders each contain all nine tables and together hold every input
    row. The job also writes the ``marts``, per-table ``row_counts`` and the gated build's ``outcomes``.
    The source is never modified and every output is overwritten, so an interrupted job is safe to rerun.
    """
    output, table_names = resolve_output_folder(spark, output, "quarantine-build"), [
        *FLEET_TABLES,
        *SHOP_TABLES,
    ]
    raw_tables = {name: read_table(spark, source, name) for name in table_names}
    write_compressed = partial(write_table, codec=HIGH_COMPRESSION_CODEC)
    with temporary_folder(spark, "quarantine") as staging_dir:
        # Readings are wide and nearly all valid, so only suspect rows are shuffled and written twice.
        suspect_hashes_df = quarantine.find_suspect_reading_hashes(
            ensure_min_parallelism(raw_tables["raw_telemetry"], "reading_id")
        )
        clean_readings_df, suspect_readings_df = split_by_bloom_filter(
            raw_tables["raw_telemetry"],
            ["reading_id"],
            write_compressed(suspect_hashes_df, staging_dir, "suspects"),
        )

        def split_and_write(
            name: str, checked_df: DataFrame
        ) -> tuple[DataFrame, tuple]:
            checked_df = (
                checked_df
                if checked_df is orders_df
                else write_compressed(checked_df, staging_dir, name)
            )
            passed_df = quarantine.kept(checked_df)
            valid_df = write_compressed(
                (
                    clean_readings_df.unionByName(passed_df)
                    if name == "raw_telemetry"
                    else passed_df
                ),
                f"{output}/kept",
                name,
            )
            quarantined_df = write_compressed(
                quarantine.get_quarantined_rows(checked_df),
                f"{output}/quarantine",
                name,
            )
            report_df = quarantined_df.select(
                lit(name).alias("table_name"),
                quarantined_df[0].alias("row_id"),
                quarantine.REASON,
            )
            return report_df, (
                name,
                raw_tables[name].count(),
                valid_df.count(),
                quarantined_df.count(),
            )

        tables_to_check = raw_tables | {"raw_telemetry": suspect_readings_df}
        tables = {
            name: quarantine.deduplicate_with_counts(table)
            for name, table in tables_to_check.items()
        }
        items_df = write_compressed(tables["raw_items"], staging_dir, "distinct_items")
        orders_df = quarantine.validate_orders(
            tables["raw_orders"],
            tables["raw_customers"],
            items_df,
            tables["raw_products"],
        )
        orders_df = write_compressed(orders_df, staging_dir, "raw_orders")
        tables |= {
            "raw_telemetry": quarantine.validate_telemetry(tables["raw_telemetry"]),
            "raw_components": quarantine.validate_components(
                tables["raw_components"], tables["raw_aircraft"]
            ),
            "raw_supplies": quarantine.validate_supplies(tables["raw_supplies"]),
            "raw_orders": orders_df,
            "raw_items": quarantine.validate_items(items_df, orders_df),
        }
        quarantine_reports, row_counts = zip(
            *run_concurrently(
                spark, [partial(split_and_write, *table) for table in tables.items()]
            )
        )

    schema = (
        "table_name string, input_rows bigint, kept_rows bigint, set_aside_rows bigint"
    )
    write_table(create_literal_df(spark, row_counts, schema), output, "row_counts")
    write_table(
        build_all_gated(spark, f"{output}/kept", f"{output}/marts"), output, "outcomes"
    )
    return union_all(quarantine_reports)
