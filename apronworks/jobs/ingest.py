"""Ingestion and export jobs that validate, load, flatten and export files."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from apronworks.fleet import inbox, staging
from apronworks.fleet.queries import stg_flat_telemetry
from apronworks.functions import iso_time
from apronworks.operators.reshape import alias_columns, union_all
from apronworks.plans.models import MODELS, get_declared_checks
from apronworks.quality import profiles
from apronworks.quality.checks import Relationship, quality_report
from apronworks.session import run_concurrently, scoped_parallelism
from apronworks.sources.files import (
    count_jsonl,
    export_csv,
    export_jsonl,
    read_csv,
    read_jsonl,
)
from apronworks.sources.schemas import (
    FLAT_TELEMETRY,
    FLEET_TABLES,
    RAW_SCHEMAS,
    SHOP_TABLES,
)
from apronworks.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_folder,
)
from apronworks.sources.tables import (
    HIGH_COMPRESSION_CODEC,
    create_literal_df,
    read_table,
    ensure_min_parallelism,
    write_table,
)


def read_raw_table(
    spark: SparkSession,
    folder: str,
    name: str,
    strict: bool = True,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a raw table from its source files: JSON Lines for telemetry, CSV for everything else."""
    if name == "raw_telemetry":
        return read_jsonl(spark, folder, name, RAW_SCHEMAS[name], strict)
    return read_csv(spark, folder, name, RAW_SCHEMAS[name], strict, line_breaks)


def _load_tables(
    spark: SparkSession,
    source: str,
    target: str,
    table_names: Sequence[str],
    single_line: Collection[str],
) -> DataFrame:
    def load_table(name: str) -> DataFrame:
        raw_df = read_raw_table(
            spark, source, name, line_breaks=False if name in single_line else None
        )
        if name == "raw_telemetry":
            # Sort by timestamp so that date range queries can skip files outside the range.
            return write_table(
                raw_df.orderBy("timestamp", "reading_id"),
                target,
                name,
                HIGH_COMPRESSION_CODEC,
            )
        return write_table(raw_df, target, name)

    tables = run_concurrently(
        spark, [partial(load_table, name) for name in table_names]
    )
    return profiles.compute_control_totals(dict(zip(table_names, tables)))


def load_shop_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load the six shop CSV files into raw tables, and return control totals per column.

    Each file is read in parallel unless it contains multiline values. For tables listed in
    ``single_line``, a multiline value fails the job instead of falling back to a slower read.
    """
    return _load_tables(
        spark,
        source,
        resolve_output_folder(spark, output, "shop-tables"),
        SHOP_TABLES,
        single_line,
    )


def load_fleet_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load both registries and the telemetry into raw tables, and return control totals per column."""
    output = resolve_output_folder(spark, output, "fleet-tables")
    # The sort and the distinct counts both hold full readings in memory, so larger partitions would spill.
    with scoped_parallelism(spark, count_jsonl(spark, source, "raw_telemetry")):
        return materialize(
            _load_tables(spark, source, output, FLEET_TABLES, single_line)
        )


def validate_fleet_files(spark: SparkSession, source: str) -> DataFrame:
    """Profile incoming fleet files: row counts, category frequencies, missing data and time range.

    Data quality issues are reported and never fail the job.
    """
    aircraft, components, telemetry = (
        read_raw_table(spark, source, name, strict=False) for name in FLEET_TABLES
    )

    def compute_metric(df: DataFrame, metric: str, **aggregates: Column) -> DataFrame:
        return df.agg(lit(metric).alias("metric"), *alias_columns(aggregates))

    def count_by_category(df: DataFrame, *columns: str) -> DataFrame:
        return profiles.compute_frequencies(df, columns).toDF("metric", "item", "n")

    foreign_key_check = Relationship(
        "aircraft_id", "aircraft", "aircraft_id", allow_null=False
    )
    orphaned_df = foreign_key_check.offenders(components, {"aircraft": aircraft})
    # Text files are not columnar, so compute all metrics for the large telemetry file in one scan.
    timestamp = iso_time("timestamp")
    status_summary_df = materialize(
        telemetry.groupBy(col("status").alias("item")).agg(
            count("*").alias("n"),
            F.min(timestamp).alias("earliest"),
            F.max(timestamp).alias("latest"),
        )
    )
    column_rows = [("column", name) for name in telemetry.columns]
    metrics_by_source = {
        "aircraft": [
            compute_metric(aircraft, "rows", n=count("*")),
            count_by_category(aircraft, "model", "maintenance_protocol"),
            compute_metric(
                aircraft, "missing_cells", n=profiles.missing_cells(aircraft.columns)
            ),
        ],
        "components": [
            compute_metric(components, "rows", n=count("*")),
            count_by_category(components, "component_type"),
            compute_metric(orphaned_df, "unlinked", n=count("*")),
        ],
        "telemetry": [
            compute_metric(status_summary_df, "rows", n=coalesce(F.sum("n"), lit(0))),
            status_summary_df.dropna(subset="item").select(
                lit("status").alias("metric"), "item", "n"
            ),
            create_literal_df(spark, column_rows, "metric string, item string"),
            compute_metric(status_summary_df, "earliest", at_time=F.min("earliest")),
            compute_metric(status_summary_df, "latest", at_time=F.max("latest")),
        ],
    }
    report_df = union_all(
        union_all(metric_dfs).withColumn("source", lit(name))
        for name, metric_dfs in metrics_by_source.items()
    )
    return report_df.select("source", "metric", "item", "n", "at_time")


def flatten_telemetry_files(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Turn delivered JSON Lines into ``telemetry_flat.csv``, and return it as read back.

    Readings with unreadable properties stay, with nulls. They are listed in ``unreadable.jsonl``,
    as is the ``line`` of anything that is no reading at all. If ``strict``, either kind stops the
    job before it touches the earlier output.
    """
    output = resolve_output_folder(spark, output, "flat-telemetry")
    schema = RAW_SCHEMAS["raw_telemetry"]
    raw_df = read_jsonl(
        spark, source, "raw_telemetry", schema, strict=False, malformed="line"
    )
    with temporary_folder(spark, "flattening") as temp_dir:
        # Both outputs derive from this table, so the JSON is read and parsed only once.
        parsed_df = write_table(
            staging.flatten_telemetry(raw_df),
            temp_dir,
            "parsed",
            HIGH_COMPRESSION_CODEC,
        )
        malformed_df = parsed_df.filter(
            "line IS NOT NULL OR properties IS NOT NULL"
        ).select(raw_df.columns)
        if strict and (malformed_row := malformed_df.first()):
            raise ValueError(
                f"unreadable JSON in {malformed_row.line or f'reading {malformed_row.reading_id}'}"
            )

        flat_df = parsed_df.filter("line IS NULL").drop("line", "properties")
        exports = [
            partial(export_csv, flat_df, output, FLAT_TELEMETRY),
            partial(export_jsonl, malformed_df, output, "unreadable"),
        ]
        return run_concurrently(spark, exports)[0]


def stage_flat_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage ``telemetry_flat.csv`` as the table and view ``stg_telemetry``, and return its rows.

    The failures of its four declared checks go to ``stg_telemetry_checks``, and hold nothing back.
    In a source without raw telemetry, the fleet models read this table or else the flat files.
    """
    output = resolve_output_folder(spark, output, "staged-telemetry")
    model = MODELS["stg_telemetry"]
    staged_df = write_table(stg_flat_telemetry(spark, source), output, model.name)
    staged_df.createOrReplaceTempView(model.name)
    write_table(
        quality_report({model.name: staged_df}, get_declared_checks([model])),
        output,
        f"{model.name}_checks",
    )
    return staged_df


def read_telemetry_lines(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the inbox into typed records, and write rejected lines to ``quarantine``."""
    inbox_df = ensure_min_parallelism(
        read_table(spark, source, "telemetry_inbox"), "line_id"
    )
    parsed_df = inbox.parse_lines(inbox_df, strict)
    write_table(
        inbox.rejected(parsed_df),
        resolve_output_folder(spark, output, "inbox"),
        "quarantine",
    )
    return parsed_df.drop("delivered_at", "line")


def export_telemetry(
    spark: SparkSession, source: str, output: str | None = None, plain: bool = False
) -> DataFrame:
    """Export raw telemetry losslessly as JSON Lines, and return the output read back.

    The part files are gzipped unless ``plain`` is set, since every line repeats all the field names.
    """
    raw_df = ensure_min_parallelism(
        read_table(spark, source, "raw_telemetry"), "reading_id"
    )
    return export_jsonl(
        raw_df,
        resolve_output_folder(spark, output, "telemetry-export"),
        "raw_telemetry",
        gzipped=not plain,
    )
