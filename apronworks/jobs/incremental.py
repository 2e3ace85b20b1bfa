"""Incremental jobs that upsert new and corrected readings into stored tables.

Only changes are written. Each step is idempotent and commits independently, so an interrupted job
can simply be rerun.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from apronworks.fleet import inbox
from apronworks.fleet.health import HEALTH_SCHEMA, compute_daily_fleet_health
from apronworks.fleet.staging import stage_telemetry
from apronworks.fleet.vocabulary import SEVERITY
from apronworks.functions import iso_time
from apronworks.operators.screening import drop_exact_duplicates
from apronworks.operators.selection import top_n_per_group
from apronworks.session import run_concurrently, scoped_parallelism
from apronworks.sources.keyed_table import KeyedTable
from apronworks.sources.schemas import RAW_SCHEMAS
from apronworks.sources.scratch import materialize, resolve_output_folder
from apronworks.sources.tables import (
    create_literal_df,
    read_table,
    ensure_min_parallelism,
)


class TelemetryStore:
    """Manages the current ``readings``, daily ``health`` and ``quarantine`` tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        lineage_schema = "source_line_id bigint, delivered_at timestamp_ntz"
        self.readings = KeyedTable(
            spark,
            f"{folder}/readings",
            f"{RAW_SCHEMAS['raw_telemetry']}, {lineage_schema}, date date",
            keys=["reading_id"],
            sort_by=["date"],
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", inbox.QUARANTINE_SCHEMA, keys=["line_id"]
        )
        self.health = KeyedTable(
            spark,
            f"{folder}/health",
            f"{HEALTH_SCHEMA}, refreshed boolean",
            keys=["date"],
        )

    def load(self, raw_df: DataFrame) -> None:
        """Initialise the readings table from deduplicated raw telemetry, unless it already exists."""
        if self.readings.versions():
            return
        lineage_columns = {
            "source_line_id": lit(None).cast("long"),
            "delivered_at": lit(None).cast("timestamp_ntz"),
        }
        with scoped_parallelism(self.spark, raw_df.count()):
            self.readings.replace(
                _with_date(
                    drop_exact_duplicates(raw_df, ["reading_id"]).withColumns(
                        lineage_columns
                    )
                ),
                0,
            )

    def apply(self, inbox_df: DataFrame) -> None:
        """Upsert inbox lines, keeping each reading's latest delivery, with ties going to the highest line id.

        Stored rows record their source line, so the merge is idempotent and files can be applied in
        any order.
        """
        with scoped_parallelism(
            self.spark, self.readings.stored_rows() + inbox_df.count()
        ):
            parsed_df = materialize(inbox.parse_lines(inbox_df))
            precedence_columns = ["delivered_at", "source_line_id"]
            incoming_df = (
                inbox.filter_valid_lines(parsed_df)
                .drop("file_name")
                .withColumnRenamed("line_id", "source_line_id")
            )
            stored_df = self.readings.read().filter(col("source_line_id").isNotNull())
            stored_lineage_df = stored_df.select(
                "reading_id", *precedence_columns, lit(True).alias("_held")
            )
            # Rank stored and incoming rows together to avoid a join's extra shuffle. Stored rows win ties.
            candidates_df = incoming_df.withColumn("_held", lit(False)).unionByName(
                stored_lineage_df, allowMissingColumns=True
            )
            latest_df = top_n_per_group(
                candidates_df,
                ["reading_id"],
                [desc(c) for c in (*precedence_columns, "_held")],
                1,
            )
            upserts_df = _with_date(latest_df.filter(~col("_held")).drop("_held"))
            writes = [
                partial(table.upsert, df, table.next_version())
                for table, df in (
                    (self.readings, upserts_df),
                    (self.quarantine, inbox.rejected(parsed_df)),
                )
            ]
            run_concurrently(self.spark, writes)

    def refresh_health(self) -> None:
        """Refresh the health table to the latest readings version, recomputing only affected dates.

        A correction affects both the reading's old date and its new date.
        """
        available_versions = self.readings.versions()
        latest_version = available_versions[-1]
        last_refreshed_version = self.health.next_version() - 1
        if last_refreshed_version == latest_version:
            return
        # Size parallelism for the whole table even for a few dates, since they share files with other dates.
        with scoped_parallelism(self.spark, self.readings.stored_rows()):
            current_df = self.readings.read(latest_version)
            # If a version since the last refresh is missing (e.g. after cleanup), the affected dates
            # are unknown, so fall back to a full refresh.
            if not set(range(last_refreshed_version, latest_version)) <= set(
                available_versions
            ):
                self.health.replace(
                    _compute_daily_health(
                        current_df, refreshed=last_refreshed_version >= 0
                    ),
                    latest_version,
                )
                return

            changed_df = self.readings.changes(since=last_refreshed_version)
            replaced_df = self.readings.replaced(since=last_refreshed_version)
            # Distinct dates are few enough to collect, and filtering on literals enables data skipping.
            affected_dates = (
                changed_df.select("date")
                .union(replaced_df.select("date"))
                .dropna()
                .distinct()
                .collect()
            )
            affected_readings_df = current_df.filter(
                col("date").isin([row.date for row in affected_dates])
            )
            health_df = materialize(
                _compute_daily_health(affected_readings_df, refreshed=True)
            )
            empty_dates_df = create_literal_df(
                self.spark, affected_dates, "date date"
            ).join(health_df, "date", "left_anti")
            self.health.upsert(health_df, latest_version, deleted=empty_dates_df)


def _with_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("date", iso_time("timestamp").cast("date"))


def _compute_daily_health(readings: DataFrame, refreshed: bool) -> DataFrame:
    staged_df = stage_telemetry(readings.filter(col("date").isNotNull()), [SEVERITY])
    return compute_daily_fleet_health(staged_df).withColumn("refreshed", lit(refreshed))


def _load_store(spark: SparkSession, source: str, output: str | None) -> TelemetryStore:
    store = TelemetryStore(
        spark, resolve_output_folder(spark, output, "telemetry-store")
    )
    store.load(read_table(spark, source, "raw_telemetry"))
    return store


def _read_inbox(spark: SparkSession, source: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, source, "telemetry_inbox"), "line_id"
    )


def upsert_telemetry(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the inbox into the stored readings, and return one current row per reading."""
    store = _load_store(spark, source, output)
    store.apply(_read_inbox(spark, source))
    return store.readings.read().drop("delivered_at", "date")


def refresh_fleet_health(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the inbox, and return the daily health table with the affected dates refreshed."""
    store = _load_store(spark, source, output)
    store.refresh_health()
    store.apply(_read_inbox(spark, source))
    store.refresh_health()
    return store.health.read()
