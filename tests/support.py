"""Helpers for building small inputs and comparing results."""

import csv
import json
import math
import os
import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apronworks.operators.segments import SEGMENT_ROWS_SETTING
from apronworks.session import session_settings
from apronworks.sources.schemas import RAW_SCHEMAS
from apronworks.sources.tables import create_literal_df, table_path


def data_folder(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def override_segment_size(spark: SparkSession, segment_rows: int):
    """Return a context manager that temporarily sets the target number of rows per series segment."""
    return session_settings(spark, {SEGMENT_ROWS_SETTING: segment_rows})


def simulate_large_tables(spark: SparkSession):
    """Return a context manager that disables automatic broadcast joins and lowers the AQE skew threshold.

    A few thousand rows with the same key are then enough to count as skew.
    """
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    return session_settings(spark, settings)


def make_reading(
    index: int, timestamp: str | None, status: str | None = "NORMAL", **fields
) -> dict:
    """Build a raw telemetry record. ``severity``, ``sensors`` and ``protocol`` go into its properties JSON."""
    properties = {
        "sensor_readings": fields.pop("sensors", {}),
        "alert_severity_score": fields.pop("severity", 10),
        "maintenance_protocol": fields.pop("protocol", "standard"),
    }
    record = {
        "reading_id": f"R{index:05d}",
        "component_id": "C1",
        "aircraft_id": "A1",
        "timestamp": timestamp,
        "component_type": "hydraulic_pump",
        "status": status,
        "flight_hours_at_reading": index,
        "properties": json.dumps(properties),
    }
    return record | fields


def make_raw_df(
    spark: SparkSession, table: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from records using a raw table's schema; missing fields are null."""
    columns = StructType.fromDDL(RAW_SCHEMAS[table]).names
    return create_literal_df(
        spark, [[r.get(name) for name in columns] for r in records], RAW_SCHEMAS[table]
    )


def write_parquet(path: Path | str, table: str, records: Sequence[Mapping]) -> None:
    """Write records as one Parquet file with the schema of a raw table."""
    schema = to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_source(directory: Path, **tables: Sequence[Mapping]) -> str:
    """Write all raw tables to a directory. Omitted tables are written empty."""
    for table in RAW_SCHEMAS:
        write_parquet(table_path(str(directory), table), table, tables.get(table, []))
    return str(directory)


def write_delivery(directory: Path, **tables: Sequence[Mapping]) -> str:
    """Write tables in the supplier's file formats: telemetry as JSON Lines, the others as CSV."""
    for table, rows in tables.items():
        if table == "raw_telemetry":
            (directory / f"{table}.jsonl").write_text(
                "".join(f"{json.dumps(row)}\n" for row in rows)
            )
            continue
        with (directory / f"{table}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            header = [name.upper() for name in rows[0]]
            csv.writer(file).writerows([header, *[row.values() for row in rows]])
    return str(directory)


def run_plain_sql(source: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the raw tables in ``source`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            connection.read_parquet(table_path(source, table)).create_view(table)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, optionally sorted by the ``order_by`` columns."""
    return [row[name] for row in (df.orderBy(*order_by) if order_by else df).collect()]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that two results contain the same rows in any order, comparing doubles within ``tolerance``."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: name in float_columns)

    def sort_key(row: dict) -> list:
        values = (
            round(row[name], 6) if name in float_columns and row[name] else row[name]
            for name in columns
        )
        return [(value is not None, value) for value in values]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = [
            name
            for name in columns
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ:\n     got {actual_row}\nexpected {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan: the initial plan, or the final one if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


class Task(NamedTuple):
    """Shuffle write, shuffle read and output metrics for one Spark task."""

    shuffled_bytes: int
    shuffled_rows: int
    fetched_bytes: int
    fetched_rows: int
    written_bytes: int


@contextmanager
def logged_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Capture task metrics for the ``with`` block from Spark's event log. The yielded list is populated on exit."""
    sc, jvm, tasks = spark._jsc.sc(), spark._jvm, []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "tasks").read_bytes().splitlines())
        for metrics in filter(None, (event.get("Task Metrics") for event in events)):
            writes, reads = (
                metrics["Shuffle Write Metrics"],
                metrics["Shuffle Read Metrics"],
            )
            shuffle_write = (
                writes["Shuffle Bytes Written"],
                writes["Shuffle Records Written"],
            )
            shuffle_read = (
                reads["Local Bytes Read"] + reads["Remote Bytes Read"],
                reads["Total Records Read"],
            )
            tasks.append(
                Task(
                    *shuffle_write,
                    *shuffle_read,
                    metrics["Output Metrics"]["Bytes Written"],
                )
            )


def pairwise_auc(labeled_scores: Sequence[tuple[int, float]]) -> float:
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    positives, negatives = (
        [s for label, s in labeled_scores if label == target] for target in (1, 0)
    )
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / (len(positives) * len(negatives))


# One row per table, passing every declared data quality check.
CLEAN_TABLES = {
    "raw_telemetry": [make_reading(1, "2024-06-01T12:00:00", "CRITICAL")],
    "raw_aircraft": [{"aircraft_id": "A1"}],
    "raw_components": [{"component_id": "C1", "aircraft_id": "A1"}],
    "raw_customers": [{"id": "u"}],
    "raw_stores": [{"id": "s"}],
    "raw_products": [{"sku": "p", "price": 500}],
    "raw_supplies": [{"id": "x", "sku": "p", "cost": 90}],
    "raw_orders": [
        {
            "id": "o",
            "customer": "u",
            "subtotal": 500,
            "tax_paid": 25,
            "order_total": 525,
        }
    ],
    "raw_items": [{"id": "i", "order_id": "o", "sku": "p"}],
}
