"""Command-line interface: ``python -m apronworks <command> --source <folder> ...``."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from apronworks.fleet import queries as fleet_queries
from apronworks.jobs import incremental, ingest, learning, reports, warehouse
from apronworks.ml import queries as ml_queries
from apronworks.plans.adhoc import run_sql
from apronworks.plans.build import FAILED
from apronworks.quality import queries as quality_queries
from apronworks.session import build_session
from apronworks.shop import queries as shop_queries
from apronworks.sources.tables import write_table
from apronworks.stats import queries as stats_queries
from apronworks.streaming import fleet as fleet_streams
from apronworks.streaming import shop as shop_streams
from apronworks.streaming.runner import FILES_PER_BATCH, Sink, read_stream

QUERIES = {
    name: function
    for module in (
        fleet_queries,
        shop_queries,
        quality_queries,
        stats_queries,
        ml_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}

# Maps each stream name to its start function and the raw table it reads from the source folder.
STREAMS = {
    "stage_telemetry": (fleet_streams.stage_telemetry, "raw_telemetry"),
    "fleet_health": (fleet_streams.fleet_health, "raw_telemetry"),
    "maintenance_costs": (fleet_streams.maintenance_costs, "raw_telemetry"),
    "component_state": (fleet_streams.component_state, "raw_telemetry"),
    "alert_feed": (fleet_streams.alert_feed, "telemetry_inbox"),
    "customer_lifetime": (shop_streams.customer_lifetime, "raw_orders"),
}


def run_query(
    spark: SparkSession, query: str, source: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query and write the result as a table if an output folder is given."""
    result = QUERIES[query](spark, source)
    return write_table(result, output, query) if output else result


def run_stream(
    spark: SparkSession,
    stream: str,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
    registries: str | None = None,
) -> DataFrame:
    """Run a streaming query that updates an output table from new files in the source folder."""
    start_stream, table = STREAMS[stream]
    lookups = []
    if start_stream is fleet_streams.alert_feed:
        if registries is None:
            raise ValueError("the alert feed needs --registries")
        loaders = (fleet_queries.stg_components, fleet_queries.stg_aircraft)
        lookups = [loader(spark, registries) for loader in loaders]
    stream_df = read_stream(spark, source, table, files_per_batch, file_format)
    return start_stream(stream_df, Sink(output, interval), *lookups).result()


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "validate-fleet-files": ingest.validate_fleet_files,
    "flatten-telemetry": ingest.flatten_telemetry_files,
    "stage-flat-telemetry": ingest.stage_flat_files,
    "load-fleet-files": ingest.load_fleet_files,
    "load-shop-files": ingest.load_shop_files,
    "read-lines": ingest.read_telemetry_lines,
    "export-telemetry": ingest.export_telemetry,
    "build-fleet": warehouse.build_fleet,
    "build-shop": warehouse.build_shop,
    "build-gated": warehouse.build_all_gated,
    "build-quarantined": warehouse.build_with_quarantine,
    "upsert-telemetry": incremental.upsert_telemetry,
    "refresh-health": incremental.refresh_fleet_health,
    "fleet-report": reports.export_fleet_reports,
    "ab-report": reports.export_ab_report,
    "failure-models": learning.train_failure_models,
    "score-components": learning.score_components,
    "early-warning": learning.warn_early,
    "forecast": learning.forecast_criticals,
    "query": run_query,
    "sql": run_sql,
    "stream": run_stream,
}

# Each command's arguments come from its function signature. These are their argparse settings.
_POSITIONAL_ARGS = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": STREAMS},
    "text": {"help": "Spark SQL that may name raw tables and models"},
}
_OPTIONS = {
    "source": {"help": "folder that holds the input"},
    "output": {"help": "folder to write to"},
    "marts": {"help": "folder in which a build published the marts"},
    "strict": {"action": "store_true", "help": "stop at the first unreadable JSON"},
    "plain": {"action": "store_true", "help": "do not gzip the files"},
    "chart_data": {
        "action": "store_true",
        "help": "also export the figures behind the charts",
    },
    "as_of": {
        "type": datetime.date.fromisoformat,
        "help": "date of recency (default %(default)s)",
    },
    "seed": {
        "type": int,
        "help": "seed of the split and the trees (default %(default)s)",
    },
    "max_rows": {
        "type": int,
        "help": "most train rows that the trees are fitted to (default %(default)s)",
    },
    "models": {"help": "folder in which the classifiers were stored"},
    "model": {
        "choices": learning.CLASSIFIERS,
        "help": "classifier to score with (default %(default)s)",
    },
    "cutoffs": {
        "type": datetime.date.fromisoformat,
        "nargs": "+",
        "help": "dates to predict from",
    },
    "test_from": {
        "type": datetime.date.fromisoformat,
        "help": "first test cutoff (default %(default)s)",
    },
    "days_back": {
        "type": int,
        "help": "days of readings behind the features (default %(default)s)",
    },
    "days_ahead": {"type": int, "help": "days to warn of (default %(default)s)"},
    "single_line": {
        "nargs": "+",
        "metavar": "TABLE",
        "help": "tables whose values must hold no line break",
    },
    "horizon": {"type": int, "help": "days to forecast (default %(default)s)"},
    "interval": {
        "help": "run until stopped, with a batch every interval, such as '1 minute'"
    },
    "files_per_batch": {
        "type": int,
        "help": "most files in one batch (default %(default)s)",
    },
    "file_format": {
        "choices": ("parquet", "json"),
        "help": "format of the arriving files",
    },
    "registries": {"help": "folder with the raw registries, for the alert feed"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        "apronworks", description="Fleet and order analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            if parameter.name in _POSITIONAL_ARGS:
                subparser.add_argument(
                    parameter.name, **_POSITIONAL_ARGS[parameter.name]
                )
                continue
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS[parameter.name],
            )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print (default 50)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result. Return exit code 1 if a gated build fails a check."""
    arguments = vars(build_parser().parse_args(argv))
    command = COMMANDS[arguments.pop("command")]
    num_rows = arguments.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("apronworks").setLevel(logging.INFO)

    result = command(build_session(), **arguments)
    result.show(num_rows, truncate=60)
    if command is warehouse.build_all_gated:
        return int(not result.filter(col("outcome") == FAILED).isEmpty())
    return 0
