import datetime

import pytest

from apronworks.cli import COMMANDS, build_parser, main
from apronworks.sources.tables import read_table
from tests.support import CLEAN_TABLES, write_parquet, write_source


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--source" in capsys.readouterr().out


def test_parser_converts_option_types_and_uses_job_defaults():
    args = build_parser().parse_args(
        ["failure-models", "--source", "in", "--as-of", "2024-02-29"]
    )
    assert (args.as_of, args.seed, args.output) == (
        datetime.date(2024, 2, 29),
        42,
        None,
    )


def test_build_gated_exit_code_reflects_check_results(spark, messy_source, tmp_path):
    assert main(["build-gated", "--source", messy_source]) == 1
    assert (
        main(["build-gated", "--source", write_source(tmp_path, **CLEAN_TABLES)]) == 0
    )


def test_query_writes_result_to_output(spark, messy_source, tmp_path):
    main(
        ["query", "customers_mart", "--source", messy_source, "--output", str(tmp_path)]
    )
    assert read_table(spark, str(tmp_path), "customers_mart").count() == 60


def test_sql_prints_its_result(spark, messy_source, capsys):
    main(["sql", "SELECT max(order_id) FROM stg_orders", "--source", messy_source])
    assert "o99" in capsys.readouterr().out


def test_stream_processes_available_data_and_exits(spark, tmp_path, capsys):
    write_parquet(
        tmp_path / "arrivals" / "0.parquet", "raw_orders", CLEAN_TABLES["raw_orders"]
    )
    path_args = [
        "--source",
        str(tmp_path / "arrivals"),
        "--output",
        str(tmp_path / "sink"),
    ]
    assert main(["stream", "customer_lifetime", *path_args]) == 0
    assert "5.25" in capsys.readouterr().out
