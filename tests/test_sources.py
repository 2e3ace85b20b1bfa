from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from apronworks.session import run_concurrently, session_settings
from apronworks.sources.files import export_csv, export_jsonl, read_csv, read_jsonl
from apronworks.sources.keyed_table import KeyedTable
from apronworks.sources.scratch import (
    CHECKPOINT_SETTING,
    PREVIOUS,
    get_shared_folder,
    temporary_folder,
)
from apronworks.sources.tables import (
    create_literal_df,
    read_table,
    ensure_min_parallelism,
    write_table,
)
from tests.messy import EDGE_CASE_STRINGS
from tests.support import collect_column

TEXTS = [
    *EDGE_CASE_STRINGS,
    "a\r\nb",
    "\r",
    "\t",
    '"',
    '\\"',
    "#not a comment",
    "null",
    " ",
]


@pytest.fixture
def texts(spark):
    return create_literal_df(
        spark, [(text, n) for n, text in enumerate(TEXTS)], "text string, n int"
    )


def test_csv_round_trip_preserves_all_strings_except_empty(texts, tmp_path):
    round_trip_df = export_csv(texts, str(tmp_path), "texts")
    assert collect_column(round_trip_df, "text", "n") == [
        text or None for text in TEXTS
    ]


def test_jsonl_round_trip_distinguishes_null_from_empty_string(texts, tmp_path):
    assert (
        collect_column(export_jsonl(texts, str(tmp_path), "texts"), "text", "n")
        == TEXTS
    )


@pytest.mark.parametrize("export", [export_csv, export_jsonl])
def test_export_overwrites_only_its_own_output(texts, tmp_path, export):
    (tmp_path / "notes.txt").write_text("mine")
    export(texts, str(tmp_path), "texts")
    assert export(texts.limit(2), str(tmp_path), "texts").count() == 2
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_read_csv_preserves_values_written_by_other_tools(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(
        b'ID,FRESH\r\n"a, ""b"" ",True\r\nc\\ ,False\r\n,\r\n'
    )
    rows = read_csv(spark, str(tmp_path), "t", "id string, fresh boolean").collect()
    assert rows == [('a, "b" ', True), ("c\\ ", False), (None, None)]


@pytest.mark.parametrize(
    "content", ["n,id\n1,2\n", "id,n\na,many\n"], ids=["header", "value"]
)
def test_strict_csv_raises_on_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "t.csv").write_text(content)
    with pytest.raises(Exception, match="header does not conform|MALFORMED"):
        read_csv(spark, str(tmp_path), "t", "id string, n int").collect()
    assert (
        len(
            read_csv(
                spark, str(tmp_path), "t", "id string, n int", strict=False
            ).collect()
        )
        == 1
    )


def test_strict_jsonl_raises_on_malformed_line(spark, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "t.jsonl").write_text('{"n": 1}\n{"n": \n')
    with pytest.raises(Exception, match="MALFORMED"):
        read_jsonl(spark, str(tmp_path), "t", "n int").collect()
    assert collect_column(
        read_jsonl(spark, str(tmp_path), "t", "n int", strict=False), "n"
    ) == [1, None]


def test_write_table_overwrites_only_on_success_and_keeps_previous_version(
    spark, tmp_path
):
    write_table(spark.range(3), str(tmp_path), "mart")
    with pytest.raises(Exception, match="lost"):
        write_table(
            spark.range(5).filter("id < 4 OR raise_error('lost')"),
            str(tmp_path),
            "mart",
        )
    assert [path.name for path in tmp_path.iterdir()] == ["mart.parquet"]
    assert (
        write_table(
            read_table(spark, str(tmp_path), "mart").filter("id > 0"),
            str(tmp_path),
            "mart",
        ).count()
        == 2
    )
    (backup_path,) = (tmp_path / PREVIOUS).iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 3


def _make_fake_session(master: str, settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_must_be_configured_on_cluster():
    assert (
        get_shared_folder(
            _make_fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(_make_fake_session("yarn", {}))
    assert Path(get_shared_folder(_make_fake_session("local[2]", {}))).is_dir()


def test_temporary_folder_is_removed_on_error_and_parent_is_kept(spark):
    with pytest.raises(InterruptedError), temporary_folder(spark, "trial") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        raise InterruptedError
    local_path = Path(folder.removeprefix("file:"))
    assert local_path.parent.exists() and not local_path.exists()


def test_ensure_min_parallelism_repartitions_only_below_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=num_cores)
    assert ensure_min_parallelism(df, "id") is df
    assert (
        ensure_min_parallelism(df.coalesce(1), "id").rdd.getNumPartitions() == num_cores
    )


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "some.setting": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("some.setting", None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


class TestKeyedTable:
    SCHEMA = "value string, key int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path / "table"), self.SCHEMA, ["key"], compact_every=3
        )

    def rows(self, table, **keys_by_value):
        return create_literal_df(table.spark, list(keys_by_value.items()), self.SCHEMA)

    def content(self, table, as_of=None):
        return "".join(collect_column(table.read(as_of), "value", "key"))

    def test_new_table_is_empty(self, table):
        assert (table.read().columns, table.read().count(), table.next_version()) == (
            ["value", "key"],
            0,
            0,
        )

    def test_read_applies_upserts_and_deletes_to_snapshot(self, table):
        table.replace(self.rows(table, a=1, b=2, c=3), 0)
        table.upsert(self.rows(table, B=2, d=4), 1, deleted=self.rows(table, a=1))
        table.upsert(self.rows(table, D=4, A=1), 2)
        assert [self.content(table, version) for version in (0, 1, None)] == [
            "abc",
            "Bcd",
            "ABcD",
        ]
        assert sorted(collect_column(table.changes(since=1), "value")) == ["A", "D"]

    def test_replayed_version_is_ignored(self, table):
        table.upsert(self.rows(table, a=1), 0)
        table.upsert(self.rows(table, b=1), 0)
        assert self.content(table) == "a"

    def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(self, table):
        table.upsert(self.rows(table, a=1), 0)
        failing_df = table.spark.range(2).select(
            when(col("id") == 1, raise_error("lost")).otherwise("x").alias("value"),
            col("id").cast("int").alias("key"),
        )
        with pytest.raises(Exception, match="lost"):
            table.upsert(failing_df, 1)
        assert self.content(table) == "a"
        table.upsert(self.rows(table, b=2), 1)
        assert self.content(table) == "ab"

    def test_accumulated_changes_are_compacted_into_snapshot(self, table):
        for version, value in enumerate("abcde"):
            table.upsert(self.rows(table, **{value: version % 3}), version)
        assert self.content(table) == "dec"
        assert [Path(folder).name.split("-")[0] for folder in table.superseded()] == [
            "changes"
        ] * 4
        assert not set(table.superseded()) & {
            str(Path(uri[5:]).parent) for uri in table.read().inputFiles()
        }

    def test_small_changes_are_merged_without_rewriting_large_snapshot(self, table):
        table.replace(
            table.spark.range(20_000).selectExpr(
                "md5(string(id)) AS value", "int(id) AS key"
            ),
            0,
        )
        for version, value in enumerate("abcdef", 1):
            table.upsert(
                self.rows(table, **{value: version % 2}),
                version,
                self.rows(table, gone=1 + version),
            )
        active_folders = {
            Path(file).parent.name.rpartition("-")[0]
            for file in table.read().inputFiles()
        }
        assert active_folders == {
            "snapshot-0000000000",
            "merged-0000000005",
            "changes-0000000006",
        }
        assert collect_column(table.read().filter("key < 8"), "value", "key") == [
            "f",
            "e",
        ]
        assert table.read().count() == 20_000 - 6
