"""Tests that the skew-resistant operators match brute-force results and produce balanced partitions."""

import datetime
import random
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, when

from apronworks.operators.quantiles import (
    compute_box_plot_stats,
    compute_medians,
    summarize,
)
from apronworks.operators.reshape import attach
from apronworks.operators.segments import (
    MAX_SEGMENTS,
    Segments,
    with_running_totals,
    file_position,
    get_max_segment_rows,
)
from apronworks.operators.selection import (
    filter_rows,
    top_n_with_position,
    top_n_per_group,
)
from apronworks.operators.sketches import aggregate_in_stages
from apronworks.operators.trailing import (
    preceding_max,
    trailing_mean,
    trailing_stddev,
    with_trailing_metrics,
)
from apronworks.sources.tables import create_literal_df
from tests.support import (
    assert_same,
    collect_column,
    collect_records,
    override_segment_size,
)

SIZES = [1, 7, 10_000]


def generate_skewed_keys(rng: random.Random, count: int) -> list:
    return rng.choices(["hot", None, "", "a", "b"], [10, 5, 1, 2, 1], k=count)


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    rows = [
        (key, rng.choice([None, *range(30)]), row_id, rng.randrange(-5, 50))
        for row_id, key in enumerate(generate_skewed_keys(rng, 300))
    ]
    return create_literal_df(spark, rows, "key string, at int, id int, amount int")


@pytest.mark.parametrize("keys", [["key"], [], ["key", "at"]])
@pytest.mark.parametrize("size", SIZES)
def test_running_totals_match_native_window(spark, series, size, keys):
    window = Window.partitionBy(*keys).orderBy("at", "id")
    expected_df = series.withColumns(
        {
            "sum": F.sum("amount").over(window),
            "sum_total": F.sum("amount").over(Window.partitionBy(*keys)),
        }
    )
    with override_segment_size(spark, size):
        order_cols = [name for name in ("at", "id") if name not in keys]
        assert_same(
            with_running_totals(series, keys, order_cols, {"sum": col("amount")}),
            collect_records(expected_df),
        )


def looking_back(window):
    return {
        "fifth": lag("id", 5).over(window),
        "sum": F.sum("amount").over(window.rowsBetween(-5, 0)),
    }


@pytest.mark.parametrize("size", SIZES)
def test_look_back_handles_segment_boundaries_planned_on_different_rows(
    spark, series, size
):
    with override_segment_size(spark, size):
        segments = Segments.plan(series, ["key"], ["at", "id"])
    filtered_df = series.filter("at IS NULL OR at NOT BETWEEN 8 AND 20")
    expected_df = filtered_df.withColumns(
        looking_back(Window.partitionBy("key").orderBy("at", "id"))
    )
    actual_df = segments.look_back(
        segments.place(filtered_df), 5, ["amount"], looking_back
    )
    assert_same(actual_df.select(expected_df.columns), collect_records(expected_df))


@pytest.mark.parametrize(
    "hot_order", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_is_partitioned_evenly(spark, tmp_path, hot_order):
    columns = [
        "if(id % 3 = 0, -1, id % 500) AS key",
        f"if(id % 3 = 0, {hot_order}, id) AS at",
    ]
    spark.range(30_000).selectExpr(*columns).write.parquet(str(tmp_path / "rows"))
    skewed_df = spark.read.parquet(str(tmp_path / "rows"))
    with override_segment_size(spark, 500):
        segments = Segments.plan(skewed_df, ["key"], ["at"])
    segmented_df = segments.place(skewed_df, file_position(skewed_df))
    assert (
        max(collect_column(segmented_df.groupBy(segments.partition).count(), "count"))
        < 1000
    )
    assert (
        segmented_df.filter("key >= 0").select(segments.partition).distinct().count()
        == 500
    )
    numbered_df = segments.running_totals(segmented_df, {"n": lit(1)}).filter(
        "key = -1"
    )
    assert collect_column(numbered_df, "n", "n") == list(range(1, 10_001))


def test_segment_count_is_bounded_for_large_tables(spark):
    with override_segment_size(spark, 1):
        assert 10**15 / get_max_segment_rows(spark, 10**15) <= MAX_SEGMENTS


def _trailing_by_brute_force(rows: set[tuple]) -> list[dict]:
    valid_rows = [row for row in rows if row[1] is not None and row[2] is not None]
    expected = []
    for row_id, key, time, _, _ in valid_rows:
        history = [
            (time - other[2], other)
            for other in valid_rows
            if other[1] == key and other[2] <= time
        ]
        values = [
            Fraction(row[3])
            for age, row in history
            if age.days < 2 and row[3] is not None
        ]
        levels = [row[4] for age, row in history if age.days < 6 and row[4] is not None]
        expected.append(
            {
                "id": row_id,
                "mean": float(statistics.mean(values)) if values else None,
                "std": statistics.stdev(levels) if len(levels) > 1 else None,
                "last": max(
                    (row[2] for age, row in history if age and row[0] % 9 == 0),
                    default=None,
                ),
            }
        )
    return expected


@pytest.mark.parametrize("size", [2, 25, 10_000])
def test_trailing_metrics_handle_tied_timestamps_duplicates_and_extreme_values(
    spark, size
):
    rng = random.Random(5)
    start = datetime.datetime(1969, 12, 20)
    rows = []
    for row_id, key in enumerate(generate_skewed_keys(rng, 600)):
        offset = datetime.timedelta(
            hours=4 * rng.randrange(150), microseconds=rng.randrange(-1, 2)
        )
        time = rng.choices(
            [start + offset, datetime.datetime(1970, 1, 2, 8), None], [20, 10, 1]
        )[0]
        value = rng.choices(
            [rng.uniform(-3, 3000), None, 3.4e38, 1e-9], [100, 20, 1, 5]
        )[0]
        level = rng.choices(
            [rng.randrange(100), None, 2**31 - 1, -(2**31)], [100, 20, 1, 1]
        )[0]
        rows.append((row_id, key, time, value, level))
    df = create_literal_df(
        spark,
        rows + rows[:50],
        "id int, key string, time timestamp_ntz, value double, level int",
    )
    metrics = {
        "mean": trailing_mean("value", 2),
        "std": trailing_stddev("level", 6),
        "last": preceding_max(when(col("id") % 9 == 0, col("time"))),
    }
    with override_segment_size(spark, size):
        actual_df = with_trailing_metrics(df, "key", "time", metrics).select(
            "id", *metrics
        )
    assert_same(actual_df, _trailing_by_brute_force(set(rows)), tolerance=1e-12)


@pytest.mark.parametrize("size", SIZES)
def test_summarize_matches_numpy(spark, series, size):
    groups = defaultdict(list)
    for row in series.filter("at IS NOT NULL").collect():
        groups[row.key].append(row.at)
    quantile_cols = ("min", "q1", "median", "q3", "max")
    expected = [
        {
            "key": key,
            "n": len(values),
            "mean": np.mean(values),
            "std": np.std(values, ddof=1),
        }
        | dict(zip(quantile_cols, np.quantile(values, [0, 0.25, 0.5, 0.75, 1])))
        for key, values in groups.items()
    ]
    with override_segment_size(spark, size):
        assert_same(summarize(series, ["key"], "at"), expected)


def test_median_interpolates_and_is_none_for_all_null_column(spark):
    df = create_literal_df(
        spark, [(value, None) for value in (1, 2, 3, 10, None)], "a int, b double"
    )
    assert compute_medians(df, ["a", "b"]) == {"a": 2.5, "b": None}


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    df = create_literal_df(spark, [(0,), (0,), (0,), (100,)], "cost int")
    assert tuple(compute_box_plot_stats(df, [], "cost").first()) == (
        4,
        0,
        0,
        25,
        0,
        25,
        1,
    )


def test_date_range_includes_entire_end_date(spark):
    timestamps = [
        datetime.datetime(2024, 12, 31, 23, 59, 59, 999999),
        datetime.datetime(2025, 1, 1),
        None,
    ]
    df = create_literal_df(
        spark, [(time,) for time in timestamps], "time timestamp_ntz"
    )
    date_range = (datetime.date(2024, 1, 1), datetime.date(2024, 12, 31))
    assert (
        collect_column(filter_rows(df, date_range={"time": date_range}), "time")
        == timestamps[:1]
    )


def test_top_n_positions_start_at_one(series):
    top_df = top_n_with_position(series, [desc("id")], 2)
    assert [(row.position, row.id) for row in top_df.collect()] == [(1, 299), (2, 298)]
    top_per_group_df = top_n_per_group(series, ["key"], ["id"], 2, "place")
    assert sorted(collect_column(top_per_group_df, "place")) == [1] * 5 + [2] * 5


@pytest.mark.parametrize("keys", [["key"], []])
def test_attach_is_null_safe_and_works_without_join_keys(series, keys):
    expected_df = series.withColumn("n", F.count("*").over(Window.partitionBy(*keys)))
    summary_df = series.groupBy(*keys).agg(F.count("*").alias("n"))
    assert_same(attach(series, summary_df, keys), collect_records(expected_df))


def test_staged_aggregation_matches_direct_aggregation(series):
    aggregations = {"n": (F.count("at"), F.sum), "most": (F.max("amount"), F.max)}
    expected_df = series.groupBy("key").agg(
        F.count("at").alias("n"), F.max("amount").alias("most")
    )
    assert_same(
        aggregate_in_stages(series.repartition(7), ["key"], aggregations, fan_in=2),
        collect_records(expected_df),
    )
