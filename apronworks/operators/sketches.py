"""Two-stage aggregation for sketches, whose partial results are far larger than a count or a sum."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, spark_partition_id

_FAN_IN = 500


def aggregate_in_stages(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, tuple[Column, Callable[[str], Column]]],
    fan_in: int = _FAN_IN,
) -> DataFrame:
    """Aggregate by ``keys`` in two stages, given an (aggregate, merge function) pair per output.

    A plain aggregation would send a group's sketches from every input task to a single task. This
    first merges them in batches of ``fan_in`` input partitions.
    """
    batched_df = df.withColumn("_bundle", floor(spark_partition_id() / fan_in))
    partial_aggs = [
        aggregate.alias(name) for name, (aggregate, _) in aggregations.items()
    ]
    merge_aggs = [merge(name).alias(name) for name, (_, merge) in aggregations.items()]
    return (
        batched_df.groupBy(*keys, "_bundle")
        .agg(*partial_aggs)
        .groupBy(*keys)
        .agg(*merge_aggs)
    )
