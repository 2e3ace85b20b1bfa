"""Parquet table I/O. Table ``name`` is stored as the file or directory ``<folder>/<name>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apronworks.sources.schemas import RAW_SCHEMAS
from apronworks.sources.scratch import replacing

# Compresses large, text-heavy tables much better than Spark's default codec.
HIGH_COMPRESSION_CODEC = "zstd"


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, applying the declared schema for raw tables."""
    reader = spark.read.schema(RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def write_table(
    rows: DataFrame, folder: str, name: str, codec: str | None = None
) -> DataFrame:
    """Replace a table with ``rows`` once the write succeeds, and return the stored table.

    ``codec`` defaults to the session's compression codec.
    """
    with replacing(rows.sparkSession, table_path(folder, name)) as path:
        rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path(folder, name))


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` before expensive per-row work, if it would use at most half the cores.

    A large table has more input splits than the cluster has cores and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as a job summary, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
