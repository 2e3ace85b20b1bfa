"""Shared streaming infrastructure: the file source, exactly-once sinks and state store settings."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from apronworks.session import session_settings
from apronworks.sources.keyed_table import KeyedTable
from apronworks.sources.schemas import RAW_SCHEMAS
from apronworks.sources.tables import table_path

FILES_PER_BATCH = 1000

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files arriving in ``folder`` as a stream, using the schema of the named raw table."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.load(folder, format=file_format)


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming queries that update it. ``read`` returns the current snapshot."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, the others are stopped."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting them on the same sink resumes from their checkpoints."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Sink:
    """A streaming sink that stores output tables and checkpoints under a shared ``folder``.

    With a trigger ``interval`` such as "1 minute", queries run until stopped. Otherwise they
    terminate after processing all available files.
    """

    folder: str
    interval: str | None = None

    def append(self, df: DataFrame, name: str) -> LiveTable:
        """Append a stream to a Parquet table. Spark's commit log hides uncommitted batches from readers."""
        path = table_path(self.folder, name)
        query = self._start(
            df, df.writeStream.format("parquet").option("path", path), name
        )
        return LiveTable(
            [query], lambda: df.sparkSession.read.schema(df.schema).parquet(path)
        )

    def upsert(
        self, aggregated_df: DataFrame, name: str, keys: Sequence[str]
    ) -> LiveTable:
        """Upsert a streaming aggregate, writing only the groups changed by each batch."""
        table = self.table(
            aggregated_df.sparkSession, name, aggregated_df.schema.toDDL(), keys
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id >= table.next_version():
                table.upsert(batch_df, batch_id)
            else:
                # A replayed batch is already written, but must still run so that its state is committed.
                batch_df.write.format("noop").mode("append").save()

        return LiveTable(
            [self.for_each_batch(aggregated_df, name, upsert_batch)], table.read
        )

    def table(
        self, spark: SparkSession, name: str, schema: str, keys: Sequence[str]
    ) -> KeyedTable:
        """Return the keyed table called ``name`` in this sink."""
        return KeyedTable(spark, f"{self.folder}/{name}", schema, keys)

    def for_each_batch(
        self, df: DataFrame, name: str, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and its id. It must be idempotent, as batches can be replayed."""
        return self._start(
            df, df.writeStream.outputMode("update").foreachBatch(write_batch), name
        )

    def _start(
        self, df: DataFrame, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
        with session_settings(df.sparkSession, _STATE_SETTINGS):
            return writer.trigger(**trigger).start()


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each key over the lifetime of the stream.

    Streaming deduplication shuffles every row, so a hot key would overload a single task.
    To limit skew, duplicates are first dropped map-side within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))
