"""Parquet file stream sources and a streaming query runner."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import new_scratch_path
from riskloom.session import tuned
from riskloom.sources.tables import read_table, materialize_table

# State grows with every distinct key, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A directory of incoming Parquet files, with a limit on files per micro-batch."""

    path: str
    files_per_batch: int = 1_000

    @classmethod
    def backfill(
        cls, spark: SparkSession, table_path: str, min_batches: int = 3
    ) -> FileStreamSource:
        """Create a source that replays an existing table in at least `min_batches` micro-batches.

        Micro-batches consist of whole files, so a table with too few files is first repartitioned into a scratch copy.
        """
        df = read_table(spark, table_path)
        if len(df.inputFiles()) < min_batches:
            table_path = f"{new_scratch_path(spark, 'backfill')}/inbox.parquet"
            df = materialize_table(
                df.repartition(min_batches * max(df.rdd.getNumPartitions(), 1)),
                table_path,
            )
        return cls(table_path, max(len(df.inputFiles()) // min_batches, 1))

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the directory with the given schema."""
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.path)
        )


def run_stream(
    rows: DataFrame,
    mode: str,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> None:
    """Process all available data and stop, or keep running with a trigger `interval` such as '1 minute'.

    A restart with the same `checkpoint` resumes where this run ended. It may replay the last
    micro-batch, so `write_batch` must be idempotent.
    """
    writer = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with tuned(rows.sparkSession, STATE_STORE_SETTINGS):
        query = writer.trigger(**trigger).start()
    query.awaitTermination()
