"""Structured Streaming helpers for reading Parquet files from a directory and writing to the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollgap.sources.schemas import schema_ddl
from rollgap.sources.warehouse import Warehouse

# State never expires, so keep it on disk in RocksDB. Changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A streaming source for a directory of Parquet files that match an input table's schema.

    Attributes:
        folder: The directory to watch.
        files_per_batch: The maximum number of files per micro-batch.
        interval: The trigger interval, such as ``"5 minutes"``. If set, the job runs until stopped. By default it
            processes the available files and exits. Restarting with the same ``out_dir`` resumes from the checkpoint.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame with null strings replaced by ``''``. Files are read regardless of age."""
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(schema_ddl(table)).parquet(self.folder).fillna("")

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        name: str,
        write_batch: Callable[[DataFrame, str], object],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows and a batch tag to ``write_batch``.

        The tag is stable across replays, so tagged writes take effect exactly once. Offsets and state are
        checkpointed in the warehouse. The state store is RocksDB unless the session configures another provider.
        """
        conf = stream_df.sparkSession.conf
        for conf_key, default in _STATE_STORE_CONF.items():
            conf.set(conf_key, conf.get(conf_key, default))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State only advances when the batch is evaluated, so force evaluation even if a replay skips the write.
            try:
                batch_df.persist().write.format("noop").mode("append").save()
                write_batch(batch_df, f"batch-{batch_id}")
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.folder.path}/checkpoints/{name}")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
