"""Shared streaming helpers: file sources, checkpointing and exactly-once writes.

Spark may replay a micro-batch after a restart. Every batch is tagged, and a warehouse table applies each tag once.

No stream uses a watermark. Payments can arrive over a year late and must still be counted, so state is never evicted.
Instead it is kept small, or stored on disk when it grows with the portfolio.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from coverbook.session import settings
from coverbook.storage import files
from coverbook.storage.scratch import temporary_pins
from coverbook.storage.warehouse import Warehouse
from coverbook.tables import Table

MAX_BATCH_BYTES = 16 * 2**30

# By default Spark silently skips files over a week older than the newest it has seen, and moved files keep their
# modification time. The trade-off of lifting the limit is that a stream tracks every file name indefinitely.
_MAX_FILE_AGE = "36500d"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a recursive file stream reader that accepts files of any age and limits the size of each micro-batch."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=max_batch_bytes,
    )


def read_parquet_stream(
    spark: SparkSession,
    table: Table,
    source_dir: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files under ``source_dir`` as a stream, using the table's schema."""
    return (
        create_file_stream_reader(spark, max_batch_bytes)
        .schema(table.schema)
        .parquet(str(source_dir))
    )


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(batch, tag)`` for each micro-batch, resuming from the checkpoint for ``name``.

    With a trigger ``interval`` such as '5 minutes', the stream runs until stopped. Without one, it processes all
    available data and terminates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_pins(warehouse.spark):
            write_batch(batch, f"batch-{batch_id}-of-{query_id}")

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        checkpointLocation=files.join(warehouse.root, "_checkpoints", name)
    )


def start_stateful_stream(
    stream: DataFrame, warehouse: Warehouse, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Append the output of a stateful stream to ``table``.

    State grows with the portfolio, so it is kept on disk in RocksDB unless the session sets a state store provider.
    """

    def write_batch(batch: DataFrame, tag: str) -> None:
        if tag in warehouse.tags(table):
            # The batch is already committed, but it must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
        else:
            warehouse.append(table, batch, tag)

    spark = stream.sparkSession
    state_store_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_CONF.items()
        if spark.conf.get(key, None) is None
    }

    # A streaming query copies the session config at startup.
    with settings(spark, state_store_conf):
        return start(stream, warehouse, table.name, write_batch, interval)
