"""Shared pieces of the streaming jobs: file sources, state store choice, result tables.

Jobs keep their progress in a checkpoint folder, so a stopped job restarts where it left off
with nothing lost or doubled. Small running results (per day, per step, per channel) are
maintained in complete mode: each micro-batch writes the whole result to a folder of its own and
then lists it as finished. Readers take the newest finished one, so they never meet half a result.

Every job takes `every`, such as "1 minute": it then keeps running and looks for new files that
often. Left out, it stops once it has caught up.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_FINISHED_SCHEMA = "finished_at double, batch long, folder string"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) instead of the JVM heap.

    De-duplication that must accept rows however late keeps one key per distinct row forever,
    so its state outgrows executor memory on a large history. A provider the session chose
    explicitly is left alone.
    """
    if spark.conf.get(STATE_PROVIDER_CONF, None) is None:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def read_stream(
    spark: SparkSession,
    directory: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files of `directory` (optionally only names matching `file_glob`) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """The table `<folder>/<name>.parquet` as a file stream, whether it is one file or a folder.

    A plain file path is refused by the file source, and a folder path cannot take a file-name
    filter; a one-name glob (the last letter in brackets) matches exactly that name in both
    layouts.
    """
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def replace_result(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that makes each batch the newest result below `path`.

    Earlier results stay, for readers that still use them; they are as small as the newest.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(f"{path}/{folder}")
        finished = batch.sparkSession.createDataFrame([(time.time(), batch_id, folder)], _FINISHED_SCHEMA)
        finished.coalesce(1).write.mode("append").parquet(f"{path}/finished")

    return write


def newest_result(spark: SparkSession, path: str) -> DataFrame:
    """The last whole result that a job has written below `path`."""
    finished = spark.read.schema(_FINISHED_SCHEMA).parquet(f"{path}/finished")
    newest = finished.agg(F.max_by("folder", F.struct("finished_at", "batch"))).first()[0]
    return spark.read.parquet(f"{path}/{newest}")


def _trigger(every: str | None) -> dict:
    return {"processingTime": every} if every else {"availableNow": True}


def start_complete(df: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Maintain an aggregate in complete mode; read it with `newest_result`."""
    writer = df.writeStream.outputMode("complete").foreachBatch(replace_result(table))
    return writer.option("checkpointLocation", checkpoint).trigger(**_trigger(every)).start()


def start_update(df: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Write the rows of an aggregate that each batch changed to `<table>/batch=<number>`.

    A batch that is replayed after a failure replaces its own rows. The newest row of a key is the
    one with the highest `batch`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**_trigger(every)).start()


def start_append(df: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append new rows to the Parquet table at `table`; the file sink's log makes it exactly once."""
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return writer.trigger(**_trigger(every)).start(table)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for queries that stop once they have caught up, in order."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
