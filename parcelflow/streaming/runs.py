"""Running a streaming job to the end of its available input, and where its files live."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelflow import __version__
from parcelflow.session import state_path

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on disk (RocksDB) unless the cluster chose a provider."""
    if not spark.sparkContext.getConf().contains(_PROVIDER_KEY):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def job_folder(spark: SparkSession, job: str, *inputs: str, layout: str = "") -> str:
    """A folder under the shared checkpoint folder for one job over given inputs.

    Running the same job over the same inputs again resumes from the same checkpoint, so it
    only processes files that arrived since. ``layout`` (the output schema, say) is part
    of the name, so a job whose output changed shape starts a fresh folder instead of
    resuming an incompatible one.
    """
    named = [i if "://" in i else os.path.abspath(i) for i in inputs]
    key = hashlib.sha1("\n".join([*named, layout, __version__]).encode()).hexdigest()
    return state_path(spark, f"{job}-{key[:16]}")


def append_to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a parquet folder; the file sink's log makes output exactly-once."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise what it failed with."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
