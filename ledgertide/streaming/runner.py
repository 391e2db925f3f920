"""Continuous sync: follow a change feed with Structured Streaming.

Each micro-batch runs the same DataFrame flow as the batch jobs and writes its rows to
a :class:`~ledgertide.operators.sinks.KeyedTarget` as batch ``batch_id`` of the flow,
and its rejects to ``<rejects>/batch=<batch_id>``. Both writes overwrite only that
batch's folder, and Spark re-runs an uncommitted batch with the same id and the same
lines after a restart, so replays change nothing. No watermark is used: late changes
are applied, and the target's per-key position order makes an older change lose to a
newer one whatever their arrival.
"""

from __future__ import annotations

from typing import Callable, NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgertide.operators.sinks import KeyedTarget
from ledgertide.session import path_exists
from ledgertide.plans.settlement import FlowResult
from ledgertide.sources.feed import decode_feed

FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming feed over Parquet files landing in ``landing_dir``.

    Any other streaming DataFrame with ``feed_offset`` and ``value`` works too, such as
    a Kafka topic with ``offset`` as ``feed_offset`` and ``value`` cast to text.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select("feed_offset", "value")


# Offsets of one Kafka partition stay below 2**47; the partition number fills the bits above.
KAFKA_OFFSET_BITS = 47


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Feed columns from Kafka records (``partition``, ``offset``, binary ``value``).

    ``feed_offset`` must be unique across the topic and only breaks ties between copies
    of one change, so it is the partition number shifted above the partition's offset.
    Works on the streaming DataFrame of ``spark.readStream.format("kafka")`` as well as on
    a batch read of a topic.
    """
    offset = F.shiftleft(F.col("partition").cast("long"), KAFKA_OFFSET_BITS) + F.col("offset")
    return records.select(offset.alias("feed_offset"), F.col("value").cast("string").alias("value"))


class Route(NamedTuple):
    """A flow with the target and the rejects folder that its results go to."""

    flow: Callable[[DataFrame], FlowResult]
    target: KeyedTarget
    rejects_path: str
    flow_name: str | None = None


def dealt_lines(batch: DataFrame) -> DataFrame:
    """The lines of a micro-batch, dealt evenly over all cores by their offset.

    A micro-batch often lies in a few files of one row group each. Spark cuts these into many
    splits, of which only one per row group has lines, so few cores would parse them all.
    """
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return batch.repartition(max(cores, batch.rdd.getNumPartitions()), "feed_offset")


def apply_routes(batch: DataFrame, batch_id: int, routes: list[Route]) -> None:
    """Run every route's flow over one micro-batch of feed lines and write its results.

    The decoded batch is persisted so that all flows together parse each line once.
    """
    decoded = decode_feed(dealt_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    kept = [decoded]
    try:
        for route in routes:
            result = route.flow(decoded)
            kept.extend(result.kept)
            result.rejects.write.mode("overwrite").parquet(f"{route.rejects_path.rstrip('/')}/batch={batch_id}")
            route.target.write_batch(result.rows, batch_id, route.flow_name)
    finally:
        for df in kept:
            df.unpersist()


def apply_batch(batch: DataFrame, batch_id: int, flow: Callable[[DataFrame], FlowResult],
                target: KeyedTarget, rejects_path: str, flow_name: str | None = None) -> None:
    """:func:`apply_routes` for a single flow."""
    apply_routes(batch, batch_id, [Route(flow, target, rejects_path, flow_name)])


def start_sync(feed: DataFrame, flow: Callable[[DataFrame], FlowResult], target: KeyedTarget,
               rejects_path: str, checkpoint: str, trigger: dict | None = None,
               flow_name: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """:func:`start_routes` for a single flow into ``target``."""
    return start_routes(feed, [Route(flow, target, rejects_path, flow_name)], checkpoint, trigger, query_name)


def start_routes(feed: DataFrame, routes: list[Route], checkpoint: str, trigger: dict | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start one stream from ``feed`` that serves all ``routes``; returns the running query.

    ``trigger`` defaults to a micro-batch every 5 seconds; pass
    ``{"availableNow": True}`` to consume what is there and stop. Progress is
    checkpointed in ``checkpoint``; starting again with the same checkpoint resumes
    after the last committed batch.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        apply_routes(batch, batch_id, routes)

    writer = feed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def snapshot_dimensions(dims: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Copy dimensions once, at stream start, and return readers of the copies.

    A stream that must see the dimensions as they stood when it started reads these
    copies in every micro-batch, whatever happens to the source tables later.
    """
    spark = next(iter(dims.values())).sparkSession
    out = {}
    for name, df in dims.items():
        path = f"{folder.rstrip('/')}/{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):  # a restarted stream keeps its copies
            df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path)
    return out


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` stream to finish and raise its error, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()

