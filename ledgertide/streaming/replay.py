"""Replays of the feed table as a stream, one entry point of (session, folder of tables) each.

The feed lands part by part, in feed order, and the stream is started anew for every part:
it goes on from its checkpoint each time, as after a stop. Spark reads and writes the parts,
so the tables can lie in any store and no line passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgertide.jobs import dimensions
from ledgertide.operators.sinks import KeyedTarget
from ledgertide.schemas import PROFIT_RECORD
from ledgertide.session import run_dir
from ledgertide.sources.dimensions import read_parquet_table
from ledgertide.streaming import jobs as streams
from ledgertide.streaming.output import start_target_changes
from ledgertide.streaming.runner import feed_stream, run_until_done

AVAILABLE_NOW = {"availableNow": True}


def deliveries(spark: SparkSession, base_dir: str, landing: str, lines_each: int = 1_000_000,
               at_least: int = 3) -> Iterator[None]:
    """Append the feed to ``landing`` in parts of about ``lines_each`` lines, one per step.

    Parts are ranges of ``feed_offset``, so each is read through a pushed-down filter.
    """
    feed = spark.read.parquet(f"{base_dir.rstrip('/')}/change_feed.parquet").select("feed_offset", "value", "captured_at")
    low, high, lines = feed.agg(F.min("feed_offset"), F.max("feed_offset"), F.count(F.lit(1))).first()
    parts = max(at_least, -(-lines // lines_each)) if low is not None else 1
    bounds = [low + (high - low + 1) * i // parts for i in range(1, parts)] if parts > 1 else []
    offset = F.col("feed_offset")
    for start, stop in zip([None, *bounds], [*bounds, None]):
        part = feed if start is None else feed.filter(offset >= start)
        if stop is not None:
            part = part.filter((offset < stop) if start is not None else (offset < stop) | offset.isNull())
        part.write.mode("append").parquet(landing)
        yield


def _replay(spark: SparkSession, base_dir: str, job: str,
            start: Callable[[DataFrame, str], tuple[StreamingQuery, KeyedTarget]]) -> KeyedTarget:
    """Run the stream that ``start`` begins over every delivery; returns its target."""
    folder = run_dir(spark, job)
    for _ in deliveries(spark, base_dir, f"{folder}/landing"):
        query, target = start(feed_stream(spark, f"{folder}/landing"), f"{folder}/sync")
        run_until_done(query)
    return target


def settlement_replace_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The settlement replace sync as a stream, resumed from its checkpoint for every delivery."""
    return _replay(spark, base_dir, "settlement_replace_stream",
                   lambda feed, folder: streams.settlement_replace_stream(spark, feed, folder, AVAILABLE_NOW)).current()


def settlement_mirror_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The settlement mirror sync as a stream; without a watermark, late changes are applied too."""
    return _replay(spark, base_dir, "settlement_mirror_stream",
                   lambda feed, folder: streams.settlement_mirror_stream(spark, feed, folder, AVAILABLE_NOW)).current()


def account_replace_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account replace sync as a stream that reads the dimensions anew for every micro-batch."""
    read = partial(dimensions, spark, base_dir)
    return _replay(spark, base_dir, "account_replace_stream",
                   lambda feed, folder: streams.account_replace_stream(spark, feed, folder, read, AVAILABLE_NOW)).current()


def account_mirror_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account mirror sync as a stream; rows deleted or no longer qualifying are removed."""
    dims = dimensions(spark, base_dir)
    return _replay(spark, base_dir, "account_mirror_stream",
                   lambda feed, folder: streams.account_mirror_stream(spark, feed, folder, dims, AVAILABLE_NOW)).current()


def target_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement mirror written by micro-batches, then compacted to a new path."""
    target = _replay(spark, base_dir, "target_compaction",
                     lambda feed, folder: streams.settlement_mirror_stream(spark, feed, folder, AVAILABLE_NOW))
    return target.compact(f"{run_dir(spark, 'target_compaction')}/compacted").current()


def target_compaction_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement mirror stream whose target is consolidated between runs and written on."""
    folder, target = run_dir(spark, "target_compaction_live"), None
    for n, _ in enumerate(deliveries(spark, base_dir, f"{folder}/landing")):
        feed = feed_stream(spark, f"{folder}/landing")
        query, target = streams.settlement_mirror_stream(spark, feed, f"{folder}/sync", AVAILABLE_NOW, target=target)
        run_until_done(query)
        target = target.consolidate(f"{folder}/consolidated-{n}")
    return target.current()


def shared_target_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both mirror flows as streams of their own that keep one existing target current."""
    folder, dims = run_dir(spark, "shared_target_stream"), dimensions(spark, base_dir)
    target = KeyedTarget(spark, f"{folder}/target", flows=["settle", "acct"])
    target.initialize(read_parquet_table(spark, base_dir, "profit_record_prior", PROFIT_RECORD))
    for _ in deliveries(spark, base_dir, f"{folder}/landing"):
        feed = feed_stream(spark, f"{folder}/landing")
        running = [
            streams.settlement_mirror_stream(spark, feed, f"{folder}/settle", AVAILABLE_NOW, target=target, flow_name="settle"),
            streams.account_mirror_stream(spark, feed, f"{folder}/acct", dims, AVAILABLE_NOW, target=target, flow_name="acct"),
        ]
        for query, _ in running:
            run_until_done(query)
    return target.current()


def target_change_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old and new rows of every change of the settlement target, resumed for every delivery."""
    folder = run_dir(spark, "target_change_output")
    for _ in deliveries(spark, base_dir, f"{folder}/landing"):
        feed = feed_stream(spark, f"{folder}/landing")
        run_until_done(start_target_changes(spark, feed, f"{folder}/changes", f"{folder}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{folder}/changes")


def multi_table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both captured tables followed by one stream, each with its own flow and target."""
    folder, read = run_dir(spark, "multi_table_stream"), partial(dimensions, spark, base_dir)
    for _ in deliveries(spark, base_dir, f"{folder}/landing"):
        feed = feed_stream(spark, f"{folder}/landing")
        query, targets = streams.both_tables_stream(spark, feed, f"{folder}/sync", read, AVAILABLE_NOW)
        run_until_done(query)
    settled, accounts = [t.current().select(F.lit(name).alias("target"), "*") for name, t in targets.items()]
    return settled.unionByName(accounts)
