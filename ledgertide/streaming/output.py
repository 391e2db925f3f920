"""The settlement target's changes as old and new rows, for consumers that follow it.

Spark's state store holds, per id, the newest position applied and the row that the target
then showed. Rows travel through the stateful step as JSON text, which compares and restores
exactly whatever their types.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ledgertide.codes import SETTLEMENT, SettlementCodes
from ledgertide.operators.filters import settlement_sql_ok
from ledgertide.schemas import POSITION, PROFIT_RECORD, SETTLE_TABLE, TARGET_COLUMNS
from ledgertide.session import ship_package
from ledgertide.sources.changelog import readable_changes
from ledgertide.sources.feed import decode_feed
from ledgertide.streaming.runner import DEFAULT_TRIGGER

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE = "file_no INT, pos BIGINT, row_no INT, shown STRING"
OUTPUT = "feed_offset BIGINT, kind STRING, row STRING"
Change = Row("feed_offset", "kind", "row")
TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def shown_changes(decoded: DataFrame, codes: SettlementCodes = SETTLEMENT) -> DataFrame:
    """Every delivered settlement change with the ``row`` that the target shows after it, or NULL."""
    changes = readable_changes(decoded, SETTLE_TABLE).filter(F.col("id").isNotNull())
    kept = (F.col("_op") != "d") & F.coalesce(settlement_sql_ok(codes), F.lit(False))
    return changes.select("id", "feed_offset", *POSITION, F.when(kept, F.to_json(F.struct(*TARGET_COLUMNS), TIMES)).alias("row"))


class TargetChanges(StatefulProcessor):
    """Applies the changes of one id in feed order and gives what each does to the target.

    The changes of an id that arrive in one micro-batch are sorted in memory, so that the
    trigger's size bounds what a task holds. Late and redelivered changes give nothing.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", STATE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        state = self.last.get()
        place, shown = (tuple(state[:3]), state[3]) if state else (None, None)
        for change in sorted(rows, key=attrgetter("feed_offset")):
            at = change.file_no, change.pos, change.row_no
            if place is not None and at <= place:
                continue
            place = at
            if change.row == shown:
                continue
            if shown is None:
                yield Change(change.feed_offset, "insert", change.row)
            elif change.row is None:
                yield Change(change.feed_offset, "delete", shown)
            else:
                yield Change(change.feed_offset, "update_before", shown)
                yield Change(change.feed_offset, "update_after", change.row)
            shown = change.row
        self.last.update((*place, shown))

    def close(self) -> None:
        pass


def target_changes(feed: DataFrame) -> DataFrame:
    """The change output of a streaming ``feed``: ``feed_offset``, ``kind`` and the 16 target columns."""
    ship_package(feed.sparkSession)
    changed = shown_changes(decode_feed(feed)).groupBy("id").transformWithState(
        TargetChanges(), OUTPUT, outputMode="Append", timeMode="None")
    return changed.select("feed_offset", "kind", F.from_json("row", PROFIT_RECORD, TIMES).alias("row")).select(
        "feed_offset", "kind", "row.*")


def start_target_changes(spark: SparkSession, feed: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Follow ``feed`` and append every change of the settlement target to ``path``, each once.

    Started again with the same ``checkpoint`` it goes on where it stopped. Read ``path`` with
    Spark, which passes over files of batches that did not commit.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = target_changes(feed).writeStream.format("parquet").option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start(path)
    finally:
        spark.conf.set(STATE_STORE, before)
