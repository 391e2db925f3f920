"""The settlement table through time: its versions, gaps in what was captured, and what
account changes found when they were booked."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgertide.codes import SETTLEMENT, SettlementCodes
from ledgertide.functions.decode import typed_sql
from ledgertide.functions.text import is_not_blank
from ledgertide.operators.filters import settlement_sql_ok
from ledgertide.operators.ordered import on_one_timeline, with_neighbours
from ledgertide.schemas import ACCT_TABLE, CAPTURED, POSITION, SETTLE_TABLE, TARGET_COLUMNS, UPSERT_OPS
from ledgertide.sources.changelog import IMAGE_SQL, changelog, once_each, readable_changes, typed_changes
from ledgertide.sources.feed import capture_filter, qualified_name


def settlement_versions(decoded: DataFrame) -> DataFrame:
    """The settlement changes that :func:`settlement_history` reads, once each, with event time."""
    typed = typed_changes(decoded, SETTLE_TABLE, carried=["event_ms"])
    changes = readable_changes(decoded, SETTLE_TABLE, typed=typed).filter(F.col("id").isNotNull())
    return once_each(changes.select(*TARGET_COLUMNS, "_op", "event_ms", *POSITION, "feed_offset"), ["id"])


def settlement_history(versions: DataFrame, codes: SettlementCodes = SETTLEMENT) -> DataFrame:
    """Every version of each settlement profit record, and from when to when it held.

    A version ends with the next change of its row, whatever that is. Versions without an end
    are the rows that the mirror flow keeps.
    """
    kept = (F.col("_op") != "d") & F.coalesce(settlement_sql_ok(codes), F.lit(False))
    placed = with_neighbours(versions, ["id"], after=F.struct("event_ms"), count=kept)
    return placed.filter(kept).select(
        "id",
        F.col("count").cast("int").alias("version"),
        F.timestamp_millis("event_ms").alias("valid_from"),
        F.timestamp_millis("after.event_ms").alias("valid_to"),
        *[c for c in TARGET_COLUMNS if c != "id"],
    )


def _decoded_by_type(image: str, schema: T.StructType) -> tuple[Column, Column]:
    """A digest of the decoded fields of the struct ``image``, and whether all can be read.

    Equal rows have equal digests. Fields of one type are decoded as one array, which keeps
    the generated code short; a NULL keeps its place in it.
    """
    arrays, readable = [], F.lit(True)
    for data_type in sorted({f.dataType for f in schema.fields}, key=str):
        texts = "array(" + ", ".join(f"{image}.`{f.name}`" for f in schema.fields if f.dataType == data_type) + ")"
        values = F.expr(f"transform({texts}, x -> {typed_sql('x', data_type)})")
        readable &= F.size(F.array_compact(values)) == F.size(F.array_compact(F.expr(texts)))
        arrays.append(values.cast("array<string>"))
    return F.sha2(F.to_json(F.array(*arrays)).cast("binary"), 256), readable


def reported_and_left(decoded: DataFrame, tables: list[str]) -> DataFrame:
    """Readable changes of ``tables``, once each: the row each reports as previous, and the row it left.

    Both are digests over all declared fields, so row images are not shuffled. ``reported``
    is NULL where a change reports no previous row and 'unreadable' where a field of it
    cannot be read; ``left`` is NULL after a delete.
    """
    lines = capture_filter(decoded, tables).filter(F.col("line_error").isNull())

    def of_table(value: Callable[[T.StructType], Column]) -> Column:
        """``value`` of the declared schema of each line's table."""
        return F.coalesce(*[F.when(qualified_name() == table, value(CAPTURED[table])) for table in tables])

    def previous(schema: T.StructType) -> Column:
        digest, readable = _decoded_by_type("before", schema)
        return F.when(readable, digest).otherwise("unreadable")

    changes = lines.filter(of_table(lambda s: _decoded_by_type(IMAGE_SQL, s)[1])).select(
        "source_table", F.expr(f"{IMAGE_SQL}.id").alias("id"), *POSITION, F.col("op").alias("_op"), "feed_offset",
        F.when(F.col("op").isin("u", "d") & F.col("has_before"), of_table(previous)).alias("reported"),
        F.when(F.col("op") != "d", of_table(lambda s: _decoded_by_type("after", s)[0])).alias("left"),
    )
    return once_each(changes.filter(F.col("id").isNotNull()), ["source_table", "id"])


def lost_changes(changes: DataFrame) -> DataFrame:
    """Changes whose previous row is not the one that the change before them left.

    ``changes`` come from :func:`reported_and_left`. Something between the two positions given
    is missing from the feed, or was rejected.
    """
    before = F.struct(*POSITION, "left")
    placed = with_neighbours(changes, ["source_table", "id"], before=before)
    return placed.filter(~F.col("reported").eqNullSafe(F.col("before.left"))).select(
        "source_table", "id", *POSITION, "_op", *[F.col(f"before.{c}").alias(f"prev_{c}") for c in POSITION])


def booking_timeline(decoded: DataFrame) -> DataFrame:
    """Account changes booked from a settlement, and all settlement changes, on one timeline."""
    booked = changelog(decoded, ACCT_TABLE, ops=UPSERT_OPS).filter(is_not_blank(F.col("oc_profit_id")))
    events = booked.select(F.col("oc_profit_id").alias("settle_id"), *POSITION, "id", "amount")
    settled = changelog(decoded, SETTLE_TABLE).filter(F.col("id").isNotNull())
    states = settled.select(F.col("id").alias("settle_id"), *POSITION, "_op", F.struct(*POSITION).alias("at"),
                            "biz_type", "state", "amount")
    return on_one_timeline(events, states, "settle_id")


def settlement_at_booking(found: DataFrame) -> DataFrame:
    """One row per booked account change with the settlement record as it stood then.

    ``found`` is the result of an as-of lookup over :func:`booking_timeline`. A settlement
    that did not exist yet, or was deleted, gives NULLs.
    """
    there = F.when(F.col("state._op") != "d", F.col("state"))
    return found.select(
        F.col("event.id").alias("id"), *POSITION, F.col("event.amount").alias("amount"), "settle_id",
        *[there["at"][c].alias(f"settle_{c}") for c in POSITION],
        *[there[c].alias(f"settle_{c}") for c in ("biz_type", "state", "amount")],
    )
