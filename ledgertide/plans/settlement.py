"""Settlement flow: settlement profit changes to profit records.

Two policies share the same operators and differ in where the per-id reduction runs:

- ``replace`` filters first, then keeps the latest qualifying change of each id; a
  delete or a later non-qualifying change never removes a written row.
- ``mirror`` reduces first, so the target holds exactly the rows that qualify in the
  current source state; every other touched id becomes a tombstone.

Both are pure DataFrame functions over a decoded feed, used unchanged in batch jobs and
inside streaming micro-batches.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.codes import SETTLEMENT, SettlementCodes
from ledgertide.functions.text import blank_default
from ledgertide.functions.time import truncate_to_second
from ledgertide.operators.filters import settlement_api_ok, settlement_sql_ok
from ledgertide.schemas import POSITION, SETTLE_TABLE, TARGET_COLUMNS, UPSERT_OPS
from ledgertide.sources.changelog import latest_per_key, readable_changes, typed_changes, value_rejects
from ledgertide.sources.feed import capture_filter

# Fields whose NULL makes the API job fail on a qualifying change.
REPLACE_REQUIRED = ["from_user_type", "user_type", "amount", "state", "profit_time", "add_time"]


class FlowResult(NamedTuple):
    """Rows for the target (16 columns, the position, ``_deleted``) and quarantined lines.

    ``kept`` are persisted inputs of both, to release once they are written.
    """

    rows: DataFrame
    rejects: DataFrame
    kept: tuple[DataFrame, ...] = ()


def line_rejects(decoded: DataFrame, table: str, typed: DataFrame | None = None) -> DataFrame:
    """Lines a flow capturing ``table`` cannot use, with their reason.

    Unparseable lines and lines without a source belong to no table and are always
    listed; bad ops, missing images and unreadable values only for ``table``.
    """
    no_table = decoded.filter(F.col("line_error").isin("unparseable", "no_source")).select(
        "feed_offset", F.col("line_error").alias("reason"), F.lit(None).cast("string").alias("source_table"),
        F.col("row_id").alias("id"), *POSITION,
    )
    own = capture_filter(decoded, [table]).filter(F.col("line_error").isin("bad_op", "no_image")).select(
        "feed_offset", F.col("line_error").alias("reason"), F.lit(table).alias("source_table"),
        F.col("row_id").alias("id"), *POSITION,
    )
    bad_values = value_rejects(decoded, table, typed=typed).select(
        "feed_offset", "reason", F.lit(table).alias("source_table"),
        F.lit(None).cast("string").alias("id"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(POSITION, ["int", "bigint", "int"])],
    )
    return no_table.unionByName(own).unionByName(bad_values)


def _change_rejects(changes: DataFrame, reason, table: str) -> DataFrame:
    return changes.filter(reason.isNotNull()).select(
        "feed_offset", reason.alias("reason"), F.lit(table).alias("source_table"), "id", *POSITION
    )


def settlement_replace(decoded: DataFrame, codes: SettlementCodes = SETTLEMENT) -> FlowResult:
    """Replace policy: the last qualifying, complete version of every settlement row.

    A change qualifies when its op is r, c or u, its id is not blank and its business
    type matches. A qualifying change with a NULL required field is quarantined. Times
    are cut to the second and a blank circle gets the default circle.
    """
    typed = typed_changes(decoded, SETTLE_TABLE)
    changes = readable_changes(decoded, SETTLE_TABLE, typed=typed).filter(F.col("_op").isin(*UPSERT_OPS))
    qualifying = changes.filter(settlement_api_ok(codes))
    missing = None
    for name in REPLACE_REQUIRED:
        test = F.col(name).isNull()
        missing = test if missing is None else missing | test
    reason = F.when(missing, F.lit("null_required_field"))
    rejects = _change_rejects(qualifying, reason, SETTLE_TABLE)
    written = qualifying.filter(~missing).select(
        *[
            truncate_to_second(F.col(c)).alias(c) if c in ("profit_time", "add_time")
            else blank_default(F.col(c), codes.default_circle).alias(c) if c == "acct_circle"
            else F.col(c)
            for c in TARGET_COLUMNS
        ],
        *POSITION,
        "feed_offset",
    )
    rows = latest_per_key(written).drop("feed_offset").withColumn("_deleted", F.lit(False))
    return FlowResult(rows, line_rejects(decoded, SETTLE_TABLE, typed).unionByName(rejects))


def settlement_mirror_changes(decoded: DataFrame, codes: SettlementCodes = SETTLEMENT,
                              typed: DataFrame | None = None) -> DataFrame:
    """Mirror policy: per touched id its latest change, as a live row or a tombstone.

    Live rows are copied unchanged (times keep milliseconds, blanks stay); ids whose
    latest change is a delete or does not qualify get ``_deleted = true``.
    """
    changes = readable_changes(decoded, SETTLE_TABLE, typed=typed).filter(F.col("id").isNotNull())
    latest = latest_per_key(changes.select(*TARGET_COLUMNS, "_op", *POSITION, "feed_offset"))
    live = (F.col("_op") != "d") & F.coalesce(settlement_sql_ok(codes), F.lit(False))
    return latest.select(*TARGET_COLUMNS, *POSITION, (~live).alias("_deleted"))


def settlement_mirror(decoded: DataFrame, codes: SettlementCodes = SETTLEMENT) -> FlowResult:
    """Mirror policy rows (live and tombstones) with the flow's quarantined lines."""
    typed = typed_changes(decoded, SETTLE_TABLE)
    return FlowResult(settlement_mirror_changes(decoded, codes, typed), line_rejects(decoded, SETTLE_TABLE, typed))


def live(rows: DataFrame) -> DataFrame:
    """The 16 target columns of the live rows of a flow result."""
    return rows.filter(~F.col("_deleted")).select(*TARGET_COLUMNS)
