"""Operational reports over the feed and the target: volumes, rejects and change previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.decode import epoch_millis_to_timestamp
from ledgertide.schemas import POSITION, TARGET_COLUMNS
from ledgertide.sources.feed import capture_filter

HOUR_MS = 3_600_000
SETTLED = 1


def change_volume(decoded: DataFrame, tables: list[str]) -> DataFrame:
    """Changes and delivered lines per captured table, op and event hour.

    ``changes`` counts distinct changes (id and position), ``lines`` every delivery, so
    ``lines - changes`` is the redelivery volume. Both levels aggregate map-side first, so
    a busy hour or a hot row never gathers its lines in one task.
    """
    lines = capture_filter(decoded, tables).filter(F.col("line_error").isNull())
    hour = epoch_millis_to_timestamp(F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(HOUR_MS)))
    per_change = (
        lines.select("source_table", "op", hour.alias("event_hour"), F.col("row_id").alias("id"), *POSITION)
        .groupBy("source_table", "op", "event_hour", "id", *POSITION)
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return per_change.groupBy("source_table", "op", "event_hour").agg(
        F.count(F.lit(1)).alias("changes"), F.sum("_lines").alias("lines"))


def capture_lag(decoded: DataFrame, tables: list[str]) -> DataFrame:
    """Delay from a change's event time in the source to its capture, per table and hour.

    ``decoded`` must carry the feed's ``captured_at`` (an instant); the lag of a line is
    its capture instant (floored to the millisecond) minus its event time. Each change counts
    once, at its first delivery, so a replay does not look like lag. Changes, mean and maximum
    lag per captured table and event hour, aggregated map-side first.
    """
    lines = capture_filter(decoded, tables).filter(
        F.col("line_error").isNull() & F.col("event_ms").isNotNull())
    hour = epoch_millis_to_timestamp(F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(HOUR_MS)))
    lag = F.unix_millis(F.col("captured_at")) - F.col("event_ms")
    firsts = lines.groupBy("source_table", hour.alias("event_hour"), "row_id", *POSITION).agg(
        F.min_by(lag, "feed_offset").alias("_lag"))
    lag = F.col("_lag")
    return firsts.groupBy("source_table", "event_hour").agg(
        F.count(F.lit(1)).alias("changes"), F.avg(lag).alias("mean_lag_ms"), F.max(lag).alias("max_lag_ms"))


def settled_totals(target: DataFrame) -> DataFrame:
    """Settled records and their total amount per payee and day of the profit time.

    A NULL payee or time is a group of its own; a NULL amount adds nothing. Sums combine
    map-side, so a payee with very many records is no burden to one task.
    """
    return target.filter(F.col("state") == SETTLED).groupBy("user_id", F.to_date("profit_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))


def rejects_summary(rejects: dict[str, DataFrame]) -> DataFrame:
    """Quarantined lines per job, table and reason, from each job's rejects table."""
    out = None
    for job, df in rejects.items():
        part = df.select(F.lit(job).alias("job"), "source_table", "reason")
        out = part if out is None else out.unionByName(part)
    return out.groupBy("job", "source_table", "reason").agg(F.count(F.lit(1)).alias("lines"))


def change_preview(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Rows a sync would insert, update or delete: ``key`` and ``status``.

    Compares two versions of a keyed table column by column (NULLs equal); unchanged
    rows are not listed. One shuffle on the key for the full outer join.
    """
    cols = [c for c in TARGET_COLUMNS if c != key]
    b = before.select(key, F.struct(*cols).alias("_b"))
    a = after.select(key, F.struct(*cols).alias("_a"))
    j = b.join(a, key, "full_outer")
    status = (
        F.when(F.col("_b").isNull(), F.lit("inserted"))
        .when(F.col("_a").isNull(), F.lit("deleted"))
        .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("updated"))
    )
    return j.select(key, status.alias("status")).filter(F.col("status").isNotNull())
