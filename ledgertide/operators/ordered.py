"""What came before and after a change, and what another table held when it happened.

All three follow changes in binlog order. Ranking a whole key in one window would put a hot
key into one task, so changes are compared within (key, binlog file), a group that one binlog
file bounds, and one summary row per key and file carries values across files.

Changes are expected once each (no redelivered copies), with a key that is not NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.schemas import POSITION

IN_FILE = ["pos", "row_no"]


def with_neighbours(changes: DataFrame, key: list[str], before: Column | None = None, after: Column | None = None,
                    count: Column | None = None) -> DataFrame:
    """``changes`` with what the neighbours of each change in its key's order hold.

    ``before`` and ``after`` are structs of values: the columns of these names take them from
    the change before and after, and are NULL where there is none. ``count`` is a condition:
    that column numbers the changes that meet it, each change included.
    """
    in_file = Window.partitionBy(*key, "file_no").orderBy(*IN_FILE)
    files = Window.partitionBy(*key).orderBy("file_no")
    at = F.struct(*IN_FILE)
    near, ends, carried, result = [], [], [], []
    if before is not None:
        near.append(F.lag(before).over(in_file).alias("_before"))
        ends.append(F.max_by(before, at).alias("_last"))
        carried.append(F.lag("_last").over(files).alias("_last"))
        result.append(F.coalesce("_before", "_last").alias("before"))
    if after is not None:
        near.append(F.lead(after).over(in_file).alias("_after"))
        ends.append(F.min_by(after, at).alias("_first"))
        carried.append(F.lead("_first").over(files).alias("_first"))
        result.append(F.coalesce("_after", "_first").alias("after"))
    if count is not None:
        met = F.count(F.when(count, 1))
        near.append(met.over(in_file.rowsBetween(Window.unboundedPreceding, 0)).alias("_count"))
        ends.append(met.alias("_met"))
        earlier = files.rowsBetween(Window.unboundedPreceding, -1)
        carried.append(F.coalesce(F.sum("_met").over(earlier), F.lit(0)).alias("_met"))
        result.append((F.col("_count") + F.coalesce("_met", F.lit(0))).alias("count"))
    across = changes.groupBy(*key, "file_no").agg(*ends).select(*key, "file_no", *carried)
    return changes.select("*", *near).join(across, [*key, "file_no"], "left").select(*changes.columns, *result)


def on_one_timeline(events: DataFrame, states: DataFrame, key: str) -> DataFrame:
    """The changes of two tables side by side, for :func:`as_of`.

    Both have ``key`` and the position; their other columns become the structs ``event`` and
    ``state``. Only these rows are shuffled, so select what is needed first.
    """
    def side(own: DataFrame, name: str, other: DataFrame, other_name: str, turn: int) -> DataFrame:
        absent = F.lit(None).cast(other.select(F.struct(*_values(other, key)).alias("s")).schema["s"].dataType)
        return own.select(key, *POSITION, F.lit(turn).alias("turn"), F.struct(*_values(own, key)).alias(name),
                          absent.alias(other_name))

    # Of equal positions the state comes first: what a change finds includes its own position.
    return side(states, "state", events, "event", 0).unionByName(side(events, "event", states, "state", 1)).repartition(
        key, "file_no")


def _values(df: DataFrame, key: str) -> list[str]:
    return [c for c in df.columns if c != key and c not in POSITION]


def as_of(timeline: DataFrame, key: str) -> DataFrame:
    """Every event of ``timeline`` with the latest ``state`` of its key up to its position.

    The state is NULL where the key had none yet. Later states never alter an event.
    """
    until = Window.partitionBy(key, "file_no").orderBy(*IN_FILE, "turn").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by("state", F.when(F.col("state").isNotNull(), F.struct(*IN_FILE)))
    across = timeline.groupBy(key, "file_no").agg(last.alias("_last")).select(
        key, "file_no", F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    found = timeline.withColumn("state", F.last("state", ignorenulls=True).over(until)).filter(F.col("event").isNotNull())
    return found.join(across, [key, "file_no"], "left").select(
        key, *POSITION, "event", F.coalesce("state", "_earlier").alias("state"))
