"""Typed, keyed changelogs of captured tables.

A readable change of a table is an envelope line of exactly that ``db.table`` with op
r, c, u or d whose image (``after``, or ``before`` for a delete) is an object and whose
declared fields are all readable. Its position in the binlog is (``file_no``, ``pos``,
``row_no``); snapshot reads share the lowest position. Arrival order (``feed_offset``)
only breaks ties between redelivered copies of one change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgertide.functions.decode import decode_struct, unreadable_count
from ledgertide.schemas import CAPTURED, POSITION
from ledgertide.sources.feed import capture_filter, qualified_name


# The row image of a change, as SQL text: ``before`` for a delete, ``after`` otherwise.
IMAGE_SQL = "(CASE WHEN op = 'd' THEN before ELSE after END)"


def typed_changes(decoded: DataFrame, table: str, schema: T.StructType | None = None,
                  carried: list[str] | None = None) -> DataFrame:
    """Every usable envelope line of ``table``, decoded, with ``bad_fields`` per line.

    Redelivered copies are all kept here; rows with ``bad_fields > 0`` are rejects.
    Columns: the declared fields, ``_op``, the position, ``feed_offset``, the ``carried``
    columns of ``decoded``, ``bad_fields``.
    """
    schema = schema or CAPTURED[table]
    lines = capture_filter(decoded, [table]).filter(F.col("line_error").isNull())
    return lines.select(
        *decode_struct(IMAGE_SQL, schema),
        F.col("op").alias("_op"),
        *POSITION,
        "feed_offset",
        *(carried or []),
        unreadable_count(IMAGE_SQL, schema).alias("bad_fields"),
    )


def readable_changes(decoded: DataFrame, table: str, schema: T.StructType | None = None,
                     typed: DataFrame | None = None) -> DataFrame:
    """Readable changes of ``table``, redelivered copies still included.

    Pass ``typed`` (from :func:`typed_changes`) to reuse an already built decode.
    """
    typed = typed if typed is not None else typed_changes(decoded, table, schema)
    return typed.filter(F.col("bad_fields") == 0).drop("bad_fields")


def readable_keys(decoded: DataFrame, tables: list[str]) -> DataFrame:
    """Key, position and delivery of the readable changes of several tables, in one pass.

    Columns: ``source_table`` (bare name), ``id``, the position and ``feed_offset``.
    Each line is tested only against its own table's declared schema.
    """
    lines = capture_filter(decoded, tables).filter(F.col("line_error").isNull())
    qualified = F.concat_ws(".", F.col("source_db"), F.col("source_table"))
    readable = None
    for table in tables:
        test = unreadable_count(IMAGE_SQL, CAPTURED[table]) == 0
        readable = F.when(qualified == table, test) if readable is None else readable.when(qualified == table, test)
    return lines.filter(readable).select("source_table", F.expr(f"{IMAGE_SQL}.id").alias("id"), *POSITION,
                                         "feed_offset")


def reject_reason(tables: list[str]) -> Column:
    """The first failing test of a decoded line, NULL for a usable one.

    After the line tests, a declared field that is present but unreadable is 'bad_value'.
    That is tested for ``tables`` only, each against its own schema.
    """
    bad_values = [F.when((qualified_name() == t) & (unreadable_count(IMAGE_SQL, CAPTURED[t]) > 0), "bad_value") for t in tables]
    return F.coalesce("line_error", *bad_values)


def value_rejects(decoded: DataFrame, table: str, schema: T.StructType | None = None,
                  typed: DataFrame | None = None) -> DataFrame:
    """Lines of ``table`` with a declared field present but unreadable: ``feed_offset``, reason."""
    typed = typed if typed is not None else typed_changes(decoded, table, schema)
    return typed.filter(F.col("bad_fields") > 0).select("feed_offset", F.lit("bad_value").alias("reason"))


def changelog(decoded: DataFrame, table: str, schema: T.StructType | None = None,
              ops: list[str] | None = None) -> DataFrame:
    """One row per distinct readable change of ``table``: declared fields, ``_op``, position.

    Redelivered copies of a change share its id and position and count once; the copy
    delivered first is kept, so the result never depends on task order. Only changes of
    ``ops`` (default: all) are shuffled, and of those only the columns that are read later:
    every column has an aggregate of its own, which the optimizer drops when unused.
    """
    schema = schema or CAPTURED[table]
    changes = readable_changes(decoded, table, schema)
    if ops:
        changes = changes.filter(F.col("_op").isin(*ops))
    key = ["id", *POSITION]
    rest = [c for c in [*schema.fieldNames(), "_op"] if c not in key]
    return (
        changes.groupBy(*key)
        .agg(*[F.min_by(c, "feed_offset").alias(c) for c in rest])
        .select(*schema.fieldNames(), "_op", *POSITION)
    )


def once_each(changes: DataFrame, key: list[str]) -> DataFrame:
    """``changes`` without redelivered copies and ``feed_offset``; the copy delivered first counts.

    They come out partitioned by (``key``, binlog file), which operators that follow a key
    through a file need too, so one shuffle serves both; a hot key is spread over its files.
    """
    rest = [c for c in changes.columns if c not in (*key, *POSITION, "feed_offset")]
    first = changes.repartition(*key, "file_no").groupBy(*key, *POSITION).agg(
        F.min_by(F.struct(*rest), "feed_offset").alias("_first"))
    return first.select(*key, *POSITION, "_first.*")


def change_order(*extra):
    """Ordering struct of a change: position, then the earliest delivery first."""
    return F.struct(*[F.col(c) for c in POSITION], (-F.col("feed_offset")).alias("_first"), *extra)


def latest_per_key(changes: DataFrame, key: str = "id", order=None) -> DataFrame:
    """The last change of every key in change order, all columns kept.

    Written as a grouped ``max_by`` so that map-side partial aggregation collapses a hot
    key to one row per task before the shuffle. Redelivered copies tie on position and
    the earliest delivery wins, so copies never change the result.
    """
    order = order if order is not None else change_order()
    cols = [c for c in changes.columns if c != key]
    return changes.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_l")).select(key, "_l.*")


def current_rows(decoded: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """The current source table: per id the latest change when it is not a delete."""
    schema = schema or CAPTURED[table]
    latest = latest_per_key(readable_changes(decoded, table, schema))
    return latest.filter(F.col("_op") != "d").select(*schema.fieldNames())


def snapshot_then_tail(changes: DataFrame) -> DataFrame:
    """Replay order of a changelog: snapshot reads first, then later changes by position.

    ``step`` is the 1-based rank of a change among the changes of its id. Ranking a
    whole id in one window would put a very hot id into one task, so changes are
    ranked within (id, binlog file) - a group bounded by the size of one binlog file -
    and each file's offset is the running count of the id's changes in earlier files,
    taken over a one-row-per-(id, file) summary.
    """
    per_file = changes.groupBy("id", "file_no").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("id").orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "id", "file_no", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    in_file = Window.partitionBy("id", "file_no").orderBy("pos", "row_no")
    ranked = changes.select("id", "file_no", "_op", F.row_number().over(in_file).alias("_rank"))
    return ranked.join(offsets, ["id", "file_no"]).select(
        "id",
        (F.col("_offset") + F.col("_rank")).cast("int").alias("step"),
        "_op",
        F.when(F.col("_op") == "r", "snapshot").otherwise("tail").alias("phase"),
    )


def late_changes(firsts: DataFrame, key: list[str]) -> DataFrame:
    """Changes first delivered after a change of the same key with a greater position.

    ``firsts`` holds one row per change: ``key`` columns, the position and
    ``first_offset`` (its earliest delivery). A change is late when some newer change
    of its key arrived earlier. The minimum first delivery of newer changes is taken
    within the change's binlog file by a window over (key, file) - bounded by a file's
    size - and across later files from a one-row-per-(key, file) summary.
    """
    newer_in_file = (Window.partitionBy(*key, "file_no")
                     .orderBy(F.col("pos").desc(), F.col("row_no").desc())
                     .rowsBetween(Window.unboundedPreceding, -1))
    per_file = firsts.groupBy(*key, "file_no").agg(F.min("first_offset").alias("_file_min"))
    later_files = Window.partitionBy(*key).orderBy(F.col("file_no").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_file.select(*key, "file_no", F.min("_file_min").over(later_files).alias("_later_min"))
    with_in_file = firsts.withColumn("_in_file_min", F.min("first_offset").over(newer_in_file))
    joined = with_in_file.join(carry, [*key, "file_no"])
    newest_earlier = F.least(F.col("_in_file_min"), F.col("_later_min"))
    return joined.filter(F.col("first_offset") > newest_earlier).select(*firsts.columns)
