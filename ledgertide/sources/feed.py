"""Change-feed decoding: raw JSON lines to flat, typed envelope fields in one parse.

A feed is any DataFrame, batch or streaming, with a text ``value`` column holding one
change envelope per line and a ``feed_offset`` giving its arrival position (a file
table, or a Kafka topic with ``offset`` renamed). Each line is parsed exactly once with an
explicit envelope schema whose row images have text leaves; typed decoding of a row
happens later against the declared schema of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgertide.functions.decode import bigint_from_text, int_from_text
from ledgertide.schemas import OPS, UPSERT_OPS, row_field_union

CORRUPT = "_corrupt"

SOURCE_FIELDS = [
    "connector", "name", "ts_ms", "snapshot", "db", "table", "server_id", "gtid",
    "file", "pos", "row", "thread", "query",
]


def envelope_schema(row_fields: list[str] | None = None) -> T.StructType:
    """Envelope schema with text leaves for every row field and source field."""
    names = row_fields or row_field_union()
    image = T.StructType([T.StructField(n, T.StringType()) for n in names])
    source = T.StructType([T.StructField(n, T.StringType()) for n in SOURCE_FIELDS])
    return T.StructType([
        T.StructField("before", image),
        T.StructField("after", image),
        T.StructField("source", source),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ])


ENVELOPE_COLUMNS = [
    "feed_offset", "op", "source_db", "source_table", "file_no", "pos", "row_no", "ts_ms",
    "snapshot", "has_before", "has_after", "row_id",
]


def decode_feed(feed: DataFrame, row_fields: list[str] | None = None) -> DataFrame:
    """Parse every feed line once and flatten its envelope.

    Other feed columns (a capture time, say) are carried along unchanged. Returns one
    row per line with ``feed_offset``, the envelope columns of
    :data:`ENVELOPE_COLUMNS`, ``event_ms`` (the change's event time in the source), the
    text-leaf ``before`` and ``after`` images and
    ``line_error``: NULL for a usable envelope, else the first failing test
    ('unparseable', 'no_source', 'bad_op', 'no_image').
    """
    # Raw control characters inside strings (a tab typed into an id) are read as
    # themselves, as lenient JSON readers do; anything else malformed is corrupt.
    carried = [c for c in feed.columns if c not in ("feed_offset", "value")]
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "allowUnquotedControlChars": "true",
        "allowSingleQuotes": "false",
    }
    parsed = feed.select(
        "feed_offset",
        *carried,
        F.col("value"),
        # Generated rather than projected, so that later filters read the parsed struct
        # instead of repeating the parse before the lines are spread over the cores.
        F.explode(F.array(F.from_json("value", envelope_schema(row_fields), options))).alias("e"),
    )
    e = F.col("e")
    # The parser stops after the first object; as array content, text behind it is seen. A
    # bracket right behind the object would close that array, so such lines are tried with
    # one more element too.
    content = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]")))
    longer = F.json_array_length(F.concat(F.lit("["), "value", F.lit(",0]")))
    # A corrupt marker alone is not enough: a valid object whose image is not an object also
    # sets it. Its one value is known to be well-formed by then, save for single quotes, which
    # the array tests let pass: none may stand outside of strings.
    unquoted = F.regexp_replace(F.regexp_replace("value", r"(?s)\\.", ""), '"[^"]*"', "")
    is_object = (
        F.when(e.isNull(), False)
        .when(F.coalesce(content, F.lit(0)) != 1, False)
        .when(F.col("value").rlike(r"\}\s*\]") & (F.coalesce(longer, F.lit(0)) != 2), False)
        .when(e[CORRUPT].isNull(), True)
        .otherwise(unquoted.rlike(r"\A\s*\{") & ~unquoted.contains("'"))
    )
    src = e["source"]
    op = e["op"]
    has_before = e["before"].isNotNull()
    has_after = e["after"].isNotNull()
    line_error = (
        F.when(~is_object, "unparseable")
        .when(src.isNull(), "no_source")
        .when(op.isNull() | ~op.isin(*OPS), "bad_op")
        .when(op.isin(*UPSERT_OPS) & ~has_after, "no_image")
        .when((op == "d") & ~has_before, "no_image")
    )
    return parsed.select(
        "feed_offset",
        *carried,
        op.alias("op"),
        src["db"].alias("source_db"),
        src["table"].alias("source_table"),
        int_from_text("substring_index(e.source.file, '.', -1)").alias("file_no"),
        bigint_from_text("e.source.pos").alias("pos"),
        int_from_text("e.source.row").alias("row_no"),
        bigint_from_text("e.ts_ms").alias("ts_ms"),
        bigint_from_text("e.source.ts_ms").alias("event_ms"),
        F.coalesce(src["snapshot"] == "true", F.lit(False)).alias("snapshot"),
        has_before.alias("has_before"),
        has_after.alias("has_after"),
        F.when(has_after, e["after"]["id"]).when(has_before, e["before"]["id"]).alias("row_id"),
        e["before"].alias("before"),
        e["after"].alias("after"),
        line_error.alias("line_error"),
    )


def envelopes(decoded: DataFrame) -> DataFrame:
    """Lines that are JSON objects with an object source, as flat envelope fields."""
    return decoded.filter(
        F.col("line_error").isNull() | F.col("line_error").isin("bad_op", "no_image")
    ).select(*ENVELOPE_COLUMNS)


def qualified_name() -> Column:
    """``db.table`` of a decoded line, compared exactly (case and all)."""
    return F.concat_ws(".", F.col("source_db"), F.col("source_table"))


def capture_filter(decoded: DataFrame, tables: list[str]) -> DataFrame:
    """Keep lines whose ``db.table`` is exactly one of ``tables``, as a capture list does."""
    return decoded.filter(
        F.col("source_db").isNotNull()
        & F.col("source_table").isNotNull()
        & qualified_name().isin(*tables)
    )


def route_by_table(decoded: DataFrame, table: str) -> DataFrame:
    """Keep lines of one bare table name in any database; case-sensitive."""
    return decoded.filter(F.col("source_table") == F.lit(table))


def op_filter(decoded: DataFrame, ops: list[str] | None = None) -> DataFrame:
    """Keep snapshot reads, inserts and updates (or the given ops); drop the rest."""
    return decoded.filter(F.col("op").isin(*(ops or UPSERT_OPS)))


def spread_for_parse(feed: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Give the JSON parse at least ``min_tasks`` tasks (default: the cluster's cores).

    Parsing is the costliest step of every job. A large feed already arrives in many
    splits and is left alone; a small one stored in few row groups would otherwise be
    parsed by one task, so its raw lines are dealt round-robin first.
    """
    want = min_tasks or feed.sparkSession.sparkContext.defaultParallelism
    if feed.rdd.getNumPartitions() >= want:
        return feed
    return feed.repartition(want)


def read_feed(spark, path: str) -> DataFrame:
    """Batch read of a feed table stored as Parquet (``feed_offset``, ``value``)."""
    return spread_for_parse(spark.read.parquet(path).select("feed_offset", "value"))
