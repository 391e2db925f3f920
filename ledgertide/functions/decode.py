"""Lenient decoding of JSON leaf values into declared types.

Row images are parsed once with every leaf declared as text, so a JSON number 9 and a
JSON string "9" both arrive as the text ``9``. These helpers turn that text into the
declared type and say whether a present value could not be read. Each rule is written
once, as Spark SQL expression text over a text-valued SQL expression (a column name or a
struct field such as ``after.amount``); the Column helpers wrap it with ``F.expr``, which
builds a whole expression in one step and keeps it inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Patterns as they stand inside a SQL string literal; \z is the end of the text, while $
# would also match before a last line feed.
# An integer written as an optional minus sign and ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\\z"
# The most milliseconds either side of 1970 that fit a timestamp's 64-bit microseconds.
MOST_MILLIS = (2**63 - 1) // 1000
# A zone-less date-time written as yyyy-MM-dd HH:mm:ss.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"

EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ntz() -> Column:
    """The zone-less epoch, 1970-01-01 00:00:00."""
    return F.expr(EPOCH_SQL)


def typed_sql(src: str, data_type: T.DataType) -> str:
    """SQL text decoding the text expression ``src`` into ``data_type``.

    INT and BIGINT: digits with an optional minus within range, else NULL.
    TIMESTAMP_NTZ: epoch milliseconds (1970-01-01 00:00:00 plus n ms, never shifted by
    the session time zone) or 'yyyy-MM-dd HH:mm:ss', else NULL. Strings: as they are.
    """
    if isinstance(data_type, T.StringType):
        return src
    if isinstance(data_type, T.IntegerType):
        return f"CASE WHEN {src} RLIKE '{INTEGER_TEXT}' THEN try_cast({src} AS INT) END"
    if isinstance(data_type, T.LongType):
        return f"CASE WHEN {src} RLIKE '{INTEGER_TEXT}' THEN try_cast({src} AS BIGINT) END"
    if isinstance(data_type, T.TimestampNTZType):
        return (
            f"CASE WHEN {src} RLIKE '{INTEGER_TEXT}' "
            f"THEN CASE WHEN try_cast({src} AS BIGINT) BETWEEN -{MOST_MILLIS} AND {MOST_MILLIS} "
            f"THEN timestampadd(MILLISECOND, try_cast({src} AS BIGINT), {EPOCH_SQL}) END "
            f"WHEN {src} RLIKE '{DATETIME_TEXT}' THEN try_cast({src} AS TIMESTAMP_NTZ) END"
        )
    raise TypeError(f"no JSON decoding for {data_type.simpleString()}")


def unreadable_sql(src: str, data_type: T.DataType) -> str:
    """SQL text: true when ``src`` is present but cannot be read as ``data_type``."""
    if isinstance(data_type, T.StringType):
        return "false"
    return f"({src} IS NOT NULL AND ({typed_sql(src, data_type)}) IS NULL)"


def typed_from_text(src: str, data_type: T.DataType) -> Column:
    """Column decoding the text expression ``src`` into ``data_type``."""
    return F.expr(typed_sql(src, data_type))


def int_from_text(src: str) -> Column:
    return typed_from_text(src, T.IntegerType())


def bigint_from_text(src: str) -> Column:
    return typed_from_text(src, T.LongType())


def timestamp_from_text(src: str) -> Column:
    return typed_from_text(src, T.TimestampNTZType())


def unreadable(src: str, data_type: T.DataType) -> Column:
    """Column: true when ``src`` is present but cannot be read as ``data_type``."""
    return F.expr(unreadable_sql(src, data_type))


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Zone-less timestamp 1970-01-01 00:00:00 plus ``millis`` milliseconds."""
    return F.timestamp_add("MILLISECOND", millis, epoch_ntz())


def _field(image: str, name: str) -> str:
    return f"{image}.`{name}`"


def decode_struct(image: str, schema: T.StructType) -> list[Column]:
    """Typed columns, one per declared field of ``schema``, read from the text-leaf
    struct given as SQL text ``image``."""
    return [typed_from_text(_field(image, f.name), f.dataType).alias(f.name) for f in schema.fields]


def unreadable_count(image: str, schema: T.StructType) -> Column:
    """Number of declared fields of the struct ``image`` (SQL text) present but unreadable."""
    terms = [f"CAST({unreadable_sql(_field(image, f.name), f.dataType)} AS INT)"
             for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    return F.expr(" + ".join(terms) if terms else "0")
