"""JSON export of rows with every value as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgertide.functions.time import format_seconds


def as_text(df: DataFrame, name: str) -> Column:
    """Text form of one column: integers in decimal, times as 'yyyy-MM-dd HH:mm:ss'."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return format_seconds(F.col(name).cast(T.TimestampNTZType())).alias(name)
    return F.col(name).cast("string").alias(name)


def rows_to_json(df: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """One row per input row: ``key`` and ``json``, an object of all ``columns`` as strings.

    NULL columns are omitted from the object, as ``to_json`` does by default.
    """
    return df.select(F.col(key), F.to_json(F.struct(*[as_text(df, c) for c in columns])).alias("json"))
