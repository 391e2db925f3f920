"""A decoded-feed store: parse the JSON feed once, let every job read columns.

Parsing JSON is the costliest step of every job over a large feed. :func:`store_decoded`
writes the decoded envelopes (flat envelope fields, text-leaf row images and the line
test result) as Parquet partitioned by source database and table; :func:`read_decoded`
returns a DataFrame with the same columns as :func:`~ledgertide.sources.feed.decode_feed`,
so every flow runs on it unchanged. A flow's capture of one ``db.table`` then becomes
partition pruning, and only the image fields a flow uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = ["source_db", "source_table"]


def store_decoded(decoded: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write decoded feed lines under ``path``, one folder per source database and table.

    Lines without a source (unparseable, no source) land in the NULL partitions. Use
    ``mode='append'`` to add a new increment of the feed.
    """
    ordered = [c for c in decoded.columns if c not in PARTITIONS] + PARTITIONS
    decoded.select(*ordered).write.mode(mode).partitionBy(*PARTITIONS).parquet(path)


def read_decoded(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The stored decoded feed, with the columns of ``decode_feed`` in its order."""
    df = spark.read.parquet(path)
    if columns is None:
        return df
    return df.select(*[F.col(c) for c in columns])
