"""Bounded reads of dimension tables with their declared schemas.

Dimensions come either from Parquet tables or straight from the source database over
JDBC. Both return DataFrames read in parallel partitions with zone-less timestamps, so
the flows never care where a dimension came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, base_dir: str, name: str,
                       schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with the declared ``schema`` when given.

    Filters and projections applied to the result are pushed into the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    properties: dict | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None,
                    predicates: list[str] | None = None) -> DataFrame:
    """Parallel JDBC read of a whole table with its declared column types.

    Give either a numeric ``partition_column`` with bounds and ``num_partitions``, or a
    list of ``predicates`` (one partition each, e.g. ranges over a hashed key), so that
    many executors read disjoint slices. Timestamps are read zone-less.
    """
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    props.setdefault("customSchema", _ddl(schema))
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    elif partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*schema.fieldNames())


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Run ``query`` at the source database and return its rows as a distributed result.

    The query text is wrapped as a derived table so that ``predicates`` can split it
    into parallel partitions; values must reach the query as literals written by the
    caller's code, never spliced from data. Errors from the database raise.
    """
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    derived = f"({query}) q"
    if predicates:
        return spark.read.jdbc(url, derived, predicates=predicates, properties=props)
    return spark.read.jdbc(url, derived, properties=props)
