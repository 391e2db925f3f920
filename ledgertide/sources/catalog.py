"""The table catalog: which captured tables exist, and names SQL jobs can use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_discovery(catalog: DataFrame, allow: list[str]) -> DataFrame:
    """Catalog rows whose ``table_schema.table_name`` is exactly on the allow list.

    ``catalog`` is the source server's table listing (``information_schema.tables``
    read over JDBC, or a stored copy). Case matters; allow-listed tables that do not
    exist give no row.
    """
    name = F.concat_ws(".", F.col("table_schema"), F.col("table_name"))
    return catalog.filter(
        F.col("table_schema").isNotNull() & F.col("table_name").isNotNull() & name.isin(*allow)
    ).select("table_schema", "table_name")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def register_tables(spark: SparkSession, database: str, views: dict[str, tuple[DataFrame, int]],
                    target_name: str, target_schema: T.StructType, target_path: str) -> DataFrame:
    """Register typed sources as views and the target as a table; safe to run again.

    ``views`` maps a name to its DataFrame and its number of declared row columns.
    Sources become temporary views (replaced on every run, since they are just
    queries). The target becomes ``database.target_name``, a Parquet table at
    ``target_path`` that is created only when absent, so its rows are never touched.
    Returns one row per registered name with its declared column count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, (df, _) in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{target_name}` ({_ddl(target_schema)}) "
        f"USING parquet LOCATION '{target_path}'"
    )
    counts = [(name, n) for name, (_, n) in views.items()]
    counts.append((target_name, len(spark.table(f"`{database}`.`{target_name}`").columns)))
    return spark.createDataFrame(counts, "table_name STRING, column_count INT")
