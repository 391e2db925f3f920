"""A journal that only appends, fed through a Spark data source whose deliveries commit whole.

``df.write.format("journal")`` lets every task write its rows to a file of its own under
``entries``. Only when all tasks have ended does the driver publish the delivery: one small
file under ``commits`` names the data file of each task's successful attempt. Readers follow
those lists, so files of failed jobs and of attempts that were tried again are never seen.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from ledgertide.session import path_exists, ship_package


@dataclass
class Written(WriterCommitMessage):
    """The file that one task attempt wrote."""

    name: str


def _opened(folder: str) -> tuple[FileSystem, str]:
    """The file system of ``folder``, which all executors share, and the path within it."""
    return FileSystem.from_uri(re.sub("^file:/+", "/", folder))


class JournalWriter(DataSourceArrowWriter):
    """Writes one delivery: a file per task attempt, then the list of those that count."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, path = _opened(self.folder)
        files.create_dir(f"{path}/entries")
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        with files.open_output_stream(f"{path}/entries/{name}") as stream:
            for batch in iterator:
                writer = writer or pq.ParquetWriter(stream, batch.schema)
                writer.write_batch(batch)
            if writer:
                writer.close()
        return Written(name if writer else "")

    def commit(self, messages: list[Written | None]) -> None:
        files, path = _opened(self.folder)
        files.create_dir(f"{path}/commits")
        delivery = uuid.uuid4().hex
        # A name that readers pass over until the list is complete.
        unfinished = f"{path}/commits/_{delivery}"
        with files.open_output_stream(unfinished) as stream:
            lines = [json.dumps({"name": m.name}) for m in messages if m and m.name]
            stream.write("\n".join(lines).encode())
        files.move(unfinished, f"{path}/commits/{delivery}.json")

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to undo: what was written stays unlisted."""


class JournalSource(DataSource):
    """The data source behind ``format("journal")``; ``path`` is the journal's folder."""

    @classmethod
    def name(cls) -> str:
        return "journal"

    def writer(self, schema: T.StructType, overwrite: bool) -> JournalWriter:
        if overwrite:
            raise ValueError("a journal only appends")
        return JournalWriter(self.options["path"])


def deliver(rows: DataFrame, folder: str) -> None:
    """Append ``rows`` to the journal in ``folder``: all of them once, or none if the job fails."""
    spark = rows.sparkSession
    ship_package(spark)
    spark.dataSource.register(JournalSource)
    rows.write.format("journal").mode("append").save(folder)


def read_journal(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all deliveries that were committed to the journal in ``folder``."""
    folder = folder.rstrip("/")
    if not path_exists(spark, f"{folder}/commits"):
        return spark.createDataFrame([], schema)
    # One name per task of a delivery, as small as the list that Spark's driver keeps of any table's files.
    names = [row.name for row in spark.read.schema("name STRING").json(f"{folder}/commits").collect()]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/entries/{name}" for name in names])
