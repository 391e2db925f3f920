"""User-written steps: predicates, flat maps and per-task sinks.

Prefer Column expressions: they run in the JVM inside generated code. For logic that
cannot be written as Columns, the pandas forms run user Python over Arrow batches, one
call per batch, never per row.
"""

from __future__ import annotations

from typing import Callable, Iterator, Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T


def custom_filter(df: DataFrame, predicate: Callable[[DataFrame], Column] | Column) -> DataFrame:
    """Keep the rows where a user predicate holds; rows are returned unchanged.

    ``predicate`` is a Column, or a function of the DataFrame returning one. A NULL
    predicate result drops the row.
    """
    cond = predicate(df) if callable(predicate) else predicate
    return df.filter(F.coalesce(cond, F.lit(False)))


def custom_filter_pandas(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Opaque user predicate over pandas batches (``mapInPandas``); schema unchanged."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[predicate(pdf).fillna(False).astype(bool)]

    return df.mapInPandas(run, df.schema)


def custom_flat_map(df: DataFrame, fn: Callable[[DataFrame], Column]) -> DataFrame:
    """Emit zero or more rows per input row.

    ``fn`` returns an array-of-struct Column; each element becomes one output row (an
    empty or NULL array emits nothing).
    """
    return df.select(F.inline(fn(df)))


def custom_flat_map_pandas(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                           schema: T.StructType | str) -> DataFrame:
    """Opaque flat map over pandas batches: ``fn`` returns any number of rows per batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


class RowWriter(Protocol):
    """A user sink: opened once per task, called per row, closed once per task.

    Same protocol as Structured Streaming's ``foreach`` writers, so one writer serves
    batch jobs and streams.
    """

    def open(self, partition_id: int, epoch_id: int) -> bool: ...

    def process(self, row: Row) -> None: ...

    def close(self, error: BaseException | None) -> None: ...


def write_with(df: DataFrame, writer_factory: Callable[[], RowWriter], epoch_id: int = 0) -> None:
    """Deliver every row of ``df`` to a writer opened once per task.

    ``writer_factory`` is shipped to the executors and called there, so connections are
    made by the tasks, never by the driver.
    """

    def run(rows) -> None:
        from pyspark import TaskContext

        writer = writer_factory()
        if not writer.open(TaskContext.get().partitionId(), epoch_id):
            return
        error = None
        try:
            for row in rows:
                writer.process(row)
        except BaseException as exc:
            error = exc
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)


class JsonLinesFileWriter:
    """Write each row as one JSON line to a file of its own per task and epoch.

    ``folder`` is a path or URI of storage that all executors share (HDFS, an object store,
    a mounted file system). A file gets its final name when its task has written all rows;
    readers skip what a failed attempt leaves, as its name starts with an underscore.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def open(self, partition_id: int, epoch_id: int) -> bool:
        import re
        import uuid

        from pyarrow.fs import FileSystem

        self.files, path = FileSystem.from_uri(re.sub("^file:/+", "/", self.folder))
        self.files.create_dir(path)
        name = f"part-{epoch_id:08d}-{partition_id:05d}-{uuid.uuid4().hex}.jsonl"
        self.unfinished, self.finished = f"{path}/_{name}", f"{path}/{name}"
        self.stream = self.files.open_output_stream(self.unfinished)
        return True

    def process(self, row: Row) -> None:
        import json

        values = {k: (v.isoformat(sep=" ") if hasattr(v, "isoformat") else v) for k, v in row.asDict().items()}
        self.stream.write(json.dumps(values, ensure_ascii=False).encode() + b"\n")

    def close(self, error: BaseException | None) -> None:
        self.stream.close()
        if error is None:
            self.files.move(self.unfinished, self.finished)


class DbApiUpsertWriter:
    """Upsert rows into a database table over a DB-API connection, one per task.

    Each row replaces the row with the same key: a parameterised DELETE then INSERT,
    so values are bound, never spliced into statement text. Of rows that share a key the
    last one is written. ``connect`` is a
    zero-argument function returning a DB-API connection; ``paramstyle`` is the
    driver's placeholder (``?`` or ``%s``).
    """

    def __init__(self, connect: Callable, table: str, columns: list[str], key: str = "id",
                 placeholder: str = "?", batch_size: int = 500):
        self.connect = connect
        self.table = table
        self.columns = columns
        self.key = key
        self.placeholder = placeholder
        self.batch_size = batch_size
        self.conn = None
        self.pending: dict[object, tuple] = {}

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.conn = self.connect()
        return True

    def _flush(self) -> None:
        if not self.pending:
            return
        p = self.placeholder
        cur = self.conn.cursor()
        cur.executemany(f"DELETE FROM {self.table} WHERE {self.key} = {p}",
                        [(key,) for key in self.pending])
        cur.executemany(
            f"INSERT INTO {self.table} ({', '.join(self.columns)}) VALUES ({', '.join([p] * len(self.columns))})",
            list(self.pending.values()),
        )
        self.conn.commit()
        self.pending = {}

    def process(self, row: Row) -> None:
        self.pending[row[self.key]] = tuple(row[c] for c in self.columns)
        if len(self.pending) >= self.batch_size:
            self._flush()

    def close(self, error: BaseException | None) -> None:
        try:
            if error is None:
                self._flush()
        finally:
            if self.conn is not None:
                self.conn.close()
