"""Keyed targets: upserts, deletes and fan-in on plain Parquet.

Parquet has no MERGE, so a :class:`KeyedTarget` is kept as an append-only set of batch
directories, ``<path>/flow=<flow>/batch=<n>``. Every written row carries its change
position and a ``_deleted`` flag (a tombstone keeps the position of the delete). The
current table is read through one grouped reduction per key:

- within a flow, the row with the greatest position wins, so a late, older change never
  overrides a newer one and never revives a deleted key;
- across flows, the live row of the flow with the highest priority wins;
- the ``base`` flow holds rows that were in the target before any flow wrote to it; a
  key touched by any flow (live or tombstone) no longer shows its base row.

Writing batch ``n`` of a flow overwrites only that batch directory, so a retried or
replayed batch is harmless. :meth:`KeyedTarget.compact` rewrites the current rows to a
new path and never touches the path it reads.

A target can be divided by key: with ``buckets`` every batch is stored in that many files by a
hash of the key, in a table of Spark's catalog at the same path. All rows of a key then lie in
one bucket, so reading the current table shuffles nothing, and looking up a few keys reads
their buckets only.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgertide.schemas import POSITION, PROFIT_RECORD

BASE_FLOW = "base"
STORED_POSITION = ["_file_no", "_pos", "_row_no"]
# The batch number of compacted rows; streams count theirs from 0.
COMPACTED = -1


class KeyedTarget:
    """A keyed Parquet target at ``path`` with the columns of ``schema``.

    ``flows`` lists the writing flows from highest to lowest priority; the base flow
    is always last. ``buckets`` divides the target by key; give the same number every time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = PROFIT_RECORD,
                 key: str = "id", flows: list[str] | None = None, buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.flows = [f for f in (flows or ["main"]) if f != BASE_FLOW] + [BASE_FLOW]
        self.buckets = buckets

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def stored_schema(self) -> T.StructType:
        fields = list(self.schema.fields) + [
            T.StructField("_file_no", T.IntegerType()),
            T.StructField("_pos", T.LongType()),
            T.StructField("_row_no", T.IntegerType()),
            T.StructField("_deleted", T.BooleanType()),
            T.StructField("flow", T.StringType()),
            T.StructField("batch", T.LongType()),
        ]
        return T.StructType(fields)

    def _stored(self, rows: DataFrame) -> DataFrame:
        deleted = F.col("_deleted") if "_deleted" in rows.columns else F.lit(False)
        position = [
            (F.col(src) if src in rows.columns else F.lit(None)).cast(t).alias(dst)
            for src, dst, t in zip(POSITION, STORED_POSITION, ["int", "bigint", "int"])
        ]
        return rows.select(
            *[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
            *position,
            F.coalesce(deleted, F.lit(False)).alias("_deleted"),
        )

    def batch_path(self, flow: str, batch_id: int) -> str:
        return f"{self.path}/flow={flow}/batch={int(batch_id)}"

    def write_batch(self, rows: DataFrame, batch_id: int, flow: str | None = None) -> None:
        """Write one batch of a flow: live rows and tombstones with their positions.

        ``rows`` has the target columns, optionally ``file_no``, ``pos``, ``row_no`` and
        ``_deleted``. Overwrites only this batch's directory, so re-running a batch with
        the same id leaves the target as it was after the first run.
        """
        flow = flow or self.flows[0]
        if flow not in self.flows:
            raise ValueError(f"unknown flow {flow!r}; declared flows are {self.flows}")
        if self.buckets:
            own = self._stored(rows).repartition(self.buckets, self.key)  # one file for each bucket
            rows.sparkSession.sql(
                f"INSERT OVERWRITE {self._table()} PARTITION (flow = '{flow}', batch = {int(batch_id)}) SELECT * FROM {{own}}", own=own)
        else:
            self._stored(rows).write.mode("overwrite").parquet(self.batch_path(flow, batch_id))

    def _table(self) -> str:
        """The catalog's name for a divided target, entered when it is missing."""
        name = f"keyed_target_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.stored_schema().fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (flow, batch) "
                f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
        return name

    def initialize(self, rows: DataFrame) -> None:
        """Load the rows the target held before any flow wrote to it."""
        self.write_batch(rows.withColumn("_deleted", F.lit(False)), 0, BASE_FLOW)

    def stored(self) -> DataFrame:
        """All stored rows of all batches, with ``flow`` and ``batch``."""
        if self.buckets:
            return self.spark.table(self._table())
        return (
            self.spark.read.schema(self.stored_schema())
            .option("basePath", self.path)
            .parquet(f"{self.path}/flow=*/batch=*")
        )

    @staticmethod
    def _order() -> Column:
        """Order of a key's stored rows: by position, and of one position the first written.

        A change delivered again in a later batch so never revises its row. Rows without a
        position replace each other in batch order.
        """
        batch = F.when(F.col("_file_no").isNull(), F.col("batch")).otherwise(-F.col("batch"))
        return F.struct(*[F.col(c) for c in STORED_POSITION], batch.alias("_turn"))

    def _winners(self) -> DataFrame:
        """Per key the winning stored row as ``_w``: its columns, ``_deleted``, position, flow."""
        stored = self.stored()
        payload = F.struct(*self.columns, "_deleted", *STORED_POSITION, "flow")
        order = self._order()
        per_flow = [
            F.max_by(F.when(F.col("flow") == f, payload), F.when(F.col("flow") == f, order)).alias(f"_f{i}")
            for i, f in enumerate(self.flows)
        ]
        reduced = stored.groupBy(self.key).agg(*per_flow)
        flow_cols = [F.col(f"_f{i}") for i in range(len(self.flows))]
        writers, base = flow_cols[:-1], flow_cols[-1]
        touched: Column = F.lit(False)
        for c in writers:
            touched = touched | c.isNotNull()
        live = [F.when(~c["_deleted"], c) for c in writers]
        winner = F.coalesce(*live, F.when(~touched, base))
        return reduced.select(self.key, winner.alias("_w")).filter(F.col("_w").isNotNull() & ~F.col("_w._deleted"))

    def current(self, with_flow: bool = False) -> DataFrame:
        """The current target: one live row per key, resolved as the module describes.

        ``with_flow`` adds the flow that each row came from as ``flow``. Conditions on the key
        reach the stored files, and of a divided target leave only the buckets of these keys.
        """
        columns = [c if c == self.key else F.col("_w")[c].alias(c) for c in self.columns]
        return self._winners().select(*columns, *([F.col("_w.flow").alias("flow")] if with_flow else []))

    def compact(self, new_path: str) -> "KeyedTarget":
        """Rewrite the current rows at ``new_path`` and return the compacted target.

        Tombstones and shadowed rows are dropped; each surviving row keeps its flow and
        position, so changes written later still compare by position. ``new_path`` must
        not lie inside this target, so the path being read is never overwritten.
        """
        new_path = new_path.rstrip("/")
        if new_path == self.path or new_path.startswith(self.path + "/") or self.path.startswith(new_path + "/"):
            raise ValueError("compaction must write to a new path outside the target")
        winners = self._winners().select(
            *[F.col("_w")[c].alias(c) for c in self.columns],
            *[F.col("_w")[c].alias(c) for c in STORED_POSITION],
            F.lit(False).alias("_deleted"),
            F.col("_w.flow").alias("flow"),
            F.lit(COMPACTED).cast("long").alias("batch"),
        )
        # One pass writes every flow's compacted batch in the target layout.
        return self._rewritten(winners, new_path)

    def consolidate(self, new_path: str) -> "KeyedTarget":
        """Rewrite every flow's last row per key at ``new_path``, deletions included.

        Unlike :meth:`compact` this keeps tombstones, so flows can go on writing to the
        result: an older change that arrives later still meets the deletion after it.
        """
        new_path = new_path.rstrip("/")
        if new_path == self.path or new_path.startswith(self.path + "/") or self.path.startswith(new_path + "/"):
            raise ValueError("consolidation must write to a new path outside the target")
        payload = F.struct(*[c for c in self.columns if c != self.key], *STORED_POSITION, "_deleted")
        last = self.stored().groupBy(self.key, "flow").agg(F.max_by(payload, self._order()).alias("_l"))
        rows = last.select(self.key, "_l.*", "flow", F.lit(COMPACTED).cast("long").alias("batch"))
        return self._rewritten(rows, new_path)

    def _rewritten(self, rows: DataFrame, new_path: str) -> "KeyedTarget":
        """A target at ``new_path`` with ``rows``, readable even when there are none."""
        target = KeyedTarget(self.spark, new_path, self.schema, self.key, self.flows[:-1], self.buckets)
        if self.buckets:
            own = rows.select(*self.stored_schema().fieldNames()).repartition(self.buckets, self.key)
            own.write.insertInto(target._table())
            return target
        rows.write.partitionBy("flow", "batch").parquet(new_path)
        target.initialize(self.spark.createDataFrame([], self.schema))
        return target
