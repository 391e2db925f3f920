"""The four sync flows as restartable streams.

Each function starts a stream from a feed into a keyed target kept in ``folder``
(``target/``, ``rejects/``, ``checkpoint/`` and, where needed, ``dimensions/``) and
returns the running query and the target. Starting it again with the same folder
resumes from the checkpoint. A stream can write to another ``target`` instead, such as one
that several streams share, each under a ``flow_name`` of its own.
"""

from __future__ import annotations

import zlib
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgertide.codes import ACCOUNT, SETTLEMENT, AccountCodes, SettlementCodes
from ledgertide.operators.lookups import LookupSides, pruned_sides, sized_many
from ledgertide.operators.sinks import KeyedTarget
from ledgertide.session import path_exists
from ledgertide.plans import account, settlement
from ledgertide.schemas import PROFIT_RECORD
from ledgertide.plans.settlement import FlowResult
from ledgertide.streaming.runner import Route, snapshot_dimensions, start_routes, start_sync

Dims = tuple[DataFrame, DataFrame, DataFrame]


def target_in(spark: SparkSession, folder: str, name: str = "target") -> KeyedTarget:
    """The keyed target of a stream folder, created empty on first use."""
    target = KeyedTarget(spark, f"{folder.rstrip('/')}/{name}")
    if not path_exists(spark, target.path):
        target.initialize(spark.createDataFrame([], PROFIT_RECORD))
    return target


def _start(spark, feed, folder, flow, trigger, target=None, flow_name=None) -> tuple[StreamingQuery, KeyedTarget]:
    target = target or target_in(spark, folder)
    query = start_sync(feed, flow, target, f"{folder}/rejects", f"{folder}/checkpoint", trigger, flow_name)
    return query, target


def settlement_replace_stream(spark: SparkSession, feed: DataFrame, folder: str,
                              trigger: dict | None = None,
                              codes: SettlementCodes = SETTLEMENT) -> tuple[StreamingQuery, KeyedTarget]:
    """Replace-policy settlement sync; rows are only ever upserted."""
    return _start(spark, feed, folder, lambda d: settlement.settlement_replace(d, codes), trigger)


def settlement_mirror_stream(spark: SparkSession, feed: DataFrame, folder: str,
                             trigger: dict | None = None,
                             codes: SettlementCodes = SETTLEMENT, target: KeyedTarget | None = None,
                             flow_name: str | None = None) -> tuple[StreamingQuery, KeyedTarget]:
    """Mirror-policy settlement sync; deletes and disqualified rows become tombstones."""
    return _start(spark, feed, folder, lambda d: settlement.settlement_mirror(d, codes), trigger,
                  target, flow_name)


def replace_with_fresh_dimensions(read_dimensions: Callable[[], Dims], codes: AccountCodes = ACCOUNT,
                                  corrected: bool = False) -> Callable[[DataFrame], FlowResult]:
    """The account replace flow over the dimensions as they stand when it runs.

    Their lookup sides are kept until the results are written, so measuring them and both
    writes read each dimension once.
    """
    def flow(decoded: DataFrame) -> FlowResult:
        dims = read_dimensions()
        kept = tuple(side.persist(StorageLevel.MEMORY_AND_DISK) for side in pruned_sides(*dims, codes))
        sides = LookupSides(*sized_many(list(kept)))
        return account.account_replace(decoded, *dims, codes, corrected, sides)._replace(kept=kept)

    return flow


def account_replace_stream(spark: SparkSession, feed: DataFrame, folder: str,
                           read_dimensions: Callable[[], Dims], trigger: dict | None = None,
                           codes: AccountCodes = ACCOUNT,
                           corrected: bool = False) -> tuple[StreamingQuery, KeyedTarget]:
    """Replace-policy account sync reading the dimensions afresh for every micro-batch.

    ``read_dimensions`` is called inside each micro-batch, so every batch looks up the
    orders, payments and partners as they stand when it runs.
    """
    return _start(spark, feed, folder, replace_with_fresh_dimensions(read_dimensions, codes, corrected), trigger)


def stored_sides(snapshot: Dims, folder: str, codes: AccountCodes = ACCOUNT) -> LookupSides:
    """The lookup sides of dimensions that never change, written once to ``folder``.

    Micro-batches and restarts read the few rows and columns that lookups need, and do not
    filter, deduplicate and group whole dimensions again. Other ``codes`` get sides of their own.
    """
    own = zlib.crc32(repr(codes).encode())
    kept = snapshot_dimensions(pruned_sides(*snapshot, codes)._asdict(), f"{folder.rstrip('/')}/lookups-{own:08x}")
    return LookupSides(*sized_many([kept[name] for name in LookupSides._fields]))


def account_mirror_stream(spark: SparkSession, feed: DataFrame, folder: str, dims: Dims,
                          trigger: dict | None = None, codes: AccountCodes = ACCOUNT,
                          corrected: bool = False, target: KeyedTarget | None = None,
                          flow_name: str | None = None) -> tuple[StreamingQuery, KeyedTarget]:
    """Mirror-policy account sync over dimensions copied once when the stream starts."""
    vo, po, bp = dims
    snap = snapshot_dimensions(
        {"virtual_order": vo, "pay_order": po, "brand_partner": bp}, f"{folder.rstrip('/')}/dimensions")
    sides = stored_sides((snap["virtual_order"], snap["pay_order"], snap["brand_partner"]), folder, codes)

    def flow(decoded: DataFrame):
        return account.account_mirror(decoded, snap["virtual_order"], snap["pay_order"],
                                      snap["brand_partner"], codes, corrected, sides)

    return _start(spark, feed, folder, flow, trigger, target, flow_name)


def both_tables_stream(spark: SparkSession, feed: DataFrame, folder: str, read_dimensions: Callable[[], Dims],
                       trigger: dict | None = None) -> tuple[StreamingQuery, dict[str, KeyedTarget]]:
    """Replace-policy sync of both captured tables by one stream, each into its own target.

    Every line is read and decoded once for both flows.
    """
    flows = {"settlement": settlement.settlement_replace, "account": replace_with_fresh_dimensions(read_dimensions)}
    targets = {name: target_in(spark, folder, f"target-{name}") for name in flows}
    routes = [Route(flow, targets[name], f"{folder}/rejects-{name}") for name, flow in flows.items()]
    return start_routes(feed, routes, f"{folder}/checkpoint", trigger), targets
