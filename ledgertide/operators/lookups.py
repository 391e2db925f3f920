"""Dimension lookups of the account flow, written as equi-joins.

Each dimension is filtered and pruned to the few columns a lookup needs, then measured
(:func:`sized`): it is broadcast only when its measured size is below a limit, so the
change side is never shuffled for it; above the limit a sort-merge join is used, and
adaptive execution splits skewed keys (a hot company, blank or NULL order numbers).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgertide.codes import ACCOUNT, AccountCodes
from ledgertide.functions.text import is_not_blank
from ledgertide.operators.filters import joinable_virtual_orders, physical_pay_orders

VO_COLUMNS = ["order_type", "company_id", "brand_id"]

# Largest measured dimension side that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Per-row cost of a broadcast hash relation beyond the values themselves.
ROW_OVERHEAD_BYTES = 48


def measured_bytes(df: DataFrame) -> int:
    """Bytes ``df`` takes as a broadcast relation: its values plus a per-row overhead.

    Runs one aggregate over the (already filtered and pruned) side and returns a
    single number to the driver.
    """
    return measured_bytes_many([df])[0]


def _row_bytes(df: DataFrame):
    per_row = F.lit(ROW_OVERHEAD_BYTES)
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            per_row = per_row + F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        else:
            per_row = per_row + F.lit(8)
    return per_row.cast("long")


def measured_bytes_many(dfs: list[DataFrame]) -> list[int]:
    """Broadcast sizes of several sides, measured together in one Spark job."""
    parts = [df.agg(F.sum(_row_bytes(df)).alias("b")).select(F.lit(i).alias("i"), "b")
             for i, df in enumerate(dfs)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    sizes = {r["i"]: int(r["b"] or 0) for r in union.collect()}
    return [sizes[i] for i in range(len(dfs))]


def _hint(df: DataFrame, size: int, limit: int | None) -> DataFrame:
    limit = BROADCAST_LIMIT_BYTES if limit is None else limit
    return F.broadcast(df) if size <= limit else df.hint("merge")


def sized(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``df`` hinted for broadcast when its measured size is within ``limit``, else for a
    sort-merge join, so the join strategy never rests on an estimate."""
    return _hint(df, measured_bytes(df), limit)


def sized_many(dfs: list[DataFrame], limit: int | None = None) -> list[DataFrame]:
    """:func:`sized` for several sides, with one measuring job for all of them."""
    return [_hint(df, size, limit) for df, size in zip(dfs, measured_bytes_many(dfs))]


def virtual_order_side(virtual_order: DataFrame, codes: AccountCodes = ACCOUNT) -> DataFrame:
    """Joinable virtual orders as ``_vo_id`` plus ``vo_order_type``, ``vo_company_id``, ``vo_brand_id``."""
    return joinable_virtual_orders(virtual_order, codes).select(
        F.col("id").alias("_vo_id"), *[F.col(c).alias(f"vo_{c}") for c in VO_COLUMNS]
    )


def physical_payment_side(pay_order: DataFrame, codes: AccountCodes = ACCOUNT) -> DataFrame:
    """Distinct ids of physical-goods payments as ``_po_id``."""
    return physical_pay_orders(pay_order, codes).select(F.col("id").alias("_po_id")).distinct()


def join_virtual_order(changes: DataFrame, virtual_order: DataFrame, how: str = "inner",
                       codes: AccountCodes = ACCOUNT) -> DataFrame:
    """Join changes to their virtual order (``out_no = id``), exact text match.

    ``how='inner'`` keeps matches only; ``how='left'`` keeps misses with NULL order columns.
    """
    vo = sized(virtual_order_side(virtual_order, codes))
    return changes.join(vo, changes["out_no"] == vo["_vo_id"], how)


def join_pay_order(changes: DataFrame, pay_order: DataFrame, codes: AccountCodes = ACCOUNT) -> DataFrame:
    """Changes with a physical-goods pay order; takes no pay-order column, never duplicates."""
    po = sized(physical_pay_orders(pay_order, codes).select(F.col("id").alias("_po_id")))
    usable = changes.filter(is_not_blank(F.col("pay_order_no")))
    return usable.join(po, usable["pay_order_no"] == po["_po_id"], "left_semi")


def first_match_owner(brand_partner: DataFrame) -> DataFrame:
    """One brand owner per company: the one of the partner row with the smallest id.

    A grouped ``min_by`` combines map-side, so a company with very many partners is
    reduced in every task before the shuffle.
    """
    return (
        brand_partner.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.min_by("brand_owner_id", "id").alias("brand_owner_id"))
    )


def with_owner(changes: DataFrame, owners: DataFrame, company_column: str = "biz_company_id",
               alias: str = "bp_brand_owner_id") -> DataFrame:
    """Left-join the first-match owner of ``company_column``; NULL when the company has none."""
    o = sized(owners.select(F.col("company_id").alias("_bp_company_id"), F.col("brand_owner_id").alias(alias)))
    return changes.join(o, changes[company_column] == o["_bp_company_id"], "left").drop("_bp_company_id")


class LookupSides(NamedTuple):
    """The pruned and filtered dimension sides of the account lookups."""

    virtual_orders: DataFrame
    physical_payments: DataFrame
    owners: DataFrame


def pruned_sides(virtual_order: DataFrame, pay_order: DataFrame, brand_partner: DataFrame,
                 codes: AccountCodes = ACCOUNT) -> LookupSides:
    """The three lookup sides with only the rows and columns that lookups need."""
    owners = first_match_owner(brand_partner).select(
        F.col("company_id").alias("_bp_company_id"), F.col("brand_owner_id").alias("bp_brand_owner_id"))
    return LookupSides(virtual_order_side(virtual_order, codes), physical_payment_side(pay_order, codes), owners)


def lookup_sides(virtual_order: DataFrame, pay_order: DataFrame, brand_partner: DataFrame,
                 codes: AccountCodes = ACCOUNT) -> LookupSides:
    """Prepare the three lookup sides and choose each one's join strategy in one job."""
    return LookupSides(*sized_many(list(pruned_sides(virtual_order, pay_order, brand_partner, codes))))


def with_owner_side(changes: DataFrame, owners: DataFrame, company_column: str = "biz_company_id") -> DataFrame:
    """Left-join a prepared owner side (``_bp_company_id``, ``bp_brand_owner_id``)."""
    return changes.join(owners, changes[company_column] == owners["_bp_company_id"], "left").drop("_bp_company_id")


def with_branch_sides(changes: DataFrame, sides: LookupSides) -> DataFrame:
    """:func:`with_branch` over prepared lookup sides."""
    vo, po = sides.virtual_orders, sides.physical_payments
    joined = (
        changes.join(vo, changes["out_no"] == vo["_vo_id"], "left")
        .join(po, F.col("pay_order_no") == po["_po_id"], "left")
    )
    branch = (
        F.when(F.col("_vo_id").isNotNull(), F.lit("virtual"))
        .when(is_not_blank(F.col("pay_order_no")) & F.col("_po_id").isNotNull(), F.lit("physical"))
    )
    return joined.withColumn("branch", branch).drop("_vo_id", "_po_id")


def with_branch(changes: DataFrame, virtual_order: DataFrame, pay_order: DataFrame,
                codes: AccountCodes = ACCOUNT) -> DataFrame:
    """Attach the enrichment branch of each change in one pass of two left joins.

    ``branch`` is 'virtual' when the virtual order matches, else 'physical' when the pay
    order number is not blank and names a physical-goods payment, else NULL (dropped by
    callers). The virtual order's columns come along as ``vo_*``.
    """
    vo, po = sized_many([virtual_order_side(virtual_order, codes), physical_payment_side(pay_order, codes)])
    return with_branch_sides(changes, LookupSides(vo, po, None))
