"""Row filters and projections of the settlement and account flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgertide.codes import ACCOUNT, SETTLEMENT, AccountCodes, SettlementCodes
from ledgertide.functions.text import is_not_blank
from ledgertide.schemas import POSITION, TARGET_COLUMNS


def settlement_sql_ok(codes: SettlementCodes = SETTLEMENT) -> Column:
    """SQL reading of a usable settlement change: the business type matches, id not NULL."""
    return (F.col("biz_type") == codes.biz_type) & F.col("id").isNotNull()


def settlement_api_ok(codes: SettlementCodes = SETTLEMENT) -> Column:
    """API reading: also requires a non-blank id; never NULL."""
    return F.coalesce(settlement_sql_ok(codes) & is_not_blank(F.col("id")), F.lit(False))


def settlement_filter(changes: DataFrame, codes: SettlementCodes = SETTLEMENT) -> DataFrame:
    """Settlement changes usable under the SQL reading, flagged ``api_ok`` for the API one."""
    return changes.filter(settlement_sql_ok(codes)).withColumn("api_ok", settlement_api_ok(codes))


def account_eligible(codes: AccountCodes = ACCOUNT) -> Column:
    """Settled account changes of the handled circle; exact text, no trimming or folding."""
    return (F.col("profit_state") == codes.profit_state) & (F.col("acct_circle") == F.lit(codes.circle))


def account_filter(changes: DataFrame, codes: AccountCodes = ACCOUNT) -> DataFrame:
    return changes.filter(account_eligible(codes))


def joinable_virtual_orders(virtual_order: DataFrame, codes: AccountCodes = ACCOUNT) -> DataFrame:
    """Virtual orders the account flow may join: order type present and not excluded."""
    return virtual_order.filter(
        F.col("order_type").isNotNull() & (F.col("order_type") != codes.excluded_order_type)
    )


def physical_pay_orders(pay_order: DataFrame, codes: AccountCodes = ACCOUNT) -> DataFrame:
    """Payments of physical goods."""
    return pay_order.filter(F.col("pay_cate") == codes.physical_pay_cate)


def dimension_filter(virtual_order: DataFrame, pay_order: DataFrame,
                     codes: AccountCodes = ACCOUNT) -> DataFrame:
    """Ids of joinable dimension rows, tagged with their dimension name."""
    vo = joinable_virtual_orders(virtual_order, codes).select(F.lit("virtual_order").alias("dim"), "id")
    po = physical_pay_orders(pay_order, codes).select(F.lit("pay_order").alias("dim"), "id")
    return vo.unionByName(po)


def cutoff_literal(cutoff: str) -> Column:
    return F.lit(cutoff).cast(T.TimestampNTZType())


def time_cutoff(changes: DataFrame, cutoff: str = ACCOUNT.add_time_cutoff,
                column: str = "add_time") -> DataFrame:
    """Changes with ``column`` at or after ``cutoff`` at full precision; NULL fails."""
    return changes.filter(F.col(column) >= cutoff_literal(cutoff))


def record_projection(changes: DataFrame, keep_position: bool = True) -> DataFrame:
    """Narrow a settlement row to the 16 profit-record columns, by name."""
    extra = POSITION if keep_position else []
    return changes.select(*TARGET_COLUMNS, *extra)
