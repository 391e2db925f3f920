"""The mirror flows as Spark SQL over views of the current source tables.

:func:`register_current_views` registers ``settle_profit_current`` and
``acct_profit_current`` (one live row per id, rebuilt from the changelog) next to the
dimension views, so the mirror policy becomes ordinary SQL: a query over the current
source state. Catalyst plans these queries exactly like the DataFrame flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertide.schemas import ACCT_TABLE, SETTLE_TABLE
from ledgertide.sources.changelog import current_rows

# Settlement rows that qualify in the current source state.
SETTLEMENT_MIRROR_SQL = """
SELECT id, show_profit_id, order_no, from_user_id, from_user_type, user_id, user_type, amount,
       profit_time, state, acct_circle, biz_type, contribute_user_id, relation_brand_owner_id,
       remark, add_time
FROM settle_profit_current
WHERE id IS NOT NULL AND biz_type = 9
"""

# Account rows from the cutoff on, enriched from their virtual order, else their
# physical-goods payment; the virtual enrichment wins when both exist.
ACCOUNT_MIRROR_SQL = """
WITH qualifying AS (
  SELECT * FROM acct_profit_current
  WHERE id IS NOT NULL AND profit_state = 1 AND acct_circle = 'PG11111'
    AND add_time >= TIMESTAMP_NTZ'2023-06-05 15:43:56'
),
branches AS (
  SELECT f.id, 'JSD' || f.id AS show_profit_id, f.out_no AS order_no, f.from_user_id, f.from_user_type,
         f.user_id, f.user_type, f.amount, f.profit_time, f.profit_state AS state, f.acct_circle,
         CASE vo.order_type WHEN 6 THEN 10 WHEN 1 THEN 11 WHEN 5 THEN 12 END AS biz_type,
         CASE WHEN vo.order_type IN (1, 5, 6) AND f.user_type = 92 THEN vo.company_id END AS contribute_user_id,
         CASE WHEN vo.order_type IN (1, 5, 6) AND f.user_type = 90 THEN vo.brand_id END AS relation_brand_owner_id,
         CASE WHEN vo.order_type IN (1, 5) THEN f.title ELSE f.remark END AS remark,
         f.add_time, 1 AS preference
  FROM qualifying f JOIN virtual_order vo ON f.out_no = vo.id AND vo.order_type <> 2
  UNION ALL
  SELECT f.id, 'JSD' || f.id, f.out_no, f.from_user_id, f.from_user_type, f.user_id, f.user_type, f.amount,
         f.profit_time, f.profit_state, f.acct_circle, 20, CAST(NULL AS STRING), CAST(NULL AS STRING),
         f.remark, f.add_time, 2
  FROM qualifying f LEFT SEMI JOIN pay_order po ON f.pay_order_no = po.id AND po.pay_cate = 200100
  WHERE f.pay_order_no RLIKE '\\\\P{javaWhitespace}'
)
SELECT id, show_profit_id, order_no, from_user_id, from_user_type, user_id, user_type, amount,
       profit_time, state, acct_circle, CAST(biz_type AS INT) AS biz_type, contribute_user_id,
       relation_brand_owner_id, remark, add_time
FROM (SELECT b.*, min(preference) OVER (PARTITION BY id) AS best FROM branches b)
WHERE preference = best
"""


def register_current_views(spark: SparkSession, decoded: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Register the current source tables and the dimensions as temporary views."""
    current_rows(decoded, SETTLE_TABLE).createOrReplaceTempView("settle_profit_current")
    current_rows(decoded, ACCT_TABLE).createOrReplaceTempView("acct_profit_current")
    for name, df in dimensions.items():
        df.createOrReplaceTempView(name)


def settlement_mirror_sql(spark: SparkSession) -> DataFrame:
    return spark.sql(SETTLEMENT_MIRROR_SQL)


def account_mirror_sql(spark: SparkSession) -> DataFrame:
    return spark.sql(ACCOUNT_MIRROR_SQL)
