"""Declared schemas of the captured tables, the dimensions and the profit-record target.

Every table is keyed by ``id`` (a decimal string). The key is declared here, not
enforced by storage, so operators take the key column as an argument.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _ddl(spec: str) -> T.StructType:
    """Build a StructType from ``name TYPE, name TYPE, ...`` text."""
    types = {
        "STRING": T.StringType(),
        "INT": T.IntegerType(),
        "BIGINT": T.LongType(),
        "TIMESTAMP_NTZ": T.TimestampNTZType(),
    }
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, types[typ], True))
    return T.StructType(fields)


# Row image of the settlement profit table (shop.settle_profit), 28 columns.
SETTLE_PROFIT = _ddl(
    "id STRING, show_profit_id STRING, order_no STRING, from_user_id STRING, from_user_type INT,"
    " user_id STRING, user_type INT, rate INT, amount INT, type INT, add_time TIMESTAMP_NTZ, state INT,"
    " expect_profit_time TIMESTAMP_NTZ, profit_time TIMESTAMP_NTZ, profit_mode INT, opt_code STRING,"
    " opt_name STRING, acct_circle STRING, process_state INT, parent_id STRING,"
    " keep_account_from_user_id STRING, keep_account_from_bm_user_id STRING, keep_account_user_id STRING,"
    " keep_account_bm_user_id STRING, biz_type INT, remark STRING, contribute_user_id STRING,"
    " relation_brand_owner_id STRING"
)

# Row image of the account profit table (ledger.acct_profit), 28 columns.
ACCT_PROFIT = _ddl(
    "id STRING, pay_order_no STRING, out_no STRING, title STRING, from_user_id STRING,"
    " from_account_id STRING, user_id STRING, account_id STRING, amount INT, profit_state INT,"
    " profit_time TIMESTAMP_NTZ, refund_state INT, refund_time TIMESTAMP_NTZ, add_time TIMESTAMP_NTZ,"
    " remark STRING, acct_circle STRING, user_type INT, from_user_type INT, company_id STRING,"
    " profit_mode INT, type INT, parent_id STRING, oc_profit_id STRING, keep_account_from_user_id STRING,"
    " keep_account_from_bm_user_id STRING, keep_account_user_id STRING, keep_account_bm_user_id STRING,"
    " biz_company_id STRING"
)

# Service orders, 43 columns; the account flow uses id, order_type, company_id and brand_id.
VIRTUAL_ORDER = _ddl(
    "id STRING, title STRING, prod_id BIGINT, buy_num INT, unit_price INT, total_amount INT,"
    " offer_amount INT, use_brand_coin_num INT, pay_cash INT, pay_state INT, pay_time TIMESTAMP_NTZ,"
    " pay_way_id INT, pay_order_no STRING, state INT, complete_time TIMESTAMP_NTZ,"
    " close_time TIMESTAMP_NTZ, close_reason STRING, order_source STRING, settle_state INT,"
    " settle_time TIMESTAMP_NTZ, refund_state INT, refund_time TIMESTAMP_NTZ, refund_amount INT,"
    " coalition_id STRING, seller_id STRING, buyer_user_id STRING, buyer_bm_user_id STRING,"
    " buyer_user_type INT, buyer_user_name STRING, buyer_user_phone STRING, require_info STRING,"
    " remark STRING, notify_state INT, notify_time TIMESTAMP_NTZ, add_user_id STRING,"
    " add_user_name STRING, add_user_type INT, add_time TIMESTAMP_NTZ, opt_time TIMESTAMP_NTZ,"
    " order_type INT, company_id STRING, brand_id STRING, delete_at BIGINT"
)

# Payments, 36 columns; the account flow uses id and pay_cate.
PAY_ORDER = _ddl(
    "id STRING, biz_order_id STRING, company_id STRING, title STRING, amount INT, pay_state INT,"
    " pay_time TIMESTAMP_NTZ, pay_cert STRING, way_id INT, pay_type INT, pay_cate INT, payer STRING,"
    " payer_account_id BIGINT, payer_name STRING, payee STRING, payee_account_id BIGINT,"
    " payee_name STRING, deposit_order_id STRING, gateway_order_id STRING, refund_state INT,"
    " refund_time TIMESTAMP_NTZ, refund_amount INT, notify_state INT, notify_time TIMESTAMP_NTZ,"
    " next_notify_time TIMESTAMP_NTZ, notify_num INT, notify_upper INT, add_user_id STRING,"
    " add_user_name STRING, add_time TIMESTAMP_NTZ, remark STRING, acct_circle STRING,"
    " keep_account_user_id STRING, keep_account_bm_user_id STRING, biz_company_id STRING, item_id BIGINT"
)

# Brand partners of companies, 20 columns; company_id repeats.
BRAND_PARTNER = _ddl(
    "id STRING, company_id STRING, shop_id STRING, brand_owner_id STRING, name STRING, state INT,"
    " expire_date TIMESTAMP_NTZ, effect_date TIMESTAMP_NTZ, order_no STRING, remark STRING,"
    " add_time TIMESTAMP_NTZ, add_user_id STRING, add_user_name STRING, delete_at BIGINT,"
    " contact_name STRING, contact_phone STRING, is_owner INT, type INT, shop_type INT, product_ids STRING"
)

# The profit-record target, 16 columns, keyed by id.
PROFIT_RECORD = _ddl(
    "id STRING, show_profit_id STRING, order_no STRING, from_user_id STRING, from_user_type INT,"
    " user_id STRING, user_type INT, amount INT, profit_time TIMESTAMP_NTZ, state INT,"
    " acct_circle STRING, biz_type INT, contribute_user_id STRING, relation_brand_owner_id STRING,"
    " remark STRING, add_time TIMESTAMP_NTZ"
)

TARGET_COLUMNS = PROFIT_RECORD.fieldNames()

# Captured tables by their qualified name, and the schema of their row images.
CAPTURED = {
    "shop.settle_profit": SETTLE_PROFIT,
    "ledger.acct_profit": ACCT_PROFIT,
}
SETTLE_TABLE = "shop.settle_profit"
ACCT_TABLE = "ledger.acct_profit"

DIMENSIONS = {
    "virtual_order": VIRTUAL_ORDER,
    "pay_order": PAY_ORDER,
    "brand_partner": BRAND_PARTNER,
}

# Position of a change in the binlog: (file number, byte position, row in event).
POSITION = ["file_no", "pos", "row_no"]

# Change operations of the envelope: snapshot read, insert, update, delete.
OPS = ["r", "c", "u", "d"]
UPSERT_OPS = ["r", "c", "u"]


def row_field_union() -> list[str]:
    """Names of all row fields of all captured tables, in first-seen order."""
    names: list[str] = []
    for schema in CAPTURED.values():
        for name in schema.fieldNames():
            if name not in names:
                names.append(name)
    return names
