"""Column rules of the account flow: business type, attribution and remark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgertide.codes import ACCOUNT, AccountCodes
from ledgertide.functions.text import is_not_blank


def code_mapping(order_type: Column, codes: AccountCodes = ACCOUNT) -> Column:
    """Business type of a virtual order type; NULL for unmapped types (the row is kept)."""
    out = None
    for src, dst in codes.order_type_to_biz_type.items():
        out = F.when(order_type == src, F.lit(dst)) if out is None else out.when(order_type == src, F.lit(dst))
    return out.cast("int")


def virtual_contributor(order_type: Column, user_type: Column, company_id: Column,
                        codes: AccountCodes = ACCOUNT) -> Column:
    """The order's company for a contributor change of an attributed order type."""
    return F.when(order_type.isin(*codes.attributed_order_types)
                  & (user_type == codes.contributor_user_type), company_id)


def virtual_brand_owner(order_type: Column, user_type: Column, brand_id: Column,
                        codes: AccountCodes = ACCOUNT) -> Column:
    """The order's brand for a brand-owner change of an attributed order type."""
    return F.when(order_type.isin(*codes.attributed_order_types)
                  & (user_type == codes.brand_owner_user_type), brand_id)


def physical_contributor(user_type: Column, biz_company_id: Column, require_not_blank: bool = True,
                         codes: AccountCodes = ACCOUNT) -> Column:
    """The paying company for a contributor change of a physical-goods payment."""
    present = is_not_blank(biz_company_id) if require_not_blank else biz_company_id.isNotNull()
    return F.when((user_type == codes.contributor_user_type) & present, biz_company_id)


def physical_brand_owner(user_type: Column, biz_company_id: Column, owner: Column,
                         require_not_blank: bool = True, codes: AccountCodes = ACCOUNT) -> Column:
    """The company's first-match brand owner for a brand-owner change of a physical payment."""
    present = is_not_blank(biz_company_id) if require_not_blank else biz_company_id.isNotNull()
    return F.when((user_type == codes.brand_owner_user_type) & present, owner)


def remark_choice(order_type: Column, title: Column, remark: Column,
                  codes: AccountCodes = ACCOUNT) -> Column:
    """The title as remark for the title-remark order types, else the remark; NULLs pass."""
    return F.when(order_type.isin(*codes.title_remark_order_types), title).otherwise(remark)
