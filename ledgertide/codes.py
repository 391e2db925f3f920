"""Business codes of the profit-record flows, gathered as parameters with their defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SettlementCodes:
    """Settlement flow: the one business type kept and the default account circle."""

    biz_type: int = 9
    default_circle: str = "PG11111"


@dataclass(frozen=True)
class AccountCodes:
    """Account flow codes.

    - eligible rows: ``profit_state`` 1 in account circle 'PG11111';
    - virtual-order ``order_type`` 6, 1, 5 map to ``biz_type`` 10, 11, 12; type 2 is excluded;
    - physical-goods payments have ``pay_cate`` 200100 and get ``biz_type`` 20;
    - ``user_type`` 92 fills the contributor, 90 the brand owner;
    - order types 1 and 5 use the title as the remark;
    - the shown profit id is 'JSD' followed by the id;
    - the SQL flow keeps rows added at or after 2023-06-05 15:43:56.
    """

    profit_state: int = 1
    circle: str = "PG11111"
    order_type_to_biz_type: dict = field(default_factory=lambda: {6: 10, 1: 11, 5: 12})
    excluded_order_type: int = 2
    physical_pay_cate: int = 200100
    physical_biz_type: int = 20
    contributor_user_type: int = 92
    brand_owner_user_type: int = 90
    title_remark_order_types: tuple = (1, 5)
    show_id_prefix: str = "JSD"
    add_time_cutoff: str = "2023-06-05 15:43:56"

    @property
    def attributed_order_types(self) -> list[int]:
        """Order types whose changes get a contributor or brand owner."""
        return sorted(self.order_type_to_biz_type)


SETTLEMENT = SettlementCodes()
ACCOUNT = AccountCodes()
