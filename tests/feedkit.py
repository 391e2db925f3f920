"""Builders of small change feeds for tests: envelopes as JSON text, one per line.

Every id, amount, company and order built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

EPOCH = dt.datetime(1970, 1, 1)


def ms(ts: str) -> int:
    """Epoch milliseconds of a zone-less 'yyyy-MM-dd HH:mm:ss[.fff]' time."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in ts else "%Y-%m-%d %H:%M:%S"
    return int((dt.datetime.strptime(ts, fmt) - EPOCH).total_seconds() * 1000)


def envelope(db: str, table: str, op: str, after: dict | None = None, before: dict | None = None,
             file_no: int = 100, pos: int = 0, row: int = 0, event_ms: int = 0) -> str:
    return json.dumps({
        "before": before,
        "after": after,
        "source": {"connector": "mysql", "name": "feed", "ts_ms": event_ms, "snapshot": "true" if op == "r" else "false",
                   "db": db, "table": table, "server_id": 1, "gtid": None,
                   "file": f"mysql-bin.{file_no:06d}", "pos": pos, "row": row, "thread": None, "query": None},
        "op": op,
        "ts_ms": 0,
        "transaction": None,
    }, ensure_ascii=False)


def feed(spark: SparkSession, lines: list[str]) -> DataFrame:
    """A feed DataFrame with feed_offset in list order."""
    return spark.createDataFrame(list(enumerate(lines)), "feed_offset BIGINT, value STRING")


def settle_row(id_, biz_type, amount, **extra) -> dict:
    row = {
        "id": id_, "show_profit_id": f"SP{id_}", "order_no": "DD1", "from_user_id": "F1", "from_user_type": 1,
        "user_id": "U1", "user_type": 92, "rate": 10, "amount": amount, "type": 1,
        "add_time": ms("2023-06-01 10:00:00.250"), "state": 0, "expect_profit_time": None,
        "profit_time": ms("2023-06-05 15:43:56.789"), "profit_mode": 1, "opt_code": "OPS", "opt_name": "system",
        "acct_circle": "PG11111", "process_state": 0, "parent_id": None, "keep_account_from_user_id": None,
        "keep_account_from_bm_user_id": None, "keep_account_user_id": None, "keep_account_bm_user_id": None,
        "biz_type": biz_type, "remark": None, "contribute_user_id": None, "relation_brand_owner_id": None,
    }
    row.update(extra)
    return row


def acct_row(id_, out_no=None, pay_order_no=None, user_type=92, biz_company_id=None, remark="R", **extra) -> dict:
    row = {
        "id": id_, "pay_order_no": pay_order_no, "out_no": out_no, "title": "T", "from_user_id": "F1",
        "from_account_id": "A1", "user_id": "U1", "account_id": "A2", "amount": 100, "profit_state": 1,
        "profit_time": ms("2023-06-10 08:00:00.500"), "refund_state": 0, "refund_time": None,
        "add_time": ms("2023-06-06 00:00:00"), "remark": remark, "acct_circle": "PG11111", "user_type": user_type,
        "from_user_type": 1, "company_id": "CO", "profit_mode": 1, "type": 1, "parent_id": None,
        "oc_profit_id": None, "keep_account_from_user_id": None, "keep_account_from_bm_user_id": None,
        "keep_account_user_id": None, "keep_account_bm_user_id": None, "biz_company_id": biz_company_id,
    }
    row.update(extra)
    return row


class Seq:
    """Hands out increasing binlog positions."""

    def __init__(self, file_no: int = 101):
        self.file_no = file_no
        self.pos = 0

    def next(self) -> dict:
        self.pos += 100
        return {"file_no": self.file_no, "pos": self.pos, "row": 0}


def settle_changes(spec: dict[str, list[tuple]]) -> list[str]:
    """Lines for ``{id: [(op, biz_type, amount), ...]}`` in source order."""
    seq = Seq()
    lines = []
    for id_, changes in spec.items():
        prev = None
        for op, biz, amount in changes:
            row = settle_row(id_, biz, amount)
            if op == "r":
                lines.append(envelope("shop", "settle_profit", "r", after=row, file_no=100, pos=0))
            elif op == "d":
                lines.append(envelope("shop", "settle_profit", "d", before=prev or row, **seq.next()))
            else:
                lines.append(envelope("shop", "settle_profit", op, after=row,
                                      before=prev if op == "u" else None, **seq.next()))
            prev = row
    return lines
