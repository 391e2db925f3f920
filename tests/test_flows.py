"""Hand-worked cases of the four flows on small made-up feeds."""

import datetime as dt

import pytest

from ledgertide.plans import account, settlement
from ledgertide.sources.feed import decode_feed

from feedkit import Seq, acct_row, envelope, feed, settle_changes, settle_row

SETTLE_SPEC = {
    "s1": [("r", 9, 100), ("u", 9, 150)],
    "s2": [("c", 9, 200), ("d", 9, 200)],
    "s3": [("c", 9, 300), ("u", 8, 350)],
    "s4": [("c", 8, 400), ("u", 9, 450)],
    "s5": [("c", None, 500)],
    " ": [("c", 9, 600)],
    "s7": [("c", 9, 700), ("d", 9, 700), ("c", 9, 750)],
}


@pytest.fixture
def settle_feed(spark):
    return decode_feed(feed(spark, settle_changes(SETTLE_SPEC)))


def _amounts(rows):
    return {r.id: r.amount for r in settlement.live(rows).collect()}


def test_settlement_replace(settle_feed):
    assert _amounts(settlement.settlement_replace(settle_feed).rows) == {
        "s1": 150, "s2": 200, "s3": 300, "s4": 450, "s7": 750}


def test_settlement_mirror(settle_feed):
    assert _amounts(settlement.settlement_mirror(settle_feed).rows) == {
        "s1": 150, "s4": 450, " ": 600, "s7": 750}


def test_settlement_replace_columns(spark):
    row = settle_row("a", 9, 5, acct_circle="　", remark=" keep ")
    d = decode_feed(feed(spark, [envelope("shop", "settle_profit", "c", after=row, pos=5)]))
    r = settlement.live(settlement.settlement_replace(d).rows).collect()[0]
    assert r.profit_time == dt.datetime(2023, 6, 5, 15, 43, 56)
    assert r.add_time == dt.datetime(2023, 6, 1, 10, 0, 0)
    assert r.acct_circle == "PG11111" and r.remark == " keep " and r.biz_type == 9
    m = settlement.live(settlement.settlement_mirror(d).rows).collect()[0]
    assert m.profit_time == dt.datetime(2023, 6, 5, 15, 43, 56, 789000) and m.acct_circle == "　"


def test_settlement_replace_quarantines_null_required_fields(spark):
    lines = [envelope("shop", "settle_profit", "c", after=settle_row("a", 9, None), pos=1),
             envelope("shop", "settle_profit", "c", after=settle_row("b", 9, 3, profit_time=None), pos=2)]
    result = settlement.settlement_replace(decode_feed(feed(spark, lines)))
    assert result.rows.count() == 0
    assert sorted(r.id for r in result.rejects.filter("reason = 'null_required_field'").collect()) == ["a", "b"]


# Dimensions of the account cases.
VO = [(f"v{n}", n, f"VC{n}", f"VB{n}") for n in (1, 2, 3, 5, 6)]
PO = [("p1", 200100), ("p2", 100100)]
BP = [("b1", "C1", "O1"), ("b2", "C2", "O9"), ("b3", "C2", "O2")]

# id: (out_no, pay_order_no, user_type, biz_company_id, remark)
ACCT_CASES = {
    "a1": ("v6", None, 92, None, "R"),
    "a2": ("v1", None, 90, None, "R"),
    "a3": ("v5", None, 1, None, "R"),
    "a4": ("v3", None, 92, None, "R"),
    "a5": ("v2", "p1", 92, "C1", "R"),
    "a6": ("v2", "p2", 92, "C1", "R"),
    "a7": ("x", "p1", 90, "C1", "R"),
    "a8": ("x", "p1", 90, "C2", "R"),
    "a9": ("v6", "p1", 92, "C1", "R"),
    "a10": ("v6", None, 1, None, None),
    "a11": ("x", None, 92, "C1", "R"),
    "a12": ("x", "p1", 90, "C7", "R"),
}

REPLACE_EXPECTED = {
    "a1": (10, "VC6", None, "R"), "a2": (11, None, "VB1", "T"), "a3": (12, None, None, "T"),
    "a4": (None, None, None, "R"), "a5": (20, "C1", None, "R"), "a7": (20, None, "O1", "R"),
    "a8": (20, None, "O9", "R"), "a9": (10, "VC6", None, "R"), "a10": (10, None, None, "T"),
    "a12": (20, None, None, "R"),
}
MIRROR_EXPECTED = {
    "a1": (10, "VC6", None, "R"), "a2": (11, None, "VB1", "T"), "a3": (12, None, None, "T"),
    "a4": (None, None, None, "R"), "a5": (20, None, None, "R"), "a7": (20, None, None, "R"),
    "a8": (20, None, None, "R"), "a9": (10, "VC6", None, "R"), "a10": (10, None, None, None),
    "a12": (20, None, None, "R"),
}


@pytest.fixture
def acct_inputs(spark):
    seq = Seq()
    lines = [envelope("ledger", "acct_profit", "c",
                      after=acct_row(i, out_no=o, pay_order_no=p, user_type=u, biz_company_id=b, remark=r),
                      **seq.next())
             for i, (o, p, u, b, r) in ACCT_CASES.items()]
    vo = spark.createDataFrame(VO, "id STRING, order_type INT, company_id STRING, brand_id STRING")
    po = spark.createDataFrame(PO, "id STRING, pay_cate INT")
    bp = spark.createDataFrame(BP, "id STRING, company_id STRING, brand_owner_id STRING")
    return decode_feed(feed(spark, lines)), vo, po, bp


def _attrs(rows):
    return {r.id: (r.biz_type, r.contribute_user_id, r.relation_brand_owner_id, r.remark)
            for r in settlement.live(rows).collect()}


def test_account_replace(acct_inputs):
    assert _attrs(account.account_replace(*acct_inputs).rows) == REPLACE_EXPECTED


def test_account_mirror(acct_inputs):
    assert _attrs(account.account_mirror(*acct_inputs).rows) == MIRROR_EXPECTED


def test_account_mirror_corrected_fills_physical_attribution(acct_inputs):
    got = _attrs(account.account_mirror(*acct_inputs, corrected=True).rows)
    assert got["a5"] == (20, "C1", None, "R")
    assert got["a7"] == (20, None, "O1", "R") and got["a8"] == (20, None, "O9", "R")
    assert got["a9"] == (10, "VC6", None, "R")


def test_account_replace_null_text_and_add_time(acct_inputs, spark):
    rows = {r.id: r for r in settlement.live(account.account_replace(*acct_inputs).rows).collect()}
    assert rows["a1"].add_time == rows["a1"].profit_time == dt.datetime(2023, 6, 10, 8, 0, 0)
    fixed = {r.id: r for r in settlement.live(account.account_replace(*acct_inputs, corrected=True).rows).collect()}
    assert fixed["a1"].add_time == dt.datetime(2023, 6, 6, 0, 0, 0)


def test_account_replace_rejects_and_null_strings(spark, acct_inputs):
    _, vo, po, bp = acct_inputs
    lines = [
        envelope("ledger", "acct_profit", "c", after=acct_row("n1", out_no="v6", profit_state=None), pos=1),
        envelope("ledger", "acct_profit", "c", after=acct_row("n2", out_no="v6", user_type=None), pos=2),
        envelope("ledger", "acct_profit", "c", after=acct_row("n3", out_no="v6", profit_time=None), pos=3),
        envelope("ledger", "acct_profit", "c",
                 after=acct_row("n4", out_no="v3", user_type=None, from_user_id=None, remark=None, title=None), pos=4),
        # A remark with a quote is passed through as it is.
        envelope("ledger", "acct_profit", "c", after=acct_row("n5", out_no="v6", remark="it's"), pos=5),
    ]
    result = account.account_replace(decode_feed(feed(spark, lines)), vo, po, bp)
    reasons = {r.id: r.reason for r in result.rejects.filter("id IS NOT NULL").collect()}
    assert reasons == {"n1": "null_profit_state", "n2": "null_user_type", "n3": "null_profit_time"}
    rows = {r.id: r for r in settlement.live(result.rows).collect()}
    assert rows["n4"].from_user_id == "null" and rows["n4"].remark == "null"
    assert rows["n5"].remark == "it's"


def test_mirror_cutoff_is_inclusive_to_the_millisecond(spark, acct_inputs):
    from feedkit import ms

    _, vo, po, bp = acct_inputs
    lines = [
        envelope("ledger", "acct_profit", "c", after=acct_row("t1", out_no="v6", add_time=ms("2023-06-05 15:43:56")), pos=1),
        envelope("ledger", "acct_profit", "c",
                 after=acct_row("t2", out_no="v6", add_time=ms("2023-06-05 15:43:55.999")), pos=2),
        envelope("ledger", "acct_profit", "c", after=acct_row("t3", out_no="v6", add_time=None), pos=3),
    ]
    rows = settlement.live(account.account_mirror(decode_feed(feed(spark, lines)), vo, po, bp).rows).collect()
    assert [r.id for r in rows] == ["t1"]
