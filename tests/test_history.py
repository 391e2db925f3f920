"""Versions, gaps and as-of lookups against plain loops over small invented histories."""

import random
from collections import defaultdict

import pytest
from feedkit import acct_row, envelope, feed, settle_row

from ledgertide.operators.ordered import as_of
from ledgertide.plans import history
from ledgertide.sources.feed import decode_feed

HOT = "7"


def invented_changes(seed: int, table: str = "settle_profit", row_of=settle_row, n: int = 260) -> list[dict]:
    """Made-up changes of a few ids over several binlog files; one id has most of them."""
    rng = random.Random(seed)
    rows, out = {}, []
    for i in range(n):
        id_ = HOT if rng.random() < 0.6 else str(rng.randint(1, 6))
        before = rows.get(id_)
        op = rng.choice("uuud") if before else "c"
        after = None if op == "d" else row_of(id_, **{k: v for k, v in {"biz_type": rng.choice([9, 9, 3]), "amount": i}.items()})
        if after:
            rows[id_] = after
        else:
            del rows[id_]
        out.append({"id": id_, "op": op, "after": after, "before": before, "file_no": 100 + i // 40, "pos": i, "event_ms": 1000 * (i // 3)})
    db = "shop" if table == "settle_profit" else "ledger"
    for c in out:
        c["line"] = envelope(db, table, c["op"], c["after"], c["before"], c["file_no"], c["pos"], 0, c["event_ms"])
    return out


def account(id_, biz_type, amount):
    return acct_row(id_, amount=amount, oc_profit_id=[str(amount % 9), HOT, " ", None][amount % 4])


def shuffled(spark, changes: list[dict], seed: int = 1):
    """The changes as a decoded feed, out of order and with a third of them delivered twice."""
    rng = random.Random(seed)
    lines = [c["line"] for c in changes] + [c["line"] for c in changes if rng.random() < 0.3]
    rng.shuffle(lines)
    return decode_feed(feed(spark, lines).repartition(4))


def by_id(changes: list[dict]) -> dict[str, list[dict]]:
    out = defaultdict(list)
    for c in changes:
        out[c["id"]].append(c)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_versions_hold_until_the_next_change(spark, seed):
    changes = invented_changes(seed)
    want = []
    for id_, own in by_id(changes).items():
        kept = [i for i, c in enumerate(own) if c["op"] != "d" and c["after"]["biz_type"] == 9]
        for version, i in enumerate(kept, 1):
            end = own[i + 1]["event_ms"] if i + 1 < len(own) else None
            want.append((id_, version, own[i]["event_ms"], end, own[i]["after"]["amount"]))
    got = history.settlement_history(history.settlement_versions(shuffled(spark, changes)))
    rows = got.selectExpr("id", "version", "unix_millis(valid_from)", "unix_millis(valid_to)", "amount").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def test_a_missing_change_is_found_between_its_neighbours(spark):
    changes = invented_changes(3)
    tables = ["shop.settle_profit", "ledger.acct_profit"]

    def gaps(own):
        return {(r.id, r.file_no, r.pos, r.prev_pos) for r in history.lost_changes(history.reported_and_left(shuffled(spark, own), tables)).collect()}

    assert gaps(changes) == set()
    hot = by_id(changes)[HOT]
    lost = next(i for i, c in enumerate(hot) if i and c["op"] == "u" and hot[i + 1]["op"] == "u")
    after = hot[lost + 1]
    gap = {(HOT, after["file_no"], after["pos"], hot[lost - 1]["pos"])}
    assert gaps([c for c in changes if c is not hot[lost]]) == gap
    # A field that cannot be read makes a previous row differ from every row.
    broken = dict(after, line=envelope("shop", "settle_profit", "u", after["after"], dict(after["before"], amount="12o"), after["file_no"], after["pos"]))
    assert gaps([broken if c is after else c for c in changes]) == {(HOT, after["file_no"], after["pos"], hot[lost]["pos"])}


def test_account_changes_find_the_settlement_of_their_time(spark):
    settled = invented_changes(4)
    booked = invented_changes(5, "acct_profit", account)
    want = []
    for c in booked:
        id_ = (c["after"] or {}).get("oc_profit_id")
        if not (id_ or "").strip():
            continue
        past = [s for s in settled if s["id"] == id_ and (s["file_no"], s["pos"]) <= (c["file_no"], c["pos"])]
        there = past[-1] if past and past[-1]["op"] != "d" else None
        want.append((c["id"], c["pos"], id_, there and there["pos"], there and there["after"]["amount"]))
    found = history.settlement_at_booking(as_of(history.booking_timeline(shuffled(spark, settled + booked)), "settle_id"))
    got = [(r.id, r.pos, r.settle_id, r.settle_pos, r.settle_amount) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
