"""Properties: any split of a feed into batches, with redelivery and any arrival order,
leaves the same target as the batch flow over the whole feed."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgertide.operators.sinks import KeyedTarget
from ledgertide.plans import settlement
from ledgertide.sources.feed import decode_feed
from ledgertide.streaming.runner import apply_batch

from feedkit import envelope, feed, settle_row

OPS = st.sampled_from(["c", "u", "d"])
CHANGE = st.tuples(st.sampled_from(["a", "b", " ", "c"]), OPS, st.sampled_from([9, 8, None]),
                   st.integers(min_value=0, max_value=50))


def _lines(changes):
    lines = [envelope("shop", "settle_profit", "r", after=settle_row("a", 9, 1), file_no=100, pos=0)]
    for k, (id_, op, biz, amount) in enumerate(changes):
        row = settle_row(id_, biz, amount)
        pos = {"file_no": 101 + k // 4, "pos": 10 * (k % 4) + 5, "row": 0}
        if op == "d":
            lines.append(envelope("shop", "settle_profit", "d", before=row, **pos))
        else:
            lines.append(envelope("shop", "settle_profit", op, after=row, **pos))
    return lines


@pytest.mark.parametrize("policy", ["replace", "mirror"])
@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(changes=st.lists(CHANGE, min_size=1, max_size=10), data=st.data())
def test_batches_redelivery_and_order_do_not_matter(spark, tmp_path_factory, policy, changes, data):
    flow = settlement.settlement_replace if policy == "replace" else settlement.settlement_mirror
    lines = _lines(changes)
    copies = data.draw(st.lists(st.sampled_from(range(len(lines))), max_size=4))
    arrival = data.draw(st.permutations(list(range(len(lines))) + copies))
    cuts = sorted(data.draw(st.sets(st.integers(1, max(1, len(arrival) - 1)), max_size=3)))
    batches = [arrival[i:j] for i, j in zip([0, *cuts], [*cuts, len(arrival)]) if arrival[i:j]]

    folder = str(tmp_path_factory.mktemp("prop"))
    target = KeyedTarget(spark, f"{folder}/target")
    for batch_id, batch in enumerate(batches):
        apply_batch(feed(spark, [lines[i] for i in batch]), batch_id, flow, target, f"{folder}/rejects")
    expected = settlement.live(flow(decode_feed(feed(spark, lines))).rows)
    assert sorted(map(tuple, target.current().collect())) == sorted(map(tuple, expected.collect()))


ACCT_CHANGE = st.tuples(st.sampled_from(["a1", "a2", "a3"]), st.sampled_from(["c", "u", "d"]),
                        st.sampled_from(["v1", "v2", "v6", "x"]), st.sampled_from(["p1", "p2", None]),
                        st.sampled_from([90, 92, None]), st.sampled_from([1, 0]))


@pytest.mark.parametrize("policy", ["replace", "mirror"])
@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(changes=st.lists(ACCT_CHANGE, min_size=1, max_size=8), data=st.data())
def test_account_batches_and_order_do_not_matter(spark, tmp_path_factory, policy, changes, data):
    from ledgertide.plans import account

    from feedkit import acct_row

    vo = spark.createDataFrame([("v1", 1, "VC1", "VB1"), ("v2", 2, "VC2", "VB2"), ("v6", 6, "VC6", "VB6")],
                               "id STRING, order_type INT, company_id STRING, brand_id STRING")
    po = spark.createDataFrame([("p1", 200100), ("p2", 100100)], "id STRING, pay_cate INT")
    bp = spark.createDataFrame([("b1", "C1", "O1")], "id STRING, company_id STRING, brand_owner_id STRING")
    lines = []
    for k, (id_, op, out_no, pay, user_type, state) in enumerate(changes):
        row = acct_row(id_, out_no=out_no, pay_order_no=pay, user_type=user_type, biz_company_id="C1",
                       profit_state=state)
        pos = {"file_no": 101 + k // 3, "pos": 10 * (k % 3) + 5, "row": 0}
        lines.append(envelope("ledger", "acct_profit", op, before=row if op == "d" else None,
                              after=None if op == "d" else row, **pos))
    fn = account.account_replace if policy == "replace" else account.account_mirror

    def flow(d):
        return fn(d, vo, po, bp)

    arrival = data.draw(st.permutations(list(range(len(lines)))))
    cuts = sorted(data.draw(st.sets(st.integers(1, max(1, len(arrival) - 1)), max_size=2)))
    batches = [arrival[i:j] for i, j in zip([0, *cuts], [*cuts, len(arrival)]) if arrival[i:j]]
    folder = str(tmp_path_factory.mktemp("prop_acct"))
    target = KeyedTarget(spark, f"{folder}/target")
    for batch_id, batch in enumerate(batches):
        apply_batch(feed(spark, [lines[i] for i in batch]), batch_id, flow, target, f"{folder}/rejects")
    expected = settlement.live(flow(decode_feed(feed(spark, lines))).rows)
    assert sorted(map(tuple, target.current().collect())) == sorted(map(tuple, expected.collect()))
