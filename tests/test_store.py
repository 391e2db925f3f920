import contextlib
import io
import os

from ledgertide import jobs
from ledgertide.plans import account, settlement
from ledgertide.sources.store import read_decoded, store_decoded


def test_flows_on_the_store_equal_flows_on_the_feed(spark, varied_dir, scratch):
    base = varied_dir
    decoded = jobs.decoded_feed(spark, base)
    store_decoded(decoded, f"{scratch}/store")
    stored = read_decoded(spark, f"{scratch}/store", decoded.columns)
    vo, po, bp = jobs.dimensions(spark, base)
    for flow in [settlement.settlement_replace, settlement.settlement_mirror,
                 lambda d: account.account_replace(d, vo, po, bp), lambda d: account.account_mirror(d, vo, po, bp)]:
        a, b = flow(decoded), flow(stored)
        assert sorted(map(tuple, a.rows.collect())) == sorted(map(tuple, b.rows.collect()))
        assert sorted(map(tuple, a.rejects.collect())) == sorted(map(tuple, b.rejects.collect()))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        settlement.settlement_mirror(stored).rows.explain(mode="formatted")
    assert "PartitionFilters" in out.getvalue() and "source_table" in out.getvalue()
