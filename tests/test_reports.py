import os
from collections import Counter

from ledgertide import jobs
from ledgertide.plans import account, settlement


def test_rejects_summary_counts_every_flows_rejects(spark, varied_dir):
    base = varied_dir
    got = {(r.job, r.source_table, r.reason): r.lines for r in jobs.rejects_summary(spark, base).collect()}
    decoded = jobs.decoded_feed(spark, base)
    vo, po, bp = jobs.dimensions(spark, base)
    expected = Counter()
    for job, rejects in [
        ("settlement_replace", settlement.settlement_replace(decoded).rejects),
        ("settlement_mirror", settlement.settlement_mirror(decoded).rejects),
        ("account_replace", account.account_replace(decoded, vo, po, bp).rejects),
        ("account_mirror", account.account_mirror(decoded, vo, po, bp).rejects),
    ]:
        for r in rejects.collect():
            expected[(job, r.source_table, r.reason)] += 1
    assert got == dict(expected)
    assert got[("settlement_replace", None, "unparseable")] > 0
