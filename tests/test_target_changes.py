"""The change output of the settlement target, applied in order, gives the target itself."""

from pyspark.sql import functions as F
from test_history import HOT, invented_changes

from feedkit import feed
from ledgertide.plans.settlement import live, settlement_mirror_changes
from ledgertide.sources.feed import decode_feed
from ledgertide.streaming.output import start_target_changes
from ledgertide.streaming.runner import feed_stream, run_until_done


def test_consumers_that_apply_the_output_hold_the_target(spark, scratch):
    lines = [c["line"] for c in invented_changes(6, n=90)]
    late = lines.pop(30)
    lines = [*lines[:50], lines[10], late, *lines[50:], lines[70]]  # one change late, two delivered again
    whole = feed(spark, lines).withColumn("captured_at", F.current_timestamp())
    for start, stop in ((0, 40), (40, 41), (41, 100)):  # the stream stops after each part and goes on
        whole.where(F.col("feed_offset").between(start, stop - 1)).write.mode("append").parquet(f"{scratch}/landing")
        run_until_done(start_target_changes(
            spark, feed_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True}))
    output = sorted(spark.read.parquet(f"{scratch}/out").collect(), key=lambda r: (r.feed_offset, r.kind == "update_after"))
    held = {}
    for r in output:
        row = r[2:]
        if r.kind in ("insert", "update_after"):
            assert r.id not in held
            held[r.id] = row
        else:
            assert held.pop(r.id) == row
    want = live(settlement_mirror_changes(decode_feed(feed(spark, lines)))).collect()
    assert sorted(held.values(), key=str) == sorted(map(tuple, want), key=str)
    assert {r.kind for r in output} == {"insert", "delete", "update_before", "update_after"}
    assert HOT in {r.id for r in output}
