"""The feed table replayed as a stream gives what DuckDB computes from the whole feed at once."""

import pytest

from ledgertide.oracle import oracle_queries
from ledgertide.streaming import replay

from compare import compare

REPLAYS = {
    "target_change_output": replay.target_change_output,
    "settlement_replace_stream": replay.settlement_replace_stream,
    "settlement_mirror_stream": replay.settlement_mirror_stream,
    "account_replace_stream": replay.account_replace_stream,
    "account_mirror_stream": replay.account_mirror_stream,
    "target_compaction": replay.target_compaction,
    "target_compaction_live": replay.target_compaction_live,
    "shared_target_stream": replay.shared_target_stream,
    "multi_table_stream": replay.multi_table_stream,
}


@pytest.mark.parametrize("name", sorted(REPLAYS))
def test_replay_matches_reference_sql(spark, varied_dir, name):
    ok, message = compare(REPLAYS[name](spark, varied_dir), varied_dir, oracle_queries()[name])
    assert ok, message


def test_deliveries_hold_every_line_once_and_in_order(spark, varied_dir, scratch):
    feed = spark.read.parquet(f"{varied_dir}/change_feed.parquet")
    last, seen = -1, 0
    for _ in replay.deliveries(spark, varied_dir, f"{scratch}/landing", lines_each=200):
        landed = spark.read.parquet(f"{scratch}/landing")
        assert landed.filter(f"feed_offset <= {last}").count() == seen
        last, seen = landed.agg({"feed_offset": "max"}).first()[0], landed.count()
    assert seen == feed.count()
