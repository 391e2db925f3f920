"""Streams over a small landed feed equal the batch flows, across stops and failures."""

import os

import pytest
from pyspark.sql import functions as F

from ledgertide.operators.sinks import KeyedTarget
from ledgertide.plans import account, settlement
from ledgertide.schemas import PROFIT_RECORD
from ledgertide.sources.feed import decode_feed
from ledgertide.streaming import jobs as sj
from ledgertide.streaming.runner import apply_batch, feed_stream, run_until_done, start_sync

from feedkit import Seq, acct_row, envelope, feed, settle_row
from test_flows import ACCT_CASES, BP, PO, VO

AVAILABLE_NOW = {"availableNow": True}


def _settle_lines():
    seq = Seq()
    lines = []
    for k in range(12):
        pos = seq.next()
        lines.append(envelope("shop", "settle_profit", "c", after=settle_row(f"s{k}", 9 if k % 3 else 8, k), **pos))
    for k in range(0, 12, 2):
        lines.append(envelope("shop", "settle_profit", "u", after=settle_row(f"s{k}", 9, 100 + k), **seq.next()))
    for k in range(0, 12, 4):
        lines.append(envelope("shop", "settle_profit", "d", before=settle_row(f"s{k}", 9, 100 + k), **seq.next()))
    # Late delivery: the first change of s1 arrives again after everything else.
    lines.append(lines[1])
    # A made-up broken line.
    lines.append("{bad")
    return lines


def _land(spark, lines, folder, chunks):
    df = feed(spark, lines).withColumn("captured_at", F.current_timestamp())
    staged = f"{folder}/staged"
    df.repartitionByRange(chunks, "feed_offset").sortWithinPartitions("feed_offset").write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _copy(files, landing):
    import shutil

    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(landing, os.path.basename(f)))


def _state(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("policy", ["replace", "mirror"])
def test_settlement_stream_with_restarts_equals_batch(spark, scratch, policy):
    lines = _settle_lines()
    files = _land(spark, lines, scratch, 5)
    landing = f"{scratch}/landing"
    start = sj.settlement_replace_stream if policy == "replace" else sj.settlement_mirror_stream
    target = None
    for group in (files[:2], files[2:3], files[3:]):
        _copy(group, landing)
        query, target = start(spark, feed_stream(spark, landing, 1), f"{scratch}/sync", AVAILABLE_NOW)
        run_until_done(query, 300)
    batch_fn = settlement.settlement_replace if policy == "replace" else settlement.settlement_mirror
    expected = settlement.live(batch_fn(decode_feed(feed(spark, lines))).rows)
    assert _state(target.current()) == _state(expected)


def test_failure_between_write_and_commit_is_replayed_harmlessly(spark, scratch):
    lines = _settle_lines()
    files = _land(spark, lines, scratch, 4)
    landing = f"{scratch}/landing"
    _copy(files, landing)
    target = KeyedTarget(spark, f"{scratch}/target")
    target.initialize(spark.createDataFrame([], PROFIT_RECORD))
    calls = {"n": 0}

    def flaky(decoded):
        return settlement.settlement_replace(decoded)

    def each_then_fail(batch, batch_id):
        apply_batch(batch, batch_id, flaky, target, f"{scratch}/rejects")
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("made-up crash after the write, before the commit")

    stream = feed_stream(spark, landing, 1)
    q = (stream.writeStream.foreachBatch(each_then_fail).option("checkpointLocation", f"{scratch}/ckpt")
         .trigger(availableNow=True).start())
    with pytest.raises(Exception):
        run_until_done(q, 300)
    q2 = start_sync(feed_stream(spark, landing, 1), settlement.settlement_replace, target,
                    f"{scratch}/rejects", f"{scratch}/ckpt", AVAILABLE_NOW)
    run_until_done(q2, 300)
    expected = settlement.live(settlement.settlement_replace(decode_feed(feed(spark, lines))).rows)
    assert _state(target.current()) == _state(expected)


def test_account_streams_equal_batch(spark, scratch):
    seq = Seq()
    lines = [envelope("ledger", "acct_profit", "c",
                      after=acct_row(i, out_no=o, pay_order_no=p, user_type=u, biz_company_id=b, remark=r),
                      **seq.next()) for i, (o, p, u, b, r) in ACCT_CASES.items()]
    lines.append(envelope("ledger", "acct_profit", "d", before=acct_row("a1", out_no="v6"), **seq.next()))
    lines.append(envelope("ledger", "acct_profit", "u", after=acct_row("a2", out_no="v1", profit_state=2),
                          **seq.next()))
    vo = spark.createDataFrame(VO, "id STRING, order_type INT, company_id STRING, brand_id STRING")
    po = spark.createDataFrame(PO, "id STRING, pay_cate INT")
    bp = spark.createDataFrame(BP, "id STRING, company_id STRING, brand_owner_id STRING")
    files = _land(spark, lines, scratch, 3)
    landing = f"{scratch}/landing"
    _copy(files, landing)
    q, t = sj.account_mirror_stream(spark, feed_stream(spark, landing, 1), f"{scratch}/m", (vo, po, bp), AVAILABLE_NOW)
    run_until_done(q, 300)
    q2, t2 = sj.account_replace_stream(spark, feed_stream(spark, landing, 1), f"{scratch}/r",
                                       lambda: (vo, po, bp), AVAILABLE_NOW)
    run_until_done(q2, 300)
    decoded = decode_feed(feed(spark, lines))
    assert _state(t.current()) == _state(settlement.live(account.account_mirror(decoded, vo, po, bp).rows))
    assert _state(t2.current()) == _state(settlement.live(account.account_replace(decoded, vo, po, bp).rows))
    assert "a1" not in {r.id for r in t.current().collect()}


def test_default_trigger_runs_continuously(spark, scratch):
    lines = _settle_lines()
    files = _land(spark, lines, scratch, 2)
    landing = f"{scratch}/landing"
    _copy(files[:1], landing)
    query, target = sj.settlement_mirror_stream(spark, feed_stream(spark, landing, 1), f"{scratch}/sync")
    try:
        query.processAllAvailable()
        # A file landing while the stream runs is picked up by a later trigger.
        _copy(files[1:], landing)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = settlement.live(settlement.settlement_mirror(decode_feed(feed(spark, lines))).rows)
    assert _state(target.current()) == _state(expected)


def test_kafka_records_become_feed_lines(spark):
    from ledgertide.streaming.runner import from_kafka_records

    line = envelope("shop", "settle_profit", "c", after=settle_row("k", 9, 1), pos=5)
    # Made-up records in the shape a Kafka source returns.
    records = spark.createDataFrame(
        [(0, 7, bytearray(line.encode())), (1, 7, bytearray(line.encode()))],
        "partition INT, offset BIGINT, value BINARY")
    fed = from_kafka_records(records)
    assert sorted(r.feed_offset for r in fed.collect()) == [7, (1 << 47) + 7]
    rows = settlement.live(settlement.settlement_replace(decode_feed(fed)).rows).collect()
    assert [(r.id, r.amount) for r in rows] == [("k", 1)]


def test_lines_of_one_row_group_are_parsed_by_many_tasks(spark, scratch):
    # Made-up lines in one file of one row group, which Spark cuts into splits that are mostly empty.
    lines = [envelope("shop", "settle_profit", "c", after=settle_row(str(i), 9, 5), pos=i) for i in range(200)]
    feed(spark, lines).coalesce(1).write.parquet(f"{scratch}/landing")
    tasks = []

    def flow(decoded):
        tasks.append(decoded.select(F.spark_partition_id()).distinct().count())
        return settlement.settlement_replace(decoded)

    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    spark.conf.set(split, "512")
    try:
        target = KeyedTarget(spark, f"{scratch}/target")
        apply_batch(spark.read.parquet(f"{scratch}/landing"), 0, flow, target, f"{scratch}/rejects")
    finally:
        spark.conf.set(split, before)
    assert tasks[0] > 1
    assert target.stored().count() == 200


def test_restarted_lookups_read_what_was_prepared_once(spark, scratch):
    vo = spark.createDataFrame(VO, "id STRING, order_type INT, company_id STRING, brand_id STRING")
    po = spark.createDataFrame(PO * 2, "id STRING, pay_cate INT")
    bp = spark.createDataFrame(BP, "id STRING, company_id STRING, brand_owner_id STRING")
    first = sj.stored_sides((vo, po, bp), scratch)
    again = sj.stored_sides((vo.limit(0), po.limit(0), bp.limit(0)), scratch)
    for side, same, rows in zip(first, again, (4, 1, 2), strict=True):
        assert _state(side) == _state(same) and side.count() == rows
        assert all("/lookups-" in file for file in same.inputFiles())
