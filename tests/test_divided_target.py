"""A target divided by key holds what an undivided one holds, and reads without a shuffle."""

from ledgertide.operators.sinks import KeyedTarget


def rows(spark, first, last, pos, deleted=False):
    return spark.range(first, last).selectExpr("cast(id as string) id", f"{pos} amount", "1 file_no", f"{pos}L pos", "0 row_no", f"{deleted} _deleted")


def plan(df):
    return df._jdf.queryExecution().toString()


def test_reading_shuffles_nothing_and_keys_prune_buckets(spark, scratch):
    schema = rows(spark, 0, 1, 1).select("id", "amount").schema
    plain = KeyedTarget(spark, f"{scratch}/plain", schema, flows=["a", "b"])
    divided = KeyedTarget(spark, f"{scratch}/divided", schema, flows=["a", "b"], buckets=8)
    for target in (plain, divided):
        target.initialize(rows(spark, 0, 50, 1))
        target.write_batch(rows(spark, 10, 100, 5), 1, "a")
        target.write_batch(rows(spark, 20, 30, 9, True), 2, "a")
        target.write_batch(rows(spark, 20, 30, 9, True), 2, "a")
        target.write_batch(rows(spark, 25, 27, 3), 1, "b")
    want = sorted(plain.current(with_flow=True).collect())
    assert len(want) == 92 and sorted(divided.current(with_flow=True).collect()) == want
    assert "Exchange" in plan(plain.current()) and "Exchange" not in plan(divided.current())
    assert "SelectedBucketsCount: 1 out of 8" in plan(divided.current().where("id = '5'"))
    for new in (divided.compact(f"{scratch}/compacted"), divided.consolidate(f"{scratch}/consolidated")):
        assert sorted(new.current(with_flow=True).collect()) == want
        assert "Exchange" not in plan(new.current())
