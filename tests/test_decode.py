import json

from ledgertide.schemas import SETTLE_TABLE
from ledgertide.sources.changelog import changelog, latest_per_key, readable_changes
from ledgertide.sources.feed import decode_feed

from feedkit import envelope, feed, settle_row


def _reasons(spark, lines):
    d = decode_feed(feed(spark, lines))
    return [r.line_error for r in d.orderBy("feed_offset").collect()]


def test_line_errors_take_the_first_failing_test(spark):
    good = envelope("shop", "settle_profit", "c", after=settle_row("a", 9, 1))
    obj = json.loads(good)
    # Deliberately broken lines, made up for the test.
    lines = [
        "{bad", "", "null", "[1, 2]", good[:40],
        '{"schema":{"type":"struct"},"payload":null}',
        json.dumps({**obj, "source": "text"}),
        json.dumps({**obj, "op": None}), json.dumps({**obj, "op": "t"}),
        json.dumps({**obj, "after": None}), json.dumps({**obj, "after": "text"}),
        json.dumps({**obj, "op": "d", "after": None, "before": None}),
        good,
    ]
    assert _reasons(spark, lines) == [
        "unparseable", "unparseable", "unparseable", "unparseable", "unparseable",
        "no_source", "no_source", "bad_op", "bad_op", "no_image", "no_image", "no_image", None,
    ]


def test_values_are_coerced_and_unreadable_ones_rejected(spark):
    lines = [
        envelope("shop", "settle_profit", "c", after=settle_row("a", "9", 10), pos=1),
        envelope("shop", "settle_profit", "c", after=settle_row("b", "x", 10), pos=2),
        envelope("shop", "settle_profit", "c", after=settle_row("c", 9, "12o"), pos=3),
        envelope("shop", "settle_profit", "c", after={"id": "d", "biz_type": 9}, pos=4),
    ]
    d = decode_feed(feed(spark, lines))
    rows = {r.id: r for r in readable_changes(d, SETTLE_TABLE).collect()}
    assert sorted(rows) == ["a", "d"]
    assert rows["a"].biz_type == 9 and rows["d"].amount is None


def test_raw_tab_inside_a_string_is_read(spark):
    # A made-up line with an unescaped tab as the id.
    line = envelope("shop", "settle_profit", "c", after=settle_row("TAB", 9, 1)).replace('"TAB"', '"\t"')
    d = decode_feed(feed(spark, [line]))
    assert [r.id for r in readable_changes(d, SETTLE_TABLE).collect()] == ["\t"]


def test_redelivered_copies_count_once_and_position_orders(spark):
    first = envelope("shop", "settle_profit", "c", after=settle_row("a", 9, 1), pos=10)
    second = envelope("shop", "settle_profit", "u", after=settle_row("a", 9, 2), pos=20)
    # The newer change arrives first, the older one later, and both are redelivered.
    lines = [second, first, second, first]
    d = decode_feed(feed(spark, lines))
    assert changelog(d, SETTLE_TABLE).count() == 2
    latest = latest_per_key(readable_changes(d, SETTLE_TABLE)).collect()
    assert [(r.id, r.amount) for r in latest] == [("a", 2)]


def test_other_tables_and_case_variants_are_not_captured(spark):
    row = settle_row("a", 9, 1)
    lines = [envelope(db, t, "c", after=row, pos=i) for i, (db, t) in enumerate(
        [("shop", "Settle_Profit"), ("shop_archive", "settle_profit"), ("shop", "settle_profit_log"),
         ("shop", "settle_profit")])]
    d = decode_feed(feed(spark, lines))
    assert readable_changes(d, SETTLE_TABLE).count() == 1


def test_a_line_holds_one_object_and_nothing_else(spark):
    good = envelope("shop", "settle_profit", "c", after=settle_row("a", 9, 1))
    assert _reasons(spark, [good + "garbage", good + good, good + "," + good, " " + good + " "]) == [
        "unparseable", "unparseable", "unparseable", None]


def test_numbers_end_with_the_text_and_times_have_no_digit_cap(spark):
    from ledgertide.functions.decode import int_from_text, timestamp_from_text

    values = ["9", "9\n", "1000000000000000", str(2**63), "2024-01-02 03:04:05\n"]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = df.select(int_from_text("v").alias("i"), timestamp_from_text("v").cast("string").alias("t")).collect()
    assert [r.i for r in got] == [9, None, None, None, None]
    assert got[2].t == "+33658-09-27 01:46:40" and [got[i].t for i in (1, 3, 4)] == [None] * 3


def test_only_a_single_json_object_is_a_line(spark):
    good = envelope("shop", "settle_profit", "c", after=settle_row("1", 9, 5))
    tab = good.replace('"id": "1"', '"id": "1\t"')
    arrays = good.replace('"remark": null', '"remark": "[{}] }]"')
    bad = [good + "]", good + "] more", good + " ]", good + ",0]", good + "],[" + good, good + " more", good + good, f"[{good}]",
           good.replace('"', "'"), "{'op': 'c'}", "{bad", "", "null", good[:-1]]
    found = decode_feed(feed(spark, [good, tab, arrays, f" {good}\n", *bad])).orderBy("feed_offset").collect()
    assert [r.line_error for r in found] == [None] * 4 + ["unparseable"] * len(bad)
    assert found[1].row_id == "1\t"
