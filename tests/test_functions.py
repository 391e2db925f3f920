import datetime as dt

from pyspark.sql import functions as F

from ledgertide.functions.decode import int_from_text, timestamp_from_text, unreadable
from ledgertide.functions.export import rows_to_json
from ledgertide.functions.text import blank_default, blank_to_null, is_blank, null_as_text
from ledgertide.functions.time import format_seconds, truncate_to_second
from pyspark.sql import types as T


def test_blank_follows_java_whitespace(spark):
    values = [None, "", " ", "\t", "\u3000", "\n\r\x0b\x0c", "\u00a0", " x ", "x", "\u2007", "\u2028", "\x1c"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    got = dict(df.select("i", is_blank(F.col("v")).alias("b")).collect())
    expected = [True, True, True, True, True, True, False, False, False, False, True, True]
    assert [got[i] for i in range(len(values))] == expected


def test_blank_default_and_to_null_keep_text_exactly(spark):
    df = spark.createDataFrame([(" PG1 ",), ("\t",), (None,), (" ",)], "v STRING")
    rows = df.select(blank_default(F.col("v"), "PG11111").alias("d"), blank_to_null(F.col("v")).alias("n")).collect()
    assert [tuple(r) for r in rows] == [(" PG1 ", " PG1 "), ("PG11111", None), ("PG11111", None), (" ", " ")]


def test_null_as_text(spark):
    df = spark.createDataFrame([("a",), (None,)], "v STRING")
    assert [r[0] for r in df.select(null_as_text(F.col("v"))).collect()] == ["a", "null"]


def test_int_from_json_text(spark):
    # Text forms of JSON leaves: numbers arrive as their literal text.
    values = ["9", "-12", "007", "x", "12o", "12.5", "true", "2147483648", " 9", None, "one"]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    rows = df.select(int_from_text("v"), unreadable("v", T.IntegerType())).collect()
    assert [tuple(r) for r in rows] == [
        (9, False), (-12, False), (7, False), (None, True), (None, True), (None, True), (None, True),
        (None, True), (None, True), (None, False), (None, True),
    ]


def test_timestamps_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("1685979836789",), ("2023-06-05 15:43:56",), ("-1500",), ("2023-13-01 00:00:00",),
                                ("x",), (None,)], "v STRING")
    expected = [
        (dt.datetime(2023, 6, 5, 15, 43, 56, 789000), dt.datetime(2023, 6, 5, 15, 43, 56), "2023-06-05 15:43:56"),
        (dt.datetime(2023, 6, 5, 15, 43, 56), dt.datetime(2023, 6, 5, 15, 43, 56), "2023-06-05 15:43:56"),
        (dt.datetime(1969, 12, 31, 23, 59, 58, 500000), dt.datetime(1969, 12, 31, 23, 59, 58), "1969-12-31 23:59:58"),
        (None, None, None), (None, None, None), (None, None, None),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Shanghai", "Pacific/Chatham"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            t = timestamp_from_text("v")
            got = [tuple(r) for r in df.select(t, truncate_to_second(t), format_seconds(t)).collect()]
            assert got == expected, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rows_to_json_round_trips_text(spark):
    import json

    # Made-up row with quotes, a backslash, a new line, CJK and an emoji.
    schema = "id STRING, amount INT, profit_time TIMESTAMP_NTZ, remark STRING"
    df = spark.createDataFrame([("1", 5, dt.datetime(2023, 6, 5, 15, 43, 56), 'say "hi" \\ 退款\n😀'),
                                ("2", None, None, None)], schema)
    out = dict(rows_to_json(df, ["id", "amount", "profit_time", "remark"]).collect())
    assert json.loads(out["1"]) == {"id": "1", "amount": "5", "profit_time": "2023-06-05 15:43:56",
                                    "remark": 'say "hi" \\ 退款\n😀'}
    assert json.loads(out["2"]) == {"id": "2"}
