import pandas as pd
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgertide.operators.user import (
    DbApiUpsertWriter, JsonLinesFileWriter, custom_filter, custom_filter_pandas, custom_flat_map, custom_flat_map_pandas,
    write_with,
)


def _df(spark):
    return spark.createDataFrame([(1, "a b"), (2, ""), (3, None), (4, "c")], "k INT, words STRING")


def test_column_and_pandas_filters_agree(spark):
    df = _df(spark)
    by_column = custom_filter(df, lambda d: F.length("words") > 0)
    by_pandas = custom_filter_pandas(df, lambda pdf: pdf["words"].str.len() > 0)
    assert sorted(map(tuple, by_column.collect())) == sorted(map(tuple, by_pandas.collect())) == [(1, "a b"), (4, "c")]


def test_column_and_pandas_flat_maps_agree(spark):
    df = _df(spark)
    schema = "k INT, word STRING"
    by_column = custom_flat_map(df, lambda d: F.transform(
        F.split(F.coalesce("words", F.lit("")), " "), lambda w: F.struct(F.col("k").alias("k"), w.alias("word"))))
    by_column = by_column.filter(F.col("word") != "")

    def explode(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = [(k, w) for k, ws in zip(pdf["k"], pdf["words"]) if isinstance(ws, str) for w in ws.split(" ") if w]
        return pd.DataFrame(rows, columns=["k", "word"]).astype({"k": "int32"})

    by_pandas = custom_flat_map_pandas(df, explode, schema)
    expected = [(1, "a"), (1, "b"), (4, "c")]
    assert sorted(map(tuple, by_column.collect())) == sorted(map(tuple, by_pandas.collect())) == expected


def test_row_writer_receives_every_row(spark, scratch):
    df = spark.range(0, 50, numPartitions=4).select(F.col("id").cast("string").alias("id"),
                                                      F.lit('quote " and \\ backslash').alias("remark"))
    write_with(df, lambda: JsonLinesFileWriter(f"{scratch}/out"))
    back = spark.read.schema("id STRING, remark STRING").json(f"{scratch}/out")
    assert back.count() == 50 and back.filter("remark = 'quote \" and \\\\ backslash'").count() == 50


def test_unfinished_files_are_not_read(spark, scratch):
    writer = JsonLinesFileWriter(f"file:{scratch}/out")
    writer.open(0, 0)
    writer.process(Row(id="half"))
    writer.close(RuntimeError("made-up failure of a task"))
    write_with(spark.createDataFrame([("whole",)], "id STRING"), lambda: JsonLinesFileWriter(f"file:{scratch}/out"))
    assert [r.id for r in spark.read.schema("id STRING").json(f"{scratch}/out").collect()] == ["whole"]


class RecordingConnection:
    """Stands in for a database connection and records what it is asked to do."""

    def __init__(self):
        self.calls = []

    def cursor(self):
        return self

    def executemany(self, statement, parameters):
        self.calls.append((statement, parameters))

    def commit(self):
        self.calls.append("commit")

    def close(self):
        self.calls.append("close")


def test_upsert_writer_binds_values_and_writes_the_last_row_of_a_key():
    connection = RecordingConnection()
    writer = DbApiUpsertWriter(lambda: connection, "target", ["id", "remark"])
    writer.open(0, 0)
    for id_, remark in [("a", "old"), ("b", "it's \\ quoted"), ("a", "new")]:
        writer.process(Row(id=id_, remark=remark))
    writer.close(None)
    assert connection.calls == [
        ("DELETE FROM target WHERE id = ?", [("a",), ("b",)]),
        ("INSERT INTO target (id, remark) VALUES (?, ?)", [("a", "new"), ("b", "it's \\ quoted")]),
        "commit",
        "close",
    ]
