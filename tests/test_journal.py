"""Deliveries to the journal appear whole or not at all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgertide.operators.journal import deliver, read_journal

SCHEMA = "id string, at timestamp_ntz, text string"


def test_a_failed_delivery_leaves_nothing_and_a_good_one_everything_once(spark, scratch):
    texts = ["", None, "null", 'a "quote" \\ and\nlines', "日本語 🙂", "\t"]
    rows = spark.createDataFrame([(str(i), dt.datetime(2023, 6, 5, 1, 2, 3, 456000), t) for i, t in enumerate(texts)], SCHEMA)
    rows = rows.repartition(3)
    folder = f"{scratch}/journal"
    assert read_journal(spark, folder, rows.schema).count() == 0
    broken = rows.withColumn("text", F.when(F.col("id") == "5", F.raise_error(F.lit("made to fail"))).otherwise(F.col("text")))
    with pytest.raises(Exception, match="made to fail"):
        deliver(broken, folder)
    assert read_journal(spark, folder, rows.schema).count() == 0
    deliver(rows, folder)
    assert sorted(read_journal(spark, folder, rows.schema).collect()) == sorted(rows.collect())
    deliver(rows.where("id = '1'"), folder)
    assert read_journal(spark, folder, rows.schema).count() == len(texts) + 1
    deliver(rows.where("false"), f"{scratch}/none")
    assert read_journal(spark, f"{scratch}/none", rows.schema).count() == 0
