import pytest
from pyspark.sql import functions as F

from ledgertide.operators.sinks import KeyedTarget
from ledgertide.schemas import PROFIT_RECORD, TARGET_COLUMNS


def _rows(spark, items):
    """Target rows from (id, amount, pos, deleted) tuples; other columns NULL."""
    data = [(i, a, 100, p, 0, d) for i, a, p, d in items]
    df = spark.createDataFrame(data, "id STRING, amount INT, file_no INT, pos BIGINT, row_no INT, _deleted BOOLEAN")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in TARGET_COLUMNS],
                     "file_no", "pos", "row_no", "_deleted")


def _state(target):
    return {r.id: r.amount for r in target.current().collect()}


def test_upserts_tombstones_and_late_changes(spark, scratch):
    t = KeyedTarget(spark, f"{scratch}/t")
    t.initialize(_rows(spark, [("p", 1, -1, False), ("q", 2, -1, False)]).drop("file_no", "pos", "row_no"))
    t.write_batch(_rows(spark, [("a", 10, 5, False), ("q", None, 5, True)]), 1)
    assert _state(t) == {"p": 1, "a": 10}
    # A late, older change never overrides a newer one or revives a deleted key.
    t.write_batch(_rows(spark, [("a", 9, 4, False), ("q", 3, 1, False)]), 2)
    assert _state(t) == {"p": 1, "a": 10}
    # A newer change re-inserts.
    t.write_batch(_rows(spark, [("q", 4, 9, False)]), 3)
    assert _state(t) == {"p": 1, "a": 10, "q": 4}


def test_reapplying_a_batch_changes_nothing(spark, scratch):
    t = KeyedTarget(spark, f"{scratch}/t")
    t.initialize(spark.createDataFrame([], PROFIT_RECORD))
    batch = _rows(spark, [("a", 1, 5, False), ("b", 2, 6, False), ("c", None, 7, True)])
    t.write_batch(batch, 1)
    first = _state(t)
    t.write_batch(batch, 1)
    t.write_batch(batch, 2)
    assert _state(t) == first == {"a": 1, "b": 2}


def test_fan_in_priority(spark, scratch):
    t = KeyedTarget(spark, f"{scratch}/t", flows=["settle", "acct"])
    t.initialize(_rows(spark, [("z", 0, -1, False)]).drop("file_no", "pos", "row_no"))
    t.write_batch(_rows(spark, [("x", 1, 5, False), ("y", None, 5, True), ("z", None, 5, True)]), 1, "settle")
    t.write_batch(_rows(spark, [("x", 2, 9, False), ("y", 3, 1, False), ("w", 4, 1, False)]), 1, "acct")
    assert _state(t) == {"x": 1, "y": 3, "w": 4}


def test_compaction_is_stable_and_writes_elsewhere(spark, scratch):
    t = KeyedTarget(spark, f"{scratch}/t")
    t.initialize(spark.createDataFrame([], PROFIT_RECORD))
    for b in range(1, 4):
        t.write_batch(_rows(spark, [(f"k{b}", b, b, False), ("k1", None, 10 + b, b == 3)]), b)
    c1 = t.compact(f"{scratch}/c1")
    c2 = c1.compact(f"{scratch}/c2")
    assert _state(t) == _state(c1) == _state(c2) == {"k2": 2, "k3": 3}
    assert c1.stored().count() == 2
    # Positions survive compaction: a late, older change still loses.
    c2.write_batch(_rows(spark, [("k2", 99, 1, False)]), 7)
    assert _state(c2) == {"k2": 2, "k3": 3}
    with pytest.raises(ValueError):
        t.compact(f"{scratch}/t/inner")


def test_a_change_delivered_again_does_not_revise_its_row(spark, scratch):
    t = KeyedTarget(spark, f"{scratch}/t")
    t.write_batch(_rows(spark, [("a", 1, 5, False)]), 0)
    t.write_batch(_rows(spark, [("a", 2, 5, False)]), 1)
    assert _state(t) == {"a": 1}


def test_writing_goes_on_after_consolidation(spark, scratch):
    t = KeyedTarget(spark, f"{scratch}/t")
    t.write_batch(_rows(spark, [("a", 1, 5, False), ("b", 2, 5, False)]), 0)
    t.write_batch(_rows(spark, [("a", None, 9, True)]), 1)
    c = t.consolidate(f"{scratch}/c")
    assert _state(t) == _state(c) == {"b": 2}
    # A new stream starts at batch 0; an older change arrives after the deletion.
    c.write_batch(_rows(spark, [("a", 7, 6, False)]), 0)
    assert _state(c) == {"b": 2}


def test_a_read_error_never_empties_a_target(spark, scratch, monkeypatch):
    from ledgertide.streaming.jobs import target_in

    t = target_in(spark, scratch)
    t.initialize(_rows(spark, [("p", 1, -1, False)]).drop("file_no", "pos", "row_no"))

    def fails(self):
        raise OSError("unreachable")

    monkeypatch.setattr(KeyedTarget, "stored", fails)
    target_in(spark, scratch)
    monkeypatch.undo()
    assert _state(target_in(spark, scratch)) == {"p": 1}
