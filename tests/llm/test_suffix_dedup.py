import random
from collections import Counter

import numpy as np
import pytest
import zstandard

from ledgertide.llm.suffix_dedup import dealt_stretches, drop_repeats, remove_repeats
from ledgertide.session import ship_package


def by_hand(rows, depth):
    """(id, text) -> kept bytes, removed bytes and removed runs, from a table of all strings."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - depth + 1) if i is not None else ():
            window = data[at : at + depth]
            first[window] = min(i, first.get(window, i))
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - depth + 1) if i is not None else ():
            if first[data[at : at + depth]] < i:
                gone[at : at + depth] = b"\x01" * depth
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(gone)))
        out[(i, text)] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs)
    return out


@pytest.mark.parametrize("depth", [50, 24])
def test_cuts_match_a_table_of_all_strings(docs, no_docs, rows, depth):
    want = by_hand(rows, depth)
    assert sum(removed > 0 for _, removed, _ in want.values()) > 30
    got = remove_repeats(docs, depth)
    found = got.collect()
    assert len(found) == len(rows)
    for r in found:
        assert (bytes(r.repeats.kept), r.repeats.n_removed, r.repeats.n_spans) == want[(r.doc_id, r.text)], r.doc_id
    assert remove_repeats(no_docs, depth).count() == 0


def test_rows_keep_their_columns(docs, rows):
    left = drop_repeats(docs)
    assert left.schema.names == docs.schema.names
    want = {k: v[0].decode(errors="ignore") for k, v in by_hand(rows, 50).items() if v[0] or not v[1]}
    assert sorted(r.text or "" for r in left.collect()) == sorted(want[(i, t)] for i, t in rows if (i, t) in want)


def around_a_passage(n):
    """Invented texts that all have one passage, each between words of its own."""
    rng = random.Random(1)
    passage, *own = ("".join(rng.choices("abcdefghijklmnop ", k=k)) for k in [150, *[60] * (2 * n)])
    return [(i, own[2 * i] + passage + own[2 * i + 1]) for i in range(n)]


def test_a_passage_in_every_text_crowds_no_bucket(spark):
    ship_package(spark)
    docs = spark.createDataFrame([(i, t, i) for i, t in around_a_passage(2000)], "doc long, text string, text_key long")
    windows = Counter()
    for r in dealt_stretches(docs, 50, 40).where("start is null").collect():
        sizes = np.frombuffer(zstandard.ZstdDecompressor().decompress(r["size"]), np.uint16)
        windows[r.bucket] += int((sizes - 49).sum())
    assert len(windows) == 40 and max(windows.values()) < 1.6 * sum(windows.values()) / 40


def test_cuts_around_a_passage_in_every_text(spark):
    rows = around_a_passage(300)
    want = by_hand(rows, 50)
    for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect():
        assert (bytes(r.repeats.kept), r.repeats.n_removed, r.repeats.n_spans) == want[(r.doc_id, r.text)]


def test_only_characters_at_a_cut_are_trimmed(spark):
    # Invented texts; the replacement characters stand for text that was damaged before it came here.
    shared = "a line of fifty bytes and more that two texts share"
    rows = [(1, f"é{shared}\U0001f642"), (2, f"own \ufffd text è{shared}\U0001f643 and \ufffd more"), (3, f"ß{shared}é"), (4, f"é{shared}\U0001f642é")]
    # Emoji and their neighbours share three of four bytes, which belong to the repeated string.
    left = drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in left} == {1: rows[0][1], 2: "own \ufffd text è and \ufffd more", 3: "ßé", 4: "é"}
