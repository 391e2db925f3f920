import math
from collections import Counter

import numpy as np

from ledgertide.llm import rare_features as rf


def test_levels_follow_the_entropy_of_each_window():
    data = np.frombuffer(("abcd" * 30 + "the quick brown fox jumps over the lazy dog 0123456789" * 3).encode(), np.uint8)
    levels = rf.entropy_levels(data)
    assert len(levels) == len(data) - rf.WINDOW + 1
    for i, level in enumerate(levels):
        counts = Counter(data[i : i + rf.WINDOW].tolist()).values()
        entropy = -sum(c / rf.WINDOW * math.log2(c / rf.WINDOW) for c in counts)
        assert abs(entropy / 6 * (rf.LEVELS - 1) - level) <= 1.01


def test_edited_texts_stay_near_and_others_do_not(docs, no_docs, rows):
    ranks = rf.level_ranks(docs)
    got = rf.compare_to_next(docs, ranks).collect()
    assert len(got) == len(rows)
    ordered = sorted((i, t or "") for i, t in rows if i is not None)[::-1]
    following = {i: ordered[(n + 1) % len(ordered)][1] for n, (i, _) in enumerate(ordered)}
    texts = Counter(i for i, _ in rows)
    prints = {}
    for r in got:
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if r.doc_id is None or texts[r.doc_id] > 1 or r.doc_id in (1, 203, 300):
            continue
        text = dict(rows)[r.doc_id] or ""
        assert r.n_chars == len(text) and r.edited == rf.edited(text, following[r.doc_id])
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint == rf.fingerprints(["before", text], ranks)[1]
    long = next(r for r in got if r.doc_id == 306)
    assert long.near_edited > 0.5 > long.near_next
    assert rf.compare_to_next(no_docs, ranks).count() == 0


def test_likeness():
    assert rf.likeness(b"", b"") == 1 and rf.likeness(b"", b"\x01" * 256) == 0
    assert rf.likeness(b"\x01" * 256, b"\x01" * 256) == 1


def test_only_empty_texts_have_an_empty_fingerprint():
    rng = np.random.default_rng(0)
    short = ["".join(rng.choice(list("abcdefgh rstuvw"), n)) for n in range(1, 200)]
    texts = ["a" * 200, "", "b" * 200, "ab" * 100, "fifteen letters" * 40, None, *short]
    prints = rf.fingerprints(texts, np.arange(rf.LEVELS))
    assert [not p for p in prints] == [not t for t in texts]
    assert len(set(prints)) == len(texts) - 1
    assert rf.likeness(prints[0], prints[2]) < 0.5 and rf.likeness(prints[0], prints[1]) == 0
    assert rf.fingerprints(["a" * 200], np.arange(rf.LEVELS)) == prints[:1]
