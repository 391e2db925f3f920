import math
import re
from collections import Counter

import pytest

from ledgertide.llm import ranked_search
from ledgertide.llm.ranked_search import DocumentTree, ItemTree, search, search_items

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def best(items, rows, k):
    """All items against all documents, one score at a time."""
    docs = [(doc_id, terms(text)) for doc_id, text in rows]
    n = sum(1 for _, own in docs if own)
    total = sum(own.total() for _, own in docs)
    df = Counter(term for _, own in docs for term in own)
    weight = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) for term in df}
    found = Counter()
    for item_id, text in items:
        scored = []
        for doc_id, own in docs:
            length = 75 + 25 * own.total() * n // total
            score = sum(c * weight[t] * (10**9 * own[t] // (1000 * own[t] + 12 * length)) for t, c in terms(text).items() if t in own)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        found.update((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1))
    return found


@pytest.mark.parametrize(("k", "block_bytes"), [(20, 1 << 20), (3, 700)])
def test_every_item_gets_its_best_documents(spark, docs, no_docs, rows, monkeypatch, k, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranked_search, "CELLS", 1 << 13)  # several document trees per task
    texts = [text for _, text in rows if text][::9]
    items = [*enumerate(texts), (0, texts[1]), (None, texts[2]), (90, None), (91, ""), (92, "nowhere2"), (93, "A a B"), (93, "A a B")]
    frame = spark.createDataFrame([(*item, 1, "x") for item in items], "item_id long, text string, rank int, key string")
    got = search_items(frame, docs, k)
    assert Counter(map(tuple, got.collect())) == best(items, rows, k)
    assert search_items(frame, no_docs, k).count() == 0
    assert search_items(frame.where("false"), docs, k).count() == 0


def test_batches_below_the_weakest_score_are_passed_over(monkeypatch):
    import numpy as np

    weight = np.array([9, 8, 7, 6], np.int64)
    items = ItemTree([{t: int(weight[t])} for t in range(4)], k=2)
    scored = []
    monkeypatch.setattr(items, "keep", lambda item, s, d, keep=items.keep: (scored.extend(d), keep(item, s, d)))
    ids, term = np.arange(512), np.repeat(np.arange(4), 128)
    for impact in (900, 5):
        search(items, DocumentTree(ids, ids, term, np.full(512, impact), weight))
    assert len(scored) == 512  # none of the second tree
    assert [list(own) for own in items.docs] == [[128 * t, 128 * t + 1] for t in items.order]
