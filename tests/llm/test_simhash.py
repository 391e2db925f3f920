import random

import numpy as np
import xxhash

from ledgertide.llm.components import connected_components
from ledgertide.llm.simhash import bk_groups, drop_near_duplicates, near_duplicates


def by_hand(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, linked):
    """The smallest value reachable from each, over all pairs."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_links_match_all_pairs(docs, no_docs, rows):
    prints = [(i, by_hand(t)) for i, t in rows]
    group = roots({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = {}
    for i, p in prints:
        if i is not None:
            smallest[group[p]] = min(i, smallest.get(group[p], i))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = sorted([(i, p, smallest[group[p]]) for i, p in prints], key=key)
    got = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=key) == want
    assert len({c for *_, c in want}) < len({p for _, p in prints}) < len(rows)
    left = drop_near_duplicates(docs)
    assert left.schema == docs.schema
    assert {r.doc_id for r in left.collect()} - {None} == {i for i, _, c in want if i == c and i is not None}
    assert near_duplicates(no_docs).count() == drop_near_duplicates(no_docs).count() == 0


def test_trees_find_all_close_points():
    rng = random.Random(1)
    points = {rng.getrandbits(64)}
    while len(points) < 250:
        near = rng.choice(sorted(points))
        for _ in range(rng.randint(1, 5)):
            near ^= 1 << rng.randrange(64)
        points.add(near)
    own = np.array(sorted(points), np.uint64)
    want = roots(range(len(own)), lambda a, b: (int(own[a]) ^ int(own[b])).bit_count() <= 3)
    assert bk_groups(own.view(np.int64), 3).tolist() == [want[i] for i in range(len(own))]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 60)] + [(70, 70), (71, 72), (72, 71)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 141)} | {i: 5 for i in range(5, 60)} | {71: 71, 72: 71}
    assert sorted((r.node, r.root) for r in got) == sorted(want.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
