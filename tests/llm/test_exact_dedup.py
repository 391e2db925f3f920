import hashlib
import re
from collections import Counter, defaultdict

from ledgertide.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_match_a_plain_grouping(docs, rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[normal(text)].append(i)
    want = Counter()
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        want.update((i, first, len(ids), sha) for i in ids)
    for fan_in in (2, 16):
        got = exact_duplicates(docs, fan_in=fan_in).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        kept = [r for r in got if r.kept]
        assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups)
        assert all(r.doc_id == r.keep_id for r in kept)


def test_one_row_per_text_stays_with_its_columns(docs, no_docs, rows):
    left = drop_exact_duplicates(docs)
    assert left.schema == docs.schema
    texts = [normal(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({normal(t) for _, t in rows})
    assert exact_duplicates(no_docs).count() == drop_exact_duplicates(no_docs).count() == 0


def test_runs_no_python_on_executors(docs):
    plan = exact_duplicates(docs)._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
