import os
import random

import pytest
import tiktoken

from ledgertide.llm.byte_bpe import PATTERN, PerfectHash, decode_ids, encode_texts, read_ranks


@pytest.fixture(scope="module")
def ranks(spark, tokenizers_dir):
    return read_ranks(spark, "file://" + os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))


def test_the_hash_is_perfect_and_minimal(ranks):
    table = PerfectHash(ranks)
    assert sorted(table.tokens) == sorted(ranks) and all(table.get(t) == r for t, r in ranks.items())
    assert table.get(b"not a token") is None


def test_ids_equal_the_library_and_decode_to_the_text(spark, docs, no_docs, rows, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    odd = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "a", "B", "é", "'s", "12", "²", "!!", "日本", "🙂", "\x00", "\u0301"]
    mixed = [(i, "".join(rng.choices(odd, k=rng.randint(0, 12)))) for i in range(3000)]
    for frame, own in ((docs, rows), (spark.createDataFrame(mixed, "doc_id long, text string"), mixed)):
        got = decode_ids(encode_texts(frame, ranks), ranks).collect()
        texts = sorted(((i is None, i or 0), t or "") for i, t in own)
        found = sorted(((r.doc_id is None, r.doc_id or 0), bytes(r.decoded).decode(), r.ids) for r in got)
        assert [(i, t) for i, t, _ in found] == texts
        assert all(ids == library.encode_ordinary(t) for _, t, ids in found)
    assert decode_ids(encode_texts(no_docs, ranks), ranks).count() == 0
