import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgertide.llm.packing import pack_documents, plan_sequences
from ledgertide.llm.queries import tokenizer_json
from ledgertide.llm.token_store import document_frames, excerpt, read_document, read_token_store, write_token_store
from ledgertide.llm.wordwise import WordEncoder, library_encoder


def library(folder, name):
    tokenizer = Tokenizer.from_file(os.path.join(folder, name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_a_store_gives_back_the_ids_in_order(spark, docs, no_docs, rows, tokenizers_dir, scratch):
    encode = library(tokenizers_dir, "byte_bpe_50k.json")
    write_token_store(docs, tokenizer_json(spark, "byte_bpe_50k.json"), f"{scratch}/store")
    got = sorted(read_token_store(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    want = Counter((i, tuple(encode(t))) for i, t in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got[:-1]]]).tolist()
    write_token_store(no_docs, tokenizer_json(spark, "byte_bpe_50k.json"), f"{scratch}/none")
    assert read_token_store(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("capacity", [2048, 64])
def test_packed_pieces_fill_sequences_without_gaps(spark, docs, no_docs, rows, tokenizers_dir, capacity):
    encode = library(tokenizers_dir, "word_bpe_49k.json")
    got = pack_documents(docs, tokenizer_json(spark, "word_bpe_49k.json"), capacity).collect()
    want = Counter()
    for i, text in rows:
        ids = encode(text)
        for piece, at in enumerate(range(0, len(ids), capacity)):
            own = np.array(ids[at : at + capacity], "<u4")
            want[(i, piece, at, len(own), zlib.crc32(own.tobytes()))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == np.cumsum([0, *[n for _, n in own[:-1]]]).tolist()
        assert sum(own[-1]) <= capacity
    total = sum(r.length for r in got)
    assert len(sequences) <= 1.08 * total / capacity + 1
    assert pack_documents(no_docs, tokenizer_json(spark, "word_bpe_49k.json"), capacity).count() == 0


def test_long_pieces_share_a_sequence_in_pairs():
    assert len({sequence for _, _, sequence, _ in plan_sequences({6: 1, 4: 1, 5: 1, 3: 1, 2: 1}, 10)}) == 2
    assert plan_sequences({}, 10) == []


def test_one_document_is_read_through_its_block(spark, docs, rows, tokenizers_dir, scratch, capsys):
    encode = library(tokenizers_dir, "byte_bpe_50k.json")
    write_token_store(docs, tokenizer_json(spark, "byte_bpe_50k.json"), f"{scratch}/store")
    for doc_id in (1, 7, 202, 306):
        got = sorted(ids.tolist() for ids in read_document(spark, f"{scratch}/store", doc_id))
        assert got == sorted(encode(t) for i, t in rows if i == doc_id)
    assert read_document(spark, f"{scratch}/store", 10**9) == []
    blocks = spark.read.parquet(f"{scratch}/store/blocks")
    assert blocks.count() > 1 == blocks.where("first_id <= 306 and last_id >= 306").count()
    capsys.readouterr()
    document_frames(spark, f"{scratch}/store", 306).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(first_id,306)" in plan and "GreaterThanOrEqual(last_id,306)" in plan


def test_excerpts_come_from_all_parts_of_long_texts():
    texts = [np.arange(n, n + 20_000, dtype="<u4") for n in range(200)]
    starts = [int(np.frombuffer(excerpt(ids.tobytes()), "<u4")[0] - ids[0]) for ids in texts]
    assert min(starts) < 4_000 and max(starts) > 12_000
    assert {len(excerpt(ids.tobytes())) for ids in texts} == {16 << 10}
    assert excerpt(texts[0][:10].tobytes()) == texts[0][:10].tobytes() and excerpt(b"") == b""


def test_a_word_is_encoded_once_whatever_sign_follows():
    seen = []

    def encode(new):
        seen.extend(new)
        return [word.encode("utf-32-le") for word in new]

    texts = ["one two, two. two\nTwo; (two)", "", " two!", None]
    ids = WordEncoder(encode).ids(pa.array(texts))
    assert [own.decode("utf-32-le") for own in ids] == [text or "" for text in texts]
    assert [word for word in seen if word.startswith(" two")] == [" two"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_have_the_ids_of_the_whole_text(tokenizers_dir, name):
    # Made up for this test: signs, white space and control characters in all orders.
    signs = ["a", "é", "\u0130", "\u0301", "7", "'s", ",", "(", " ", "\n", "\t", "\0", "\x1e", "\u4e2d", "<|endoftext|>"]
    texts = [a + b + c + d for a in signs for b in signs for c in signs for d in (" the", ".", "")]
    with open(os.path.join(tokenizers_dir, name)) as file:
        own = library_encoder(file.read()).ids(pa.array(texts))
    whole = library(tokenizers_dir, name)
    assert [[*np.frombuffer(ids, "<u4").tolist(), 0] for ids in own] == [whole(text) for text in texts]
