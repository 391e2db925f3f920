import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from ledgertide.llm.queries import tokenizer_json
from ledgertide.llm.word_bpe import ForcedBoundaryBpe, decode_ids, encode_texts


def test_ids_and_decoded_texts_are_those_of_the_library(spark, docs, no_docs, rows, tokenizers_dir):
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    library.encode_special_tokens = True
    rng = random.Random(3)
    letters = "abcdenorst'lé́ΣİK1²٣ \n\t　,.!-_🙂日\x00\x85"
    extra = [(i, "".join(rng.choices(letters, k=rng.randint(1, 50)))) for i in range(2000, 4000)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    model = tokenizer_json(spark, "word_bpe_49k.json")
    got = decode_ids(encode_texts(texts, model), model).collect()
    want = Counter()
    for doc_id, text in rows + extra:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded) for r in got) == want
    assert encode_texts(no_docs, model).count() == 0


def test_fragments_between_forced_boundaries_are_encoded_alone(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        bpe = ForcedBoundaryBpe(file.read(), limit=10)
    rng = random.Random(4)
    words = ["".join(rng.choices("aeinrstzqxjvw", k=rng.randint(1, 24))) for _ in range(3000)]
    symbols, word = bpe.library_symbols(words)
    fragments, _ = bpe.fragments(symbols)
    assert bpe.trusted and len(fragments) > 4000 and b"".join(fragments) == symbols.tobytes()
    assert all(np.array_equal(a, b) for a, b in zip(bpe.plain_symbols(words), (symbols, word)))
    want = [library.encode(word, add_special_tokens=False).ids for word in words]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in bpe.encode(words)] == want
