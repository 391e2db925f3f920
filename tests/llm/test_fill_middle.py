import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgertide.llm.fill_middle import ChunkSummaries, chunk_ends, fill_in_middle, place_cuts, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, seed=42):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    parts = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    form = "spm" if h[3] % 100 < 80 else "psm"
    prefix, middle, suffix = parts
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), out


def test_documents_are_cut_after_the_words_that_the_hash_names(spark, docs, no_docs, rows):
    extra = [(1000 + i, text) for i, text in enumerate(["a <M> b c", "<<P", "a<S", ">b <", "é " * 900, " lead", "end \n"] * 6)]
    more = spark.createDataFrame(extra, "doc_id long, text string").withColumn("form", F.lit("x"))
    got = fill_in_middle(docs.select("doc_id", "text", F.lit("x").alias("form")).union(more)).withColumn("back", restored())
    found = got.collect()
    want = Counter(expected(*row) for row in rows + extra)
    assert Counter((r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.transformed) for r in found) == want
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert all(r.back == (r.text or "") for r in found)
    assert fill_in_middle(no_docs).count() == 0


def test_chunks_depend_on_content_and_cuts_do_not_depend_on_chunks():
    passage = " ".join(f"word{i} ünd\n" for i in range(900))
    texts = [t.encode() for t in (passage, "another start " + passage, "", " ", "x", passage)]
    ends = chunk_ends(texts)
    assert ends[0] == ends[5] and [e[-1] for e in ends] == [len(t) for t in texts]
    chunks = [{text[a:b] for a, b in zip([0, *own], own)} for text, own in zip(texts, ends)]
    assert len(chunks[0] & chunks[1]) > len(chunks[0]) - 4 > 5
    units = UNIT.findall(passage)
    for pick in range(0, len(units) + 1, 7):
        cut = len("".join(units[:pick]))
        assert place_cuts(texts[0], ends[0], ChunkSummaries(limit=2000), (pick, 0)) == (len(units), 0, cut)
