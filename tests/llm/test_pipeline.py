import corpus_pipeline


def test_stages_leave_clean_documents_and_drop_copies(spark):
    # Invented documents: clean ones, a copy, a near copy, a shared passage, no language at all.
    words = "der die das und nicht wir sind hier haus baum straße wasser himmel garten fenster blume vogel lampe tisch".split()
    clean = {i: " ".join(words[(i * k + k * k) % len(words)] + str(i) * (k % 3 == 0) for k in range(1, 90)) for i in range(1, 13)}
    shared = " ".join(f"stelle{k}" for k in range(60))
    rows = [*clean.items(), (20, clean[3].replace(" ", "\n ", 1)), (21, clean[4] + " ende"), (22, f"{clean[7][:200]}"), (30, "12 34 !?"), (31, None)]
    rows += [(40, f"eins {shared} zwei"), (41, f"{' '.join(words * 4)} {shared} vier")]
    docs = spark.createDataFrame([(i, t, "de", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {30, 31} & set(left["language"]) and set(clean) <= set(left["language"])
    assert set(left["language"]) - set(left["exact duplicates"]) == {20}
    assert 21 not in left["near duplicates"] and set(clean) <= set(left["near duplicates"])
    assert "stelle30" in left["repeated passages"][40] and "stelle30" not in left["repeated passages"][41]
    assert {i: left["repeated passages"][i] for i in clean} == clean
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(left["repeated passages"])
