"""Small invented documents with nulls, ties, repeats and clashing column names."""

import random

SCHEMA = (
    "doc_id long, text string, lang string, row string, key int, run int, digest int, doc string, data string, "
    "shard int, host string, node int, repeats int, judged int"
)


def invented(n: int, seed: int = 0, words: int = 60) -> list[str]:
    """``n`` texts of made-up words; some share passages, some are near copies."""
    rng = random.Random(seed)
    known = ["".join(rng.choice("aeiourstlnéß") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    passages = [" ".join(rng.choices(known, k=14)) for _ in range(4)]
    texts = []
    for i in range(n):
        if texts and rng.random() < 0.25:
            near = rng.choice(texts).split(" ")
            near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
            continue
        text = rng.choices(known, k=rng.randint(1, words))
        text.insert(rng.randrange(len(text) + 1), rng.choice(passages) if rng.random() < 0.4 else "x")
        texts.append(" ".join(text))
    return texts


def documents() -> list[tuple[int | None, str | None]]:
    """(doc_id, text) rows, odd ones included."""
    rows: list[tuple[int | None, str | None]] = list(enumerate(invented(150), 10))
    shared = "the same long line of at least fifty bytes is found in several places here"
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "a  b\n\n c "), (5, "a b c "), (6, "1234 !? <|endoftext|>"), (7, "日本語 🙂 ÀÉ")]
    rows += [(200, shared), (201, f"x {shared} {shared}"), (202, shared), (202, shared), (202, "another text"), (None, shared), (None, None)]
    rows += [(300, "aaaa" * 60), (301, "b" + "aaaa" * 30), (302, shared[:50]), (303, shared[:49]), (304, "A B C"), (305, "a b c")]
    rows += [(306, " ".join(invented(40, seed=5)) * 20), (307, "é" * 80), (308, "é" * 80)]
    return rows


def frame(spark, rows):
    """``rows`` as a DataFrame with further columns that clash with names used inside."""
    full = [(i, t, "xx", "r", 1, 2, 3, "d", "e", 4, "h", 5, 6, 7) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)
