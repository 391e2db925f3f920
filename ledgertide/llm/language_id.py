"""Language identification with string kernels.

Two texts are alike by the number of letter n-grams of one to three letters that occur in
both, however often (a blended-spectrum presence kernel, normalised by the texts' own
numbers of n-grams). A Nyström approximation compares texts to a few landmark texts only,
and kernel ridge regression fits one scorer per language on those comparisons. N-grams are
hashed to 65,536 buckets, so the scorers fold into one matrix and a batch of texts is
scored by one matrix product.

Defined results: a text that is null or has no letter gets ``und`` with score 0, and so do
all texts when nothing is labelled. Repeated rows get equal results.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.llm.wordwise import free_encoders
from ledgertide.session import ship_package

BUCKETS = 1 << 16
LIMITED_EARLY = 1000  # rows of a window up to which Spark limits it before the shuffle
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages and one column of bucket weights for each."""

    languages: list[str]
    weights: np.ndarray


@functools.cache
def letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def presence(texts: list[str | None]) -> np.ndarray:
    """A 0/1 row per text: the buckets of its letter n-grams; all 0 if it has no letter."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts, strict=True):
        codes = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
        is_letter = letters()[codes]
        if not is_letter.any():
            continue
        codes = np.where(is_letter, codes, 32).astype(np.uint32)
        gram = np.zeros(len(codes) + 1, np.uint32)
        for n in range(3):
            gram = gram[:-1] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
            row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(16)] = 1
    return out


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared n-grams of every pair of rows over the root of their own numbers."""
    return a @ b.T / np.sqrt(np.maximum(a.sum(1)[:, None] * b.sum(1), 1))


def train_language_model(
    labelled: DataFrame, examples: int = 1024, landmarks: int = 256, ridge: float = 1e-2
) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of up to ``examples`` rows, spread evenly over languages.

    Examples are the first texts of each language by hash, from 64 parts that give up to 1,000
    rows each; the first of them are landmarks.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    # Texts are dealt over parts by hash, and of each language a part gives its first rows only.
    # Spark applies that limit before it shuffles, whatever share of the rows one language has.
    part, order = Window.partitionBy("lang", "part").orderBy("hash"), Window.partitionBy("lang").orderBy("hash")
    firsts = rows.select("lang", "hash", F.pmod("hash", F.lit(64)).alias("part"))
    firsts = firsts.withColumn("turn", F.row_number().over(part)).where(F.col("turn") <= LIMITED_EARLY)
    chosen = firsts.select("lang", "hash").distinct().withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= examples)
    chosen = chosen.orderBy("turn", "hash", "lang").limit(examples)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                bits = np.packbits(presence(part["text"].to_pylist()).astype(bool), axis=1)
                yield pa.record_batch({"turn": part["turn"], "lang": part["lang"], "bits": [row.tobytes() for row in bits]})

    texts = rows.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("turn", "lang", "text")
    found = sorted(texts.mapInArrow(pack, "turn int, lang string, bits binary").collect())
    languages = sorted({row.lang for row in found})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))

    def unpacked(rows: list) -> np.ndarray:
        return np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)

    marks = unpacked(found[:landmarks])
    compared = np.concatenate([kernel(unpacked(found[i : i + 128]), marks) for i in range(0, len(found), 128)]).astype(float)
    target = np.array([[row.lang == lang for lang in languages] for row in found], float)
    gram = compared.T @ compared + ridge * kernel(marks, marks) + 1e-6 * np.eye(len(marks))
    scorers = np.linalg.solve(gram, compared.T @ target)
    return LanguageModel(languages, (marks / np.sqrt(np.maximum(marks.sum(1), 1))[:, None]).T @ scorers.astype(np.float32))


def judged(docs: DataFrame, model: LanguageModel, text: str) -> F.Column:
    """The struct of ``lang_pred`` and ``score`` (0 to 1) for the ``text`` of ``docs``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x buckets, whatever the corpus

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        free_encoders()
        names = np.array([*shared.value.languages, UNDETERMINED])
        for column in columns:
            best, scores = [], []
            for i in range(0, len(column), 64):
                grams = presence(column[i : i + 64].to_pylist())
                sizes = grams.sum(1)
                found = grams @ shared.value.weights / np.sqrt(np.maximum(sizes, 1))[:, None]
                found = np.column_stack([np.clip(found, 0, 1), np.where(sizes, -1, 2)])
                best.append(found.argmax(1))
                scores.append(np.where(best[-1] < len(names) - 1, found.max(1), 0))
            picked = np.concatenate(best) if best else np.zeros(0, int)
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.StructArray.from_arrays(
                [pa.array(names[picked].tolist(), pa.string()), pa.array(score.astype(float))], ["lang_pred", "score"]
            )

    return F.arrow_udf(predict, "lang_pred string, score double")(F.col(text))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of any such columns."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*kept, judged(docs, model, text).alias("lang_pred"))
    return found.select(*kept, "lang_pred.lang_pred", "lang_pred.score")


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.1) -> DataFrame:
    """Rows of ``docs`` whose text is in a learned language; ``min_score`` rejects all others."""
    name = "_".join(["judged", *docs.columns])  # a name that no column has
    found = docs.withColumn(name, judged(docs, model, text))
    return found.where((F.col(name)["lang_pred"] != UNDETERMINED) & (F.col(name)["score"] >= min_score)).drop(name)
