"""From raw documents to training sequences, in stages that each read the files of the last.

Documents in no known language go, then copies, then near copies; what an earlier document
says too is cut out of later ones, and what is left is packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertide.llm import exact_dedup, language_id, packing, simhash, suffix_dedup
from ledgertide.llm.queries import held_out, tokenizer_json
from ledgertide.llm.storage import stored, table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach."""
    return language_id.keep_identified(docs, language_id.train_language_model(docs.where(~held_out())))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_enough(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def own_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 50 bytes that an earlier document has."""
    return suffix_dedup.drop_repeats(docs, depth=50)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens.

    Executors that have run the stages before have less memory left, so workers keep fewer words.
    """
    return packing.pack_documents(docs, tokenizer_json(spark, "word_bpe_49k.json"), capacity=2048, known_words=150_000)


STAGES = [
    ("language", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_enough),
    ("repeated passages", own_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
