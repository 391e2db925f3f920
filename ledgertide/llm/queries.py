"""The corpus operators applied to the whole ``documents`` and ``pages`` tables.

Each function takes (spark, base_dir), reads ``<base_dir>/<table>.parquet`` and returns one
row per document, page or piece. Tokenizer files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.llm import byte_bpe, exact_dedup, fill_middle, html_text, language_id, packing, rare_features, ranked_search
from ledgertide.llm import simhash, suffix_dedup, token_store, url_rules, word_bpe
from ledgertide.llm.storage import table
from ledgertide.session import run_dir

# What the crawl may and may not keep, by host and path.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def tokenizer_json(spark: SparkSession, name: str) -> str:
    """The text of a tokenizer's JSON file, read once on the driver."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return spark.read.text(f"file://{path}" if path.startswith("/") else path, wholetext=True).first().value


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one that stays of its equal texts."""
    return exact_dedup.exact_duplicates(table(spark, base_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, f"file://{path}" if path.startswith("/") else path)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, base_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out() -> F.Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from those that are not held out."""
    docs = table(spark, base_dir, "documents")
    model = language_id.train_language_model(docs.where(~held_out()))
    return language_id.identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and their likeness."""
    docs = table(spark, base_dir, "documents")
    compared = rare_features.compare_to_next(docs, rare_features.level_ranks(docs))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.base64("fingerprint").alias("fingerprint"),
        F.base64("edited_fingerprint").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, base_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_pages(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by written rules and by rules mined from them."""
    pages = table(spark, base_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "judged.*")


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's ids as read back from a new token store."""
    path = run_dir(spark, "token-store")
    token_store.write_token_store(
        table(spark, base_dir, "documents"), tokenizer_json(spark, "byte_bpe_50k.json"), path
    )
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    cut = suffix_dedup.remove_repeats(table(spark, base_dir, "documents").select("doc_id", "text"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select(
        "doc_id", size.alias("n_bytes"), "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document its links lead to."""
    found = simhash.near_duplicates(table(spark, base_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_json(spark, "word_bpe_49k.json"))


def word_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document in a vocabulary of words, and the text they decode to, as digests."""
    tokenizer = tokenizer_json(spark, "word_bpe_49k.json")
    decoded = word_bpe.decode_ids(word_bpe.encode_texts(table(spark, base_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search_items(table(spark, base_dir, "benchmark"), table(spark, base_dir, "documents"), k=20)


def fill_in_middle_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and the text rebuilt from that, as digests."""
    return fill_middle.fill_in_middle(table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("transformed").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_middle.restored().cast("binary"), 256).alias("restored_sha256"),
    )
