"""Token ids on disk: one zstandard frame per document, with a shared dictionary.

Short documents compress badly alone, so a dictionary is trained on serialised id arrays
and every frame uses it. A store is a Parquet folder of blocks in ascending id order; each
block holds its documents' frames end to end, the offset of each, their lengths in tokens
and the hash of the dictionary. One document is read by picking its block by id range and
its frame by offset. Parquet carries the blocks, so a store can lie wherever Spark writes.

Defined results: a null text counts as empty and still gets its end id; rows with a null id
come first; rows that repeat an id are all stored; an empty table gives an empty store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgertide.llm.batches import in_parts
from ledgertide.llm.storage import partitions
from ledgertide.llm.wordwise import library_encoder
from ledgertide.session import ship_package

BLOCK = (
    "shard int, block int, first_id long, last_id long, dictionary_hash string, doc_ids array<long>, n_tokens array<long>, "
    "offsets array<long>, frames binary"
)
BLOCK_BYTES = 4 << 20
EXCERPT_BYTES = 16 << 10


def excerpt(ids: bytes) -> bytes:
    """At most 16 KB of a text's ids, from a place given by their hash, so that all parts of texts are met."""
    start = 4 * (xxhash.xxh3_64_intdigest(ids) % (max(0, len(ids) - EXCERPT_BYTES) // 4 + 1))
    return ids[start : start + EXCERPT_BYTES]


def train_dictionary(docs: DataFrame, tokenizer_json: str, samples: int = 2000, size: int = 64 << 10) -> bytes:
    """A dictionary from the ids of up to ``samples`` texts, picked by a hash of ``doc_id``, at most 16 KB each."""

    def serialised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_json)
        for batch in batches:
            yield pa.record_batch({"ids": pa.array([excerpt(own) for own in encoder.ids(batch["text"])], pa.binary())})

    one_in = docs.count() // samples + 1
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).limit(samples).select("text")
    arrays = [bytes(row.ids) for row in chosen.mapInArrow(serialised, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: their content is the dictionary
        return b"".join(arrays)[:size]


def write_token_store(
    docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0, id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the ids to a new store at ``path``."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    dictionary = train_dictionary(docs, tokenizer_json)
    digest = xxhash.xxh3_128_hexdigest(dictionary)
    spark.createDataFrame([(digest, dictionary)], "hash string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )
    shards = partitions(spark)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [0.5], 100 * shards)).first()[0]
    cuts = np.unique(np.array(cuts or [0], np.int64))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_json)
        shared = zstandard.ZstdCompressionDict(dictionary)
        zstd, end = zstandard.ZstdCompressor(level=1, dict_data=shared), np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for batch in in_parts(whole, "text"):
                ids = [own + end for own in encoder.ids(batch["text"])]
                place = pc.fill_null(batch["doc_id"], -(2**63)).to_numpy()
                yield pa.record_batch(
                    {
                        "shard": pa.array(np.searchsorted(cuts, place, "left"), pa.int32()),
                        "doc_id": batch["doc_id"],
                        "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "frame": pa.array([zstd.compress(x) for x in ids], pa.binary()),
                    }
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = None, 0
        for whole in batches:
            for batch in in_parts(whole, "frame", BLOCK_BYTES):
                own = batch["shard"].to_numpy()
                edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
                for start, stop in zip(edges, edges[1:]):
                    rows = batch.slice(start, stop - start)
                    number = number + 1 if own[start] == shard else 0
                    shard = own[start]
                    sizes = pc.binary_length(rows["frame"]).to_numpy()
                    ends = pc.min_max(rows["doc_id"])
                    yield pa.record_batch(
                        {
                            "shard": pa.array([shard], pa.int32()),
                            "block": pa.array([number], pa.int32()),
                            "first_id": pa.array([ends["min"].as_py()], pa.int64()),
                            "last_id": pa.array([ends["max"].as_py()], pa.int64()),
                            "dictionary_hash": [digest],
                            "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                            "n_tokens": pa.array([rows["n_tokens"].to_pylist()], pa.list_(pa.int64())),
                            "offsets": pa.array([np.cumsum([0, *sizes[:-1]])], pa.list_(pa.int64())),
                            "frames": pa.array([b"".join(rows["frame"].to_pylist())], pa.binary()),
                        }
                    )

    (
        docs.mapInArrow(compress, "shard int, doc_id long, n_tokens long, frame binary")
        .repartitionById(len(cuts) + 1, "shard")
        .sortWithinPartitions("shard", "doc_id")
        .mapInArrow(pack, BLOCK)
        .write.parquet(f"{path}/blocks")
    )


def stored_dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    """A store's dictionaries by their hash."""
    return {row.hash: bytes(row.content) for row in spark.read.parquet(f"{path}/dictionary").collect()}


def decompressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdDecompressor]:
    return {
        key: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        for key, content in dictionaries.items()
    }


def document_frames(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """The compressed ids of one document: ``doc_id``, ``n_tokens``, ``dictionary_hash``, ``frame``.

    The id range of each block is tested in the Parquet scan, so other blocks are not read, and
    the frame is cut out of its block by offset.
    """
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))

    def place(offset: Column, i: Column) -> Column:
        stop = F.coalesce(F.get("offsets", i + 1), F.octet_length("frames").cast("long"))
        return F.struct(
            F.get("doc_ids", i).alias("doc_id"), F.get("n_tokens", i).alias("n_tokens"),
            (offset + 1).cast("int").alias("at"), (stop - offset).cast("int").alias("size"),
        )

    own = F.filter(F.transform("offsets", place), lambda x: x["doc_id"] == doc_id)
    found = blocks.select("dictionary_hash", "frames", F.inline(own))
    return found.select("doc_id", "n_tokens", "dictionary_hash", F.substring("frames", F.col("at"), F.col("size")).alias("frame"))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, through its block and offset; one array for each row with that id."""
    readers = decompressors(stored_dictionaries(spark, path))
    rows = document_frames(spark, path, doc_id).collect()
    return [np.frombuffer(readers[r.dictionary_hash].decompress(bytes(r.frame)), "<u4") for r in rows]


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    dictionaries = stored_dictionaries(spark, path)
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    sizes = blocks.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    # One row per shard, so this order over all of them stays small.
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")
    )
    within = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    starts = sizes.withColumn("within", within).join(shards, "shard").select(
        "shard", "block", (F.col("before") + F.col("within")).alias("start")
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = decompressors(dictionaries)
        for batch in batches:
            for row in batch.to_pylist():
                frames, offsets = row["frames"], [*row["offsets"], len(row["frames"])]
                read = readers[row["dictionary_hash"]].decompress
                lengths = np.array(row["n_tokens"], np.int64)
                for i in range(0, len(lengths), 512):
                    part = lengths[i : i + 512]
                    spans = zip(offsets[i : i + len(part)], offsets[i + 1 :])
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(row["doc_ids"][i : i + len(part)], pa.int64()),
                            "start": pa.array(row["start"] + lengths[:i].sum() + np.cumsum(part) - part),
                            "n_tokens": pa.array(part),
                            "ids": pa.array([read(frames[a:b]) for a, b in spans], pa.binary()),
                        }
                    )

    return blocks.join(starts, ["shard", "block"]).mapInArrow(
        decompress, "doc_id long, start long, n_tokens long, ids binary"
    )
