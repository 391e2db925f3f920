"""Byte-level BPE encoding and decoding of whole texts.

A text is split by the vocabulary's pattern. A minimal perfect hash over the vocabulary
resolves pre-tokens that are tokens themselves; the others start as linked single bytes
whose neighbours merge in rank order, taken from a heap.

Defined results: a null or empty text has no ids and decodes to no bytes; repeated rows are
encoded alike; other columns of the input are left out.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.llm.batches import in_parts
from ledgertide.llm.wordwise import WordEncoder, worker_encoder
from ledgertide.session import ship_package

# The split pattern published with the rank files; \s means Unicode's White_Space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    lines = spark.read.text(path).where("value != ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line.value.split(" ") for line in lines)}


def displaced(h, d):
    """The hash ``h`` mixed anew for displacement ``d``, below 2**63 for arrays too."""
    x = (h >> 16) + ((h & 0xFFFFFFFF) | 1) * d
    return x ^ (x >> 17)


class PerfectHash:
    """A minimal perfect hash from tokens to ranks by hashing and displacing buckets."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = list(ranks)
        self.size, self.buckets = len(tokens), len(tokens) // 4 + 1
        self.displacement = [0] * self.buckets
        self.tokens: list[bytes] = [b""] * self.size
        hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in tokens], np.uint64)
        members = [[] for _ in range(self.buckets)]
        for i, bucket in enumerate((hashes % np.uint64(self.buckets)).tolist()):
            members[bucket].append(i)
        free = np.ones(self.size, bool)
        tries = np.arange(1, 513, dtype=np.uint64)[:, None]
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            own = members[bucket]
            if len(own) < 2:
                break
            h, start = hashes[own], 0
            while True:
                slots = displaced(h, tries + np.uint64(start)) % np.uint64(self.size)
                fits = free[slots].all(axis=1)
                ordered = np.sort(slots, axis=1)
                fits &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    found = int(fits.argmax())
                    break
                start += len(tries)
            self.displacement[bucket] = start + found + 1
            free[slots[found]] = False
            for i, slot in zip(own, slots[found].tolist(), strict=True):
                self.tokens[slot] = tokens[i]
        # Buckets of one token take the slots that are left, stored as negative numbers.
        left = iter(np.flatnonzero(free).tolist())
        for bucket, own in enumerate(members):
            if len(own) == 1:
                slot = next(left)
                self.displacement[bucket] = -slot
                self.tokens[slot] = tokens[own[0]]
        self.ranks = [ranks[t] for t in self.tokens]

    def get(self, token: bytes) -> int | None:
        """The token's rank, or None if it is not in the vocabulary."""
        h = xxhash.xxh3_64_intdigest(token)
        d = self.displacement[h % self.buckets]
        slot = displaced(h, d) % self.size if d > 0 else -d
        return self.ranks[slot] if self.tokens[slot] == token else None


def merge_bytes(word: bytes, rank_of) -> list[int]:
    """Ids of ``word``: neighbours merge by lowest rank, then leftmost, until none can.

    ``end[i]`` and ``before[i]`` link the parts; a heap entry counts only while both of the
    parts it was made for still stand.
    """
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := rank_of(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, middle, stop = heapq.heappop(heap)
        if end[i] != middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := rank_of(word[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, stop, end[stop]))
        if i and (r := rank_of(word[before[i] : stop])) is not None:
            heapq.heappush(heap, (r, before[i], i, stop))
    ids, i = [], 0
    while i < n:
        ids.append(rank_of(word[i : end[i]]))
        i = end[i]
    return ids


def bpe_encoder(table: PerfectHash) -> WordEncoder:
    """This worker's encoder for the vocabulary in ``table``."""

    def build():
        import regex

        split = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        known: dict[str, bytes] = {}
        merges = dict(zip(table.tokens, table.ranks, strict=True)).get

        def one(token: str) -> bytes:
            word = token.encode()
            rank = table.get(word)
            return array("I", [rank] if rank is not None else merge_bytes(word, merges)).tobytes()

        def encode(new: list[str]) -> list[bytes]:
            if len(known) > 200_000:
                known.clear()
            out = []
            for piece in new:
                parts = split(piece)
                for token in parts:
                    if token not in known:
                        known[token] = one(token)
                out.append(b"".join([known[token] for token in parts]))
            return out

        return encode

    return worker_encoder(("byte-bpe", table.size, hash(tuple(table.tokens[:64]))), build, limit=600_000)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the token ids (array<int>) of every text."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(PerfectHash(ranks))  # as large as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe_encoder(shared.value)
        for batch in batches:
            for rows in in_parts(batch, "text"):
                ids = encoder.ids(rows["text"])
                ends = np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch({"doc_id": rows["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends), values)})

    columns = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the bytes that the ids stand for, as ``decoded``."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                rows = batch.slice(i, 512)
                decoded = [b"".join(map(token, ids.values.to_numpy().tolist())) for ids in rows["ids"]]
                yield pa.record_batch({"doc_id": rows["doc_id"], "ids": rows["ids"], "decoded": pa.array(decoded, pa.binary())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded binary")
