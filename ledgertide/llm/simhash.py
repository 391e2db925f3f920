"""Near-duplicates by SimHash fingerprints and BK-trees.

Fingerprints within the radius agree in some of their blocks of bits, so each fingerprint
goes to one shard for every choice of agreeing blocks. A shard's BK-tree keys children by
their Hamming distance to the parent; a search follows only edges within the radius of the
distance it found. Trees travel to the tasks by shuffle: together they grow with the corpus.
A shard reports each fingerprint with the first of its group, never all pairs.

Defined results: null and empty texts and texts of white space have fingerprint zero and are
linked like any other; a row with a null id takes its group's smallest id but is never it;
an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.components import connected_components
from ledgertide.llm.storage import partitions, stored
from ledgertide.session import ship_package

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> bytes:
    """The 64 majority bits of the XXH64 hashes of all word shingles, big-endian."""
    words = (text or "").encode().lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    stops = ends[shingle - 1 :].tolist() or [len(joined)]
    starts = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 14):
        some = zip(starts[i : i + (1 << 14)], stops[i : i + (1 << 14)])
        hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in some]), np.uint8)
        ones += np.unpackbits(hashes).reshape(-1, 64).sum(0, dtype=np.int64)
    return np.packbits(2 * ones > len(starts)).tobytes()


def with_fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed 64-bit integer, of every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = b"".join([fingerprint(t.as_py(), shingle) for t in batch["text"]])
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(np.frombuffer(bits, ">i8").astype(np.int64))})

    columns = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def bk_groups(points: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct ``points`` the first one that links of ``radius`` lead to."""
    label, points = np.arange(len(points)), points.view(np.uint64)

    def tree(own: np.ndarray) -> tuple[int, dict]:
        """The first point and, by distance to it, the points below each edge."""
        apart = np.bitwise_count(points[own[1:]] ^ points[own[0]])
        return int(own[0]), {int(d): own[1:][apart == d] for d in np.unique(apart)}

    # Each entry is a subtree, not yet unfolded, and the points searching in it.
    todo = [(label.copy(), label.copy())]
    while todo:
        own, queries = todo.pop()
        root, children = tree(own)
        apart = np.bitwise_count(points[queries] ^ points[root]).astype(np.int16)
        near = np.unique(label[queries[apart <= radius]])
        if len(near) > 1:
            label[np.isin(label, near)] = near[0]
        for distance, below in children.items():
            follow = queries[np.abs(apart - distance) <= radius]
            if len(follow):
                todo.append((below, follow))
    return label


def near_links(prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``radius`` bits, and no others.

    ``prints`` has distinct values in ``fingerprint``. Of ``blocks`` blocks at least
    ``blocks - radius`` agree; more blocks give more but smaller shards.
    """
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(bounds, bounds[1:])]
    signed = [sum(c) - (1 << 64) * (sum(c) >> 63) for c in itertools.combinations(masks, blocks - radius)]
    shards = prints.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "agreed")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("choice", "agreed", "fingerprint")], 1)
                held = np.concatenate([held, new])
            if not len(held):
                continue
            edges = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(1)) + 1
            # The last shard may go on in the next batch.
            edges = np.array([0, *edges, *([len(held)] if batch is None else [])])
            rows = []
            for start in np.flatnonzero(np.diff(edges) > 1):
                own = held[edges[start] : edges[start + 1], 2]
                first = bk_groups(own, radius)
                rows.append(np.stack([own, own[first]], 1)[first != np.arange(len(own))])
            held = held[edges[-1] :]
            if rows:
                a, b = np.concatenate(rows).T
                yield pa.record_batch({"a": pa.array(a.copy()), "b": pa.array(b.copy())})

    return (
        shards.repartition(partitions(prints.sparkSession), "choice", "agreed")
        .sortWithinPartitions("choice", "agreed", "fingerprint")
        .mapInArrow(link, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id its links lead to."""
    rows = stored(with_fingerprints(docs, id, text, shingle), "simhash-fingerprints")
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = connected_components(near_links(firsts.select("fingerprint"), radius))
    groups = firsts.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = stored(groups, "simhash-groups")
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(groups.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with all its columns and, of each linked group, the rows of the smallest id.

    Rows with a null id stay.
    """
    found = near_duplicates(docs, id, text, shingle, radius).where("doc_id is not null")
    dropped = found.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays"))
    dropped = stored(dropped.where("not stays").select(F.col("doc_id").alias("dropped_id")), "simhash-dropped")
    return docs.join(dropped, docs[id] == dropped["dropped_id"], "left_anti")
