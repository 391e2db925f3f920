"""Packing documents into as few fixed-length sequences as possible.

How well documents fit depends on their lengths only, so the plan is made from the number
of pieces of each length - a table as long as the capacity, whatever the corpus. Pieces
above a third of the capacity can share a sequence at most in pairs: the longest takes the
longest partner that fits. Shorter pieces then go, longest first, into the smallest gap that
holds them. The plan says where the n-th piece of a length goes; Spark numbers the pieces.

Defined results: a null or empty text is its end id alone; a row with a null id, a repeated
row and a repeated id are packed like any other; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.llm.batches import in_parts
from ledgertide.llm.storage import stored
from ledgertide.llm.wordwise import library_encoder
from ledgertide.session import ship_package


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where pieces go: (length, rank, sequence, offset) rows, sorted.

    From its rank up to the next row's, the pieces of a length go to consecutive sequences,
    each at the same offset.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    placed: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, sequences)
    sequences = 0

    def put(length: int, sequence: int, number: int, free: int) -> None:
        plan.append((length, placed[length], sequence, capacity - free))
        placed[length] += number
        left[length] -= number

    third = capacity // 3
    for long in range(capacity, third, -1):
        while left[long]:
            fits = np.flatnonzero(left[third + 1 : min(long, capacity - long) + 1])
            partner = int(fits[-1]) + third + 1 if len(fits) else 0
            if partner == long and left[long] == 1:
                partner = int(fits[-2]) + third + 1 if len(fits) > 1 else 0
            number = int(left[long])
            if partner:
                number = number // 2 if partner == long else min(number, int(left[partner]))
            put(long, sequences, number, capacity)
            if partner:
                put(partner, sequences, number, capacity - long)
            gaps[capacity - long - partner].append((sequences, number))
            sequences += number
    for short in range(third, 0, -1):
        while left[short]:
            free = next((g for g in range(short, capacity + 1) if gaps.get(g)), 0)
            if not free:
                number = -(-int(left[short]) // (capacity // short))
                gaps[capacity].append((sequences, number))
                sequences += number
                continue
            first, there = gaps[free].pop()
            number = min(there, int(left[short]))
            put(short, first, number, free)
            gaps[free - short].append((first, number))
            if there > number:
                gaps[free].append((first + number, there - number))
    return sorted(plan)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 2048,
    end_id: int = 0,
    id: str = "doc_id",
    text: str = "text",
    known_words: int = 600_000,
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each text is encoded and ended with ``end_id``; only those above ``capacity`` are cut.
    Workers keep the ids of ``known_words`` words and encode texts of 7 bytes for each at a time:
    fewer take less memory and more time, with the same result.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer_json, known_words), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for whole in batches:
            for batch in in_parts(whole, "text", 7 * known_words):
                rows = []
                for row, ids in enumerate(encoder.ids(batch["text"])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        length = len(own) // 4
                        rows.append((row, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                        seen[length] += 1
                row, piece, start, length, crc, parts, nth = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row),
                        "piece": piece.cast(pa.int32()),
                        "start": start,
                        "length": length,
                        "ids_crc32": crc,
                        "part": parts,
                        "nth": nth,
                    }
                )

    columns = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    pieces = stored(
        columns.mapInArrow(
            encode, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part long, nth long"
        ),
        "packing-pieces",
    )
    # nth counts within one task; before counts the pieces of that length in earlier tasks.
    sizes = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(plan_sequences(counts, capacity) or [(0, 0, 0, 0)], np.int64)
    shared = spark.sparkContext.broadcast(plan)  # grows with the capacity, not with the corpus

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        keys = (plan[:, 0] << 44) + plan[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            row = np.searchsorted(keys, (batch["length"].to_numpy() << 44) + rank, "right") - 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch(
                {n: batch[n] for n in names}
                | {"sequence_id": pa.array(plan[row, 2] + rank - plan[row, 1]), "offset": pa.array(plan[row, 3])}
            )

    ranked = pieces.join(sizes.select("length", "part", before.alias("before")), ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")
    )
    return ranked.mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
