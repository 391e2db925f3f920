"""Document fingerprints of improbable features.

A feature is a window of 64 bytes. Its Shannon entropy says what kind of data it holds, and
the rarer its entropy is over all windows of the corpus, the less likely it occurs in other
documents by chance. Each neighbourhood of 64 windows votes for its rarest one; windows with
enough votes, or else the most of their text, go into a chain of Bloom filters, 160 to a
filter. Two fingerprints are as alike as the bits their filters share beyond what chance
explains.

Defined results: null and empty texts have an empty fingerprint, like only other empty ones;
shorter texts than a window are one feature; equal texts have equal fingerprints; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.batches import in_parts
from ledgertide.llm.storage import partitions
from ledgertide.session import ship_package

WINDOW = 64
LEVELS = 1024  # steps of entropy between none and that of 64 different bytes
VOTES = 16
PER_FILTER, BITS, HASHES = 160, 2048, 5
# c * log2(c) for a byte that a window holds c times, as integers so that sums are exact.
TERM = np.round(np.r_[0, np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))] * (1 << 16)).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of every window of ``data``.

    Sliding a window by one byte changes two counts. ``past`` and ``ahead`` hold how often a
    byte occurs in the 63 bytes before and after it, from one comparison per distance.
    """
    n = len(data)
    past, ahead = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for distance in range(1, WINDOW):
        same = (data[distance:] == data[:-distance]).view(np.uint8)
        past[distance:] += same
        ahead[:-distance] += same
    first = int(TERM[np.bincount(data[:WINDOW])].sum())
    steps = np.diff(TERM).astype(np.int32)
    change = steps[past[WINDOW:]] - steps[ahead[: n - WINDOW]]
    total = np.r_[first, first + np.cumsum(change, dtype=np.int64)]
    return ((TERM[-1] - total) * (LEVELS - 1) // TERM[-1]).astype(np.int16)


def padded(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All non-empty texts end to end, each of a window at least; the start and stop of each."""
    parts = [(t or "").encode() for t in texts]
    parts = [p.ljust(WINDOW, b"\0") if p else p for p in parts]
    stops = np.cumsum([len(p) for p in parts], dtype=np.int64)
    return np.frombuffer(b"".join(parts), np.uint8), stops - [len(p) for p in parts], stops


def window_rows(starts: np.ndarray, stops: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The text of each of ``n`` windows, and whether the window lies within it."""
    row = np.repeat(np.arange(len(starts)), stops - starts)[:n]
    return row, np.arange(n) + WINDOW <= stops[row]


def level_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """For each entropy level its rank by how few windows of all texts have it; 0 is rarest."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for whole in batches:
            for batch in in_parts(whole, "text", 1 << 20):
                data, starts, stops = padded(batch["text"].to_pylist())
                if len(data):
                    levels = entropy_levels(data)
                    total += np.bincount(levels[window_rows(starts, stops, len(levels))[1]], minlength=LEVELS)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"level": pa.array(seen, pa.int32()), "n": pa.array(total[seen])})

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "level int, n long")
    windows = np.zeros(LEVELS, np.int64)
    for row in counted.groupBy("level").agg(F.sum("n").alias("n")).collect():  # at most LEVELS rows
        windows[row.level] = row.n
    return np.argsort(np.argsort(windows, kind="stable"), kind="stable").astype(np.int64)


def fingerprints(texts: list[str | None], ranks: np.ndarray) -> list[bytes]:
    """The chained filters of each text, 256 bytes each."""
    data, starts, stops = padded(texts)
    if not len(data):
        return [b""] * len(texts)
    levels = entropy_levels(data)
    row, inside = window_rows(starts, stops, len(levels))
    n = len(levels)
    # The rarest window of each neighbourhood, the first of equals, by a sliding minimum.
    best = np.where(inside, (ranks[levels] << 40) + np.arange(n), np.int64(2**62))
    best = np.r_[best, np.full(WINDOW - 1, 2**62)]
    for step in (1, 2, 4, 8, 16, 32):
        best = np.minimum(best[:-step], best[step:])
    votes = np.bincount(best[inside] & ((1 << 40) - 1), minlength=n)
    # A text too short for that many neighbourhoods lets its rarest windows pass. Where votes
    # scatter, as over a repeated unit, the windows with the most of them pass.
    needed = np.minimum(VOTES, np.maximum(1, (stops - starts - WINDOW + 1) // 2))
    full = np.flatnonzero(stops > starts)
    needed[full] = np.minimum(needed[full], np.maximum.reduceat(votes, starts[full]))
    chosen = np.flatnonzero(inside & (votes >= needed[row]))
    word = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    feature = np.zeros(len(chosen), np.uint64)
    with np.errstate(over="ignore"):
        for offset in range(0, WINDOW, 8):
            feature = (feature ^ word[chosen + offset]) * np.uint64(0x9E3779B97F4A7C15)
            feature ^= feature >> np.uint64(32)
    # A feature counts once per text, at its first place.
    owner = row[chosen]
    order = np.lexsort((feature, owner))
    again = (np.diff(owner[order]) == 0) & (np.diff(feature[order]) == 0)
    once = np.sort(order[np.r_[True, ~again]]) if len(order) else order
    owner, feature = owner[once], feature[once]
    per_text = np.bincount(owner, minlength=len(texts))
    filters = -(-per_text // PER_FILTER)
    first = np.cumsum(filters) - filters
    nth = np.arange(len(owner)) - (np.cumsum(per_text) - per_text)[owner]
    bits = np.zeros((int(filters.sum()), BITS), bool)
    for i in range(HASHES):
        bits[first[owner] + nth // PER_FILTER, (feature >> np.uint64(11 * i)) & np.uint64(BITS - 1)] = True
    blob, size = np.packbits(bits, axis=1).tobytes(), BITS // 8
    return [blob[size * f : size * (f + k)] for f, k in zip(first.tolist(), filters.tolist())]


def likeness(a: bytes, b: bytes) -> float:
    """0 to 1: the mean, over the shorter chain's filters, of the best match in the other.

    A match is the number of shared bits less those expected by chance, over the most possible.
    """
    if not a or not b:
        return float(a == b)
    one, two = (np.frombuffer(x, np.uint64).reshape(-1, BITS // 64) for x in sorted((a, b), key=len))
    ones, twos = np.bitwise_count(one).sum(1, dtype=float), np.bitwise_count(two).sum(1, dtype=float)
    shared = np.array([np.bitwise_count(two & row).sum(1, dtype=float) for row in one])
    most, chance = np.minimum(ones[:, None], twos), ones[:, None] * twos / BITS
    score = np.where(shared >= most, 1.0, (shared - chance) / np.maximum(most - chance, 1e-9))
    return float(np.clip(score, 0, 1).max(1).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_to_next(docs: DataFrame, ranks: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts and of their edited forms, and how alike they are.

    Texts follow each other by descending id, the first after the last; rows with a null id
    come last and rows that share an id are ordered by text. Columns: ``doc_id, n_chars,
    edited, fingerprint, edited_fingerprint, near_edited, near_next``.

    Rows travel once, to the shard of their id range. The first document of a shard goes to
    the shard before it as well, so that every document meets its next one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    place = F.coalesce("doc_id", F.lit(-(2**63)))
    count = partitions(spark)
    cuts = rows.agg(F.percentile_approx(place, [i / count for i in range(1, count)] or [0.5], 100 * count)).first()[0]
    cuts = np.unique(np.array(cuts or [0], np.int64))

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = {}
        for batch in batches:
            ids = batch["place"].to_numpy()
            shard = np.searchsorted(cuts, ids, "left")
            for s in np.unique(shard).tolist():
                top[s] = max(top.get(s, ids.min()), ids[shard == s].max())
        yield pa.record_batch({"shard": pa.array(list(top), pa.int32()), "top": pa.array(list(top.values()), pa.int64())})

    tops = rows.select(place.alias("place")).mapInArrow(largest, "shard int, top long").groupBy("shard").agg(F.max("top"))
    heads = sorted(tuple(row) for row in tops.collect())  # one row per shard
    before = {top: heads[(i + 1) % len(heads)][0] for i, (_, top) in enumerate(heads)}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in in_parts(whole, "text", 1 << 20):
                ids = pc.fill_null(batch["doc_id"], -(2**63)).to_numpy()
                own = {"doc_id": batch["doc_id"], "text": batch["text"]}
                own["print"] = pa.array(fingerprints(batch["text"].to_pylist(), ranks), pa.binary())
                guests = np.flatnonzero(np.isin(ids, list(before)))
                for guest, pick in ((False, np.arange(len(ids))), (True, guests)):
                    if len(pick):
                        shard = [before[i] for i in ids[pick].tolist()] if guest else np.searchsorted(cuts, ids, "left")
                        yield pa.record_batch(
                            {"shard": pa.array(shard, pa.int32()), "guest": pa.array([guest] * len(pick))}
                            | {name: column.take(pa.array(pick)) for name, column in own.items()}
                        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for whole in batches:
            for batch in in_parts(whole, "text", 1 << 20):
                table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
                held = table.slice(table.num_rows - 1).to_batches()[0]
                shard, guest = table["shard"].to_numpy(), np.array(table["guest"].to_pylist())
                texts, prints = table["text"].to_pylist(), table["print"].to_pylist()
                own = np.flatnonzero(~guest[:-1]).tolist()
                assert all(shard[i] == shard[i + 1] for i in own), "a shard ends with a guest"
                if not own:
                    continue
                changed = [edited(texts[i], texts[i + 1]) for i in own]
                changed_prints = fingerprints(changed, ranks)
                yield pa.record_batch(
                    {
                        "doc_id": table["doc_id"].combine_chunks().take(pa.array(own)),
                        "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                        "edited": pa.array(changed, pa.string()),
                        "fingerprint": pa.array([prints[i] for i in own], pa.binary()),
                        "edited_fingerprint": pa.array(changed_prints, pa.binary()),
                        "near_edited": pa.array([likeness(prints[i], p) for i, p in zip(own, changed_prints)]),
                        "near_next": pa.array([likeness(prints[i], prints[i + 1]) for i in own]),
                    }
                )

    return (
        rows.mapInArrow(digest, "shard int, guest boolean, doc_id long, text string, print binary")
        .repartitionById(len(cuts) + 1, "shard")
        .sortWithinPartitions("shard", "guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
        .mapInArrow(
            compare,
            "doc_id long, n_chars long, edited string, fingerprint binary, edited_fingerprint binary, "
            "near_edited double, near_next double",
        )
    )
