"""Removing strings that an earlier document has too, by a depth-limited radix sort.

All strings (windows) of ``depth`` bytes are ordered by most-significant-digit passes, and
groups that are still equal after ``depth`` bytes are exactly the repeated windows.

The first digit is a window's rarest 16-byte gram, by hash. It depends on the window's
content alone, so equal windows share it, and neighbouring windows mostly do: they travel
together as one stretch of text to the task that owns the digit. There each pass reads eight
more bytes and drops groups that hold one document only. Stretches that a smaller document
of the same input batch has as well are settled before the shuffle, so a passage in a third
of all documents sends one copy per batch. Where such a passage begins and ends, each document
has a stretch of its own with the same first digit. Digits that crowd a task are therefore
counted first, and their windows travel singly, dealt by a hash of all their bytes.

Defined results: a null text counts as empty; texts shorter than ``depth`` stay whole; rows
with a null id neither lose bytes nor take any; rows that repeat an id take none from each
other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.batches import in_parts
from ledgertide.llm.storage import partitions, stored
from ledgertide.llm.wordwise import free_encoders
from ledgertide.session import ship_package

GRAM = 16  # bytes
WINDOWS = 1 << 19  # sorted at once
SLOTS = 64  # classes of first digits that are counted, per bucket
FIELDS = {"size": np.uint16, "gram": np.uint8, "at": np.int32, "doc": np.int64, "text_key": np.int64}


def words64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one integer; ``data`` ends with spare bytes."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def first_digits(data: np.ndarray, depth: int) -> np.ndarray:
    """For each window its smallest gram hash; the low byte is the gram's position modulo 256."""
    word, n = words64(data), len(data) - 8 - GRAM + 1
    with np.errstate(over="ignore"):
        least = (word[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (word[8 : n + 8] * np.uint64(0xC2B2AE3D27D4EB4F))
        least ^= least >> np.uint64(29)
        least *= np.uint64(0xBF58476D1CE4E5B9)
    least = (least & ~np.uint64(255)) | (np.arange(n, dtype=np.uint64) & np.uint64(255))
    span, width = 1, depth - GRAM + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def slots(digit: np.ndarray, buckets: int) -> np.ndarray:
    """The class of each first digit; modulo ``buckets`` it is the digit's bucket."""
    return ((digit >> np.uint64(8)) % np.uint64(SLOTS * buckets)).astype(np.int64)


def window_hashes(data: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """A hash of all bytes of each window at ``at``."""
    word, mixed = words64(data), np.zeros(len(at), np.uint64)
    with np.errstate(over="ignore"):
        for offset in [*range(0, depth - 8, 8), depth - 8]:
            mixed = (mixed ^ word[at + offset]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
    return mixed


def merged(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans in order of row, start and stop, with those of a row that touch made one.

    Returns the index of each run's first span, the runs' starts and their stops.
    """
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] > stop[:-1])])
    return new, start[new], stop[np.r_[new[1:] - 1, len(row) - 1]]


def first_docs(stretches: list[bytes], doc: np.ndarray) -> np.ndarray:
    """The smallest document of each stretch's equals; ``doc`` ascends."""
    seen: dict[bytes, int] = {}
    return np.array([seen.setdefault(s, d) for s, d in zip(stretches, doc.tolist(), strict=True)], np.int64)


def several_docs(keys: tuple[np.ndarray, ...], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct key, and whether more than one document has the key."""
    group, several = np.zeros(len(doc), np.int64), np.zeros(len(doc), bool)
    if len(doc):
        order = np.lexsort(keys)
        edge = np.r_[True, np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)]
        first, group[order] = np.flatnonzero(edge), np.cumsum(edge) - 1
        several = (np.minimum.reduceat(doc[order], first) < np.maximum.reduceat(doc[order], first))[group]
    return group, several


def shared_stretches(data, start, stop, gram, doc, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches that may share a window with another document's, and their gram's number.

    Such a window has half of its other bytes on one side of the gram, so eight of them next
    to it are shared as well. Where the gram occurs twice in a stretch, documents may differ
    in which of the two was picked; those stretches stay without that test, and so do all
    where ``depth`` leaves fewer bytes.
    """
    word = words64(data)
    group, several = several_docs((word[gram], word[gram + 8]), doc)
    rows = np.flatnonzero(several)
    group, start, stop, gram, doc = (x[rows] for x in (group, start, stop, gram, doc))
    if depth < GRAM + 16:
        return rows, group
    keep = np.zeros(len(rows), bool)
    for at in range(int((stop - start).max(initial=0)) - GRAM + 1):
        here = np.minimum(start + at, stop - GRAM)
        keep |= (here != gram) & (word[here] == word[gram]) & (word[here + 8] == word[gram + 8])
    for near, there in ((gram - 8, gram - 8 >= start), (gram + GRAM, gram + GRAM + 8 <= stop)):
        some = np.flatnonzero(there)
        keep[some] |= several_docs((word[near[some]], group[some]), doc[some])[1]
    return rows[keep], group[keep]


def repeated_windows(data: np.ndarray, at: np.ndarray, group: np.ndarray, doc: np.ndarray, depth: int) -> np.ndarray:
    """Indexes of the windows at ``at`` that a smaller document has too.

    ``group`` numbers the windows' first digits; each pass refines it by the next eight bytes.
    """
    word, rest = words64(data), np.arange(len(at))
    for offset in [*range(0, depth - 8, 8), depth - 8]:
        digit = word[at[rest] + offset]
        order = np.lexsort((digit, group))
        digit, group, rest = digit[order], group[order], rest[order]
        edge = np.r_[True, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])][: len(rest)]
        if not len(rest):
            return rest
        first = np.flatnonzero(edge)
        least, most = np.minimum.reduceat(doc[rest], first), np.maximum.reduceat(doc[rest], first)
        group = np.cumsum(edge) - 1
        several = (least < most)[group]
        least, rest, group = least[group][several], rest[several], group[several]
    return rest[doc[rest] > least]


def whole_groups(group: np.ndarray, windows: np.ndarray) -> Iterator[np.ndarray]:
    """Indexes of ``group`` in parts of about WINDOWS windows that never part a group."""
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0][: len(order)])
    before = np.cumsum(windows[order]) - windows[order]
    cuts = first[np.flatnonzero(np.diff(before[first] // WINDOWS)) + 1]
    return (part for part in np.split(order, cuts) if len(part))


def crowded_slots(docs: DataFrame, depth: int, buckets: int) -> np.ndarray:
    """The slots with many stretches: all with half a bucket's even share, none below a quarter.

    A task reports the slots that reach a quarter of that share of its own stretches, so what
    it leaves out of a slot stays below a quarter in total.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        seen = np.zeros(SLOTS * buckets, np.int64)
        for whole in batches:
            for batch in in_parts(whole, "text", 2 << 20):
                blob = "".join(batch["text"].to_pylist()).encode() + bytes(8)
                if len(blob) >= depth + 8:
                    digit = first_digits(np.frombuffer(blob, np.uint8), depth)
                    digit = digit[np.r_[True, digit[1:] != digit[:-1]]]
                    seen += np.bincount(slots(digit, buckets), minlength=len(seen))
        many = np.flatnonzero(seen * 4 * buckets >= max(1, seen.sum()))
        yield pa.record_batch({"slot": pa.array(np.r_[-1, many]), "n": pa.array(np.r_[seen.sum(), seen[many]])})

    counted = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    # The sum of all comes first; no more than four slots a bucket can have a quarter of its share.
    most = counted.orderBy(F.desc("n"), "slot").limit(4 * buckets + 1).collect()
    return np.array([r.slot for r in most if r.slot >= 0 and r.n * 4 * buckets >= most[0].n], np.int64)


def dealt_stretches(docs: DataFrame, depth: int, buckets: int) -> DataFrame:
    """The stretches of ``docs`` packed by ``bucket``, and the spans that are settled already."""
    crowded = crowded_slots(docs, depth, buckets)
    spans = "start binary, stop binary, " + ", ".join(f"{name} binary" for name in FIELDS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = TaskContext.get().partitionId() % buckets
        for whole in batches:
            for batch in in_parts(whole, "text", 2 << 20):
                batch = batch.sort_by("doc")
                texts = [t.encode() for t in batch["text"].to_pylist()]
                blob = b"".join([*texts, bytes(8)])
                if len(blob) < depth + 8:
                    continue
                ends = np.cumsum([len(t) for t in texts])
                digit = first_digits(np.frombuffer(blob, np.uint8), depth)
                row = np.searchsorted(ends, np.arange(len(digit)), "right")
                inside = np.arange(len(digit)) + depth <= ends[np.minimum(row, len(ends) - 1)]
                change = np.r_[True, (digit[1:] != digit[:-1]) | (row[1:] != row[:-1])]
                start = np.flatnonzero(change & inside)
                # A stretch ends before the next change, or with the text's last window.
                stops = np.r_[np.flatnonzero(change)[1:], len(digit)][(np.cumsum(change) - 1)[start]]
                row = row[start]
                stop = np.minimum(stops - 1 + depth, ends[row])
                docs_of, keys, begins = batch["doc"].to_numpy(), batch["text_key"].to_numpy(), ends - [len(t) for t in texts]
                slot = slots(digit[start], buckets)
                old = firsts(blob, start, stop, docs_of[row]) < docs_of[row]
                known = [(row[old], start[old], stop[old])]
                row, start, stop, slot = (x[~old] for x in (row, start, stop, slot))
                bucket, alone = slot % buckets, np.isin(slot, crowded)
                if alone.any():
                    count = (stop - start - depth + 1)[alone]
                    at = np.repeat(start[alone], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    of = np.repeat(row[alone], count)
                    old = firsts(blob, at, at + depth, docs_of[of]) < docs_of[of]
                    known.append((of[old], at[old], at[old] + depth))
                    of, at = of[~old], at[~old]
                    dealt = (window_hashes(np.frombuffer(blob, np.uint8), at, depth) % np.uint64(buckets)).astype(np.int64)
                    parts = (row, of), (start, at), (stop, at + depth), (bucket, dealt)
                    row, start, stop, bucket = (np.r_[x[~alone], y] for x, y in parts)
                gone, a, b = (np.concatenate(x) for x in zip(*known))
                if len(gone):
                    # Rows differ even where ids repeat, so they part the spans.
                    order = np.lexsort((a, gone))
                    gone, a, b = gone[order], a[order], b[order]
                    new, a, b = merged(gone, a, b)
                    gone = gone[new]
                    yield out(own, a - begins[gone], b - begins[gone], {"doc": docs_of[gone], "text_key": keys[gone]}, [])
                order = np.argsort(bucket, kind="stable")
                row, start, stop, bucket = (x[order] for x in (row, start, stop, bucket))
                gram = (digit[start] - start.astype(np.uint64)) & np.uint64(255)
                fields = {"size": stop - start, "gram": gram, "at": start - begins[row], "doc": docs_of[row], "text_key": keys[row]}
                edges = np.flatnonzero(np.r_[True, np.diff(bucket) != 0, True]) if len(bucket) else []
                for a, b in zip(edges, edges[1:]):
                    content = [blob[i:j] for i, j in zip(start[a:b].tolist(), stop[a:b].tolist())]
                    yield out(int(bucket[a]), None, None, {n: v[a:b] for n, v in fields.items()}, content)

    def firsts(blob: bytes, start: np.ndarray, stop: np.ndarray, doc: np.ndarray) -> np.ndarray:
        return first_docs([blob[a:b] for a, b in zip(start.tolist(), stop.tolist())], doc)

    def out(bucket: int, start, stop, fields: dict, content: list[bytes]) -> pa.RecordBatch:
        pack, columns = zstandard.ZstdCompressor(3).compress, {"bucket": pa.array([bucket], pa.int32())}
        for name, values in {"start": start, "stop": stop}.items():
            columns[name] = pa.array([None if values is None else values.astype(np.int64).tobytes()], pa.binary())
        for name, kind in FIELDS.items():
            packed = pack(fields[name].astype(kind).tobytes()) if name in fields else None
            columns[name] = pa.array([packed], pa.binary())
        return pa.record_batch(columns | {"content": pa.array([pack(b"".join(content))], pa.binary())})

    return docs.select("doc", "text_key", "text").mapInArrow(cut, f"bucket int, {spans}, content binary")


def repeated_spans(docs: DataFrame, depth: int, bucket_bytes: int = 8 << 20) -> DataFrame:
    """``doc``, ``text_key``, ``start``, ``stop``: bytes of ``docs`` that an earlier one has.

    ``docs`` has ``doc`` (a long, not null), ``text`` and ``text_key``, a hash of it. A task
    holds the stretches of one bucket. There is at least one bucket for every ``bucket_bytes``
    of text, so tasks stay as small when the corpus grows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(2 * partitions(spark), size // bucket_bytes)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        unpack, held, contents = zstandard.ZstdDecompressor().decompress, {n: [] for n in FIELDS}, []
        for batch in batches:
            for line in batch.to_pylist():
                if line["start"] is not None:
                    names = {"doc": unpack, "text_key": unpack, "start": bytes, "stop": bytes}
                    yield pa.record_batch({n: pa.array(np.frombuffer(read(line[n]), np.int64)) for n, read in names.items()})
                    continue
                contents.append(unpack(line["content"]))
                for name, kind in FIELDS.items():
                    held[name].append(np.frombuffer(unpack(line[name]), kind))
        if not contents:
            return
        data = np.frombuffer(b"".join([*contents, bytes(8)]), np.uint8)
        contents.clear()
        size, gram, at, doc, key = (np.concatenate(held.pop(n)) for n in list(held))
        size = size.astype(np.int64)
        begin = np.cumsum(size) - size
        rows, group = shared_stretches(data, begin, begin + size, begin + gram, doc, depth)
        # Whole stretches that a smaller document has are settled; the others go window by window.
        order = np.argsort(doc[rows], kind="stable")
        rows, group = rows[order], group[order]
        view = memoryview(data)
        first = first_docs([bytes(view[a : a + n]) for a, n in zip(begin[rows].tolist(), size[rows].tolist())], doc[rows])
        known, rest = rows[first < doc[rows]], first == doc[rows]
        rows, group = rows[rest], group[rest]
        start, source, stop = [at[known]], [known], [at[known] + size[known]]
        for part in whole_groups(group, size[rows] - depth + 1):
            some, count = rows[part], size[rows[part]] - depth + 1
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            of = np.repeat(some, count)
            hit = repeated_windows(data, begin[of] + within, np.repeat(group[part], count), doc[of], depth)
            source.append(of[hit])
            start.append(at[of[hit]] + within[hit])
            stop.append(start[-1] + depth)
        start, source, stop = (np.concatenate(x) for x in (start, source, stop))
        if not len(source):
            return
        order = np.lexsort((start, key[source], doc[source]))
        source, start, stop = source[order], start[order], stop[order]
        same = np.cumsum(np.r_[True, (np.diff(doc[source]) != 0) | (np.diff(key[source]) != 0)])
        new, a, b = merged(same, start, stop)
        picked = source[new]
        yield pa.record_batch({"doc": pa.array(doc[picked]), "text_key": pa.array(key[picked]), "start": pa.array(a), "stop": pa.array(b)})

    return (
        dealt_stretches(docs, depth, buckets)
        .repartitionById(buckets, "bucket")
        .mapInArrow(sort, "doc long, text_key long, start long, stop long")
    )


def without_spans(text: bytes, start: np.ndarray, stop: np.ndarray, whole_characters: bool) -> tuple[bytes, int]:
    """``text`` without its spans (in order of their starts), and the number of runs removed.

    ``whole_characters`` also removes what is left of UTF-8 characters that a span cuts.
    """
    _, start, stop = merged(np.zeros(len(start)), start, np.maximum.accumulate(stop))
    start, stop = start.tolist(), stop.tolist()
    if whole_characters:
        for i in range(len(start)):
            while start[i] and text[start[i]] & 0xC0 == 0x80:
                start[i] -= 1
            while stop[i] < len(text) and text[stop[i]] & 0xC0 == 0x80:
                stop[i] += 1
    return b"".join([text[a:b] for a, b in zip([0, *stop], [*start, len(text)])]), len(start)


def _cut(docs: DataFrame, depth: int, id: str, text: str, whole_characters: bool = False) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with the struct ``repeats`` beside it."""
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(id).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"), key.alias("text_key"))
    spans = repeated_spans(rows.where("doc is not null"), depth)
    spans = spans.groupBy("doc", "text_key").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    spans = stored(spans, "repeat-spans")
    joined = docs.select(whole, F.col(id).cast("long").alias("doc"), key.alias("text_key")).join(
        spans, ["doc", "text_key"], "left"
    )

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in columns:
            start, stop = (spans.values.field(name).to_numpy() for name in ("start", "stop"))
            bounds = spans.offsets.to_numpy()
            rows = [
                (None, 0) if a == b else without_spans(text.as_py(), start[a:b], stop[a:b], whole_characters)
                for text, a, b in zip(texts, bounds, bounds[1:])
            ]
            kept, runs = zip(*rows) if rows else ((), ())
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], ["kept", "n_spans"])

    # Only texts that lose something travel to Python.
    data = F.coalesce(F.col("row")[text], F.lit("")).cast("binary")
    sent = F.when(F.col("spans").isNotNull(), data), F.coalesce("spans", F.array().cast("array<struct<start:bigint,stop:bigint>>"))
    done = joined.select("row", F.arrow_udf(cut, "kept binary, n_spans long")(*sent).alias("cut"))
    kept = F.coalesce("cut.kept", data)
    removed = (F.octet_length(data) - F.octet_length(kept)).cast("long").alias("n_removed")
    return done.select("row", F.struct(kept.alias("kept"), removed, "cut.n_spans").alias("repeats"))


def remove_repeats(docs: DataFrame, depth: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``repeats``: ``kept`` (binary), ``n_removed``, ``n_spans``.

    A byte is removed if a string of ``depth`` bytes that covers it also starts in a document
    with a smaller id. Strings are judged on the input, not on what is left of it. A column
    of that name is replaced.
    """
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != "repeats"]
    return _cut(docs, depth, id, text).select(*kept, "repeats")


def drop_repeats(docs: DataFrame, depth: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text``; a text left empty takes its row along.

    A cut can fall inside a character; what is left of such a character goes too.
    """
    cut = _cut(docs, depth, id, text, whole_characters=True)
    left = F.when(F.col("repeats.n_removed") == 0, F.col("row")[text]).otherwise(F.col("repeats.kept").cast("string"))
    columns = [left.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    return cut.where("repeats.n_removed = 0 or length(repeats.kept) > 0").select(*columns)
