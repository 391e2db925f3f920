"""Fill-in-the-middle: documents rearranged so that a model learns to write what is missing.

A text is cut into prefix, middle and suffix after whole words, each taken with the white
space before it. Where the cuts lie depends on the number of words, which is counted in
chunks: a rolling hash ends chunks by their content, so passages that texts share fall into
equal chunks. A worker keeps a summary of each chunk under the chunk's own bytes - its
characters, its word ends and whether it begins and ends in white space. Sums over the
summaries place a cut in one chunk, and only that chunk is searched.

Defined results: a null text counts as empty; an empty text has no words and stays plain;
repeated rows with one id are cut alike; a row with a null id is cut as if its id were an
empty text; columns named like a result are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.batches import in_parts
from ledgertide.session import ship_package

WINDOW = 16  # bytes that decide whether a chunk ends
CHUNK_BITS = 9  # chunks have 2**9 bytes on average
WORD_END = re.compile(rb"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
SPACES = frozenset(b" \t\n\v\f\r")
MARKS = ("<P>", "<S>", "<M>")
RESULTS = ("n_units", "form", "prefix_chars", "middle_chars", "transformed")


def chunk_ends(texts: list[bytes]) -> list[list[int]]:
    """Where the chunks of each text end, the text's own end last.

    The hash of a position sums scrambled bytes of the window before it, each shifted by its
    distance. Chunks end between characters.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    stops = np.cumsum([len(text) for text in texts])
    scrambled = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    rolled, span = scrambled[data], 1
    while span < min(WINDOW, len(rolled)):
        rolled = rolled[span:] + (rolled[:-span] << np.uint32(span))
        span *= 2
    at = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + WINDOW
    at = at[at < len(data)]
    at = at[data[at] & 0xC0 != 0x80]
    row = np.searchsorted(stops, at, "right")
    begins = stops - [len(text) for text in texts]
    inside = at - begins[row] >= WINDOW
    row, at = row[inside], (at - begins[row])[inside]
    edges = np.searchsorted(row, np.arange(len(texts) + 1))
    return [[*at[a:b].tolist(), len(text)] for text, a, b in zip(texts, edges, edges[1:])]


class ChunkSummaries:
    """What is known of chunks, by content; emptied at ``limit`` bytes of chunks."""

    def __init__(self, limit: int = 64 << 20):
        self.limit, self.held = limit, 0
        self.known: dict[bytes, tuple[int, int, bool, bool]] = {}

    def of(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        """(characters, word ends inside, begins in white space, ends in white space)."""
        found = self.known.get(chunk)
        if found is None:
            first, last = chunk[0] in SPACES, chunk[-1] in SPACES
            found = len(chunk.decode()), len(chunk.split()) - (not last), first, last
            if self.held > self.limit:
                self.known.clear()
                self.held = 0
            self.known[chunk] = found
            self.held += len(chunk) + 200
        return found


def place_cuts(text: bytes, ends: list[int], summaries: ChunkSummaries, picks: tuple[int, int]) -> tuple[int, int, int]:
    """The number n of words, and the two cuts in characters, the smaller first.

    Each cut comes after ``pick % (n + 1)`` words. White space at the end of a text counts as
    one more word.
    """
    if not text:
        return 0, 0, 0
    chunks = [text[a:b] for a, b in zip([0, *ends], ends)]
    words, chars, starts = [0], [0], []
    space = True
    for chunk in chunks:
        size, inner, first, last = summaries.of(chunk)
        starts.append(first and not space)  # a word ended with the chunk before
        words.append(words[-1] + inner + starts[-1])
        chars.append(chars[-1] + size)
        space = last
    n = words[-1] + 1  # the last word, or the white space after it
    found = []
    for count in sorted(pick % (n + 1) for pick in picks):
        if count in (0, n):
            found.append(chars[-1] if count else 0)
            continue
        i = int(np.searchsorted(words, count)) - 1
        nth = count - words[i] - starts[i]
        inside = next(islice(WORD_END.finditer(chunks[i]), nth - 1, None)).start() if nth else 0
        found.append(chars[i] + len(chunks[i][:inside].decode()))
    return n, found[0], found[1]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 42,
    transformed_percent: int = 50,
    suffix_first_percent: int = 80,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``, ``transformed``.

    ``form`` is 'plain' (the text as it is), 'psm' (prefix, suffix, middle) or 'spm' (suffix,
    prefix, middle), each part after its mark. It and the cuts follow from a hash of ``seed``
    and the id alone, so every run gives the same. Texts that hold a mark stay plain.
    """
    ship_package(docs.sparkSession)

    def locate(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        summaries = ChunkSummaries()
        for column in columns:
            rows = []
            for part in in_parts(pa.record_batch(list(column), ["text", "one", "two"]), "text"):
                texts = [t.encode() for t in part["text"].to_pylist()]
                picks = zip(part["one"].to_pylist(), part["two"].to_pylist())
                rows += [place_cuts(*own, summaries, pick) for *own, pick in zip(texts, chunk_ends(texts), picks)]
            n, first, second = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(n), pa.array(first), pa.array(second)], ["n", "first", "second"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))).cast("binary"), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring("_m.digest", 1 + 8 * i, 8), 16, 10).cast("long")

    whole = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in RESULTS]
    parts = docs.select(*kept, F.struct(whole.alias("text"), digest.alias("digest")).alias("_m"))
    cuts = F.arrow_udf(locate, "n long, first long, second long")(F.col("_m.text"), number(0), number(1))
    placed = parts.select(*kept, "_m", cuts.alias("_c"))

    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains("_m.text", F.lit(mark))
    form = (
        F.when((F.col("_c.n") == 0) | marked | (number(2) % 100 >= transformed_percent), "plain")
        .when(number(3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    one, two = F.col("_c.first").cast("int"), F.col("_c.second").cast("int")
    prefix = F.substring(F.col("_m.text"), F.lit(1), one)
    middle = F.substring(F.col("_m.text"), one + 1, two - one)
    suffix = F.substring(F.col("_m.text"), two + 1, F.lit(2**31 - 1))
    p, s, m = (F.lit(mark) for mark in MARKS)
    return placed.select(*kept, "_m", "_c", form.alias("form")).select(
        *kept,
        F.col("_c.n").alias("n_units"),
        "form",
        F.when(F.col("form") != "plain", F.col("_c.first")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("_c.second") - F.col("_c.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
        .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle))
        .otherwise(F.col("_m.text"))
        .alias("transformed"),
    )


def restored(transformed: str = "transformed", form: str = "form") -> Column:
    """The text that was rearranged, rebuilt from the result and its form."""
    part = F.split(transformed, "<[PSM]>", -1)
    return (
        F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
        .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(F.col(transformed))
    )
