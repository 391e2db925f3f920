"""Encoding texts word by word, each distinct word once.

Byte-level split patterns never match across the start of a word or from a letter into the
sign after it, so the ids of a text are the ids of these pieces one after the other. Pieces
repeat, so a task encodes each distinct one once and looks up the rest. Arrow splits a batch
of texts, numbers their distinct pieces and puts the ids together, so Python handles a piece
once per batch.
"""

from __future__ import annotations

import contextlib
import ctypes
import gc
import re
from collections.abc import Callable
from itertools import compress, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode's White_Space characters, which is what \s means to the tokenizers.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Latin letters and digits, without the one (U+0130) whose lower case ends in a combining sign.
LETTER = "0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u02af"
# Where Arrow cuts texts; those that hold it already are split by PIECE.
CUT = "\0"
# A space inside a run of white space, where a plain split at spaces would part the run.
UNEVEN = f"[{SPACE}] (?:[{SPACE}]|\\z)|\\x00"
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def pieces(texts: pa.Array) -> pa.ListArray:
    """Even texts cut before spaces, between a letter and an ASCII sign, and after a single line end."""
    texts = pc.replace_substring_regex(texts, f"([{LETTER}])([!-/:-@\\[-`{{-~\n])", f"\\1{CUT}\\2")
    texts = pc.replace_substring_regex(texts, f"([^{SPACE}]\n)([{LETTER}])", f"\\1{CUT}\\2")
    return pc.split_pattern(pc.replace_substring(texts, " ", f"{CUT} "), CUT)


class WordEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    ``encode`` turns a list of distinct pieces into one bytes value each. The lookup table
    is emptied when it holds ``limit`` pieces, which bounds memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 600_000):
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each of ``texts``; none for null."""
        if len(self.known) > self.limit:
            self.known.clear()
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False)
        out = np.empty(len(texts), object)
        if not uneven.all():
            out[~uneven] = self._joined(pieces(texts.filter(pa.array(~uneven))))
        if uneven.any():
            found = [PIECE.findall(text) for text in texts.filter(pa.array(uneven)).to_pylist()]
            out[uneven] = self._joined(pa.array(found, pa.list_(pa.string())))
        return out.tolist()

    def _joined(self, words: pa.ListArray) -> np.ndarray:
        """The ids of each list of words, one after the other."""
        bounds = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        new = list(filterfalse(self.known.__contains__, distinct))
        if new:
            self.known.update(zip(new, self.encode(new), strict=True))
        found = list(map(self.known.__getitem__, distinct))
        ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        ids = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<u4")).take(coded.indices)
        cuts = (4 * ids.offsets.to_numpy()[bounds]).tolist()
        blob, out = ids.values.to_numpy().tobytes(), np.empty(len(words), object)
        out[:] = [blob[start:stop] for start, stop in zip(cuts, cuts[1:])]
        return out


_ENCODERS: dict[object, WordEncoder] = {}


def worker_encoder(
    key: object, build: Callable[[], Callable[[list[str]], list[bytes]]], limit: int = 600_000
) -> WordEncoder:
    """This Python worker's encoder for ``key``, kept between tasks; ``limit`` as in WordEncoder."""
    if key not in _ENCODERS:
        free_encoders()
        _ENCODERS[key] = WordEncoder(build(), limit)
    return _ENCODERS[key]


def free_encoders() -> None:
    """Give up this worker's encoder and return freed memory to the system.

    Spark hands workers from stage to stage. Steps that encode nothing call this first, so
    that they have the memory to themselves.
    """
    if _ENCODERS:
        _ENCODERS.clear()
        gc.collect()
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):  # only some C libraries keep freed memory
        ctypes.CDLL(None).malloc_trim(0)


def encoded_words(tokenizer, words: list[str]) -> list[bytes]:
    """The ids of each of ``words`` by the tokenizers library, as words that are split already."""
    coded = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    blob = np.array(coded.ids, "<u4").tobytes()
    sizes = np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))
    cuts = np.cumsum([0, *(4 * sizes)]).tolist()
    return [blob[start:stop] for start, stop in zip(cuts, cuts[1:])]


class LibraryWords:
    """Encodes words with the tokenizers library, many in one text.

    A text costs the library less than its words one by one. After each word stands a mark
    that has an id of its own, so the ids are cut there. A word goes in if it begins with a
    space or a letter, as no split pattern joins it to the mark before it then, and holds no
    other white space; the rest are encoded each on its own.
    """

    MARK = " \x1e"
    FITS = re.compile(f"(?: |[{LETTER}])\\S*")  # \S leaves out the mark too

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.mark = tokenizer.encode(self.MARK, add_special_tokens=False).ids

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each of ``words`` as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for i in range(0, len(words), 1 << 12):
            some = words[i : i + (1 << 12)]
            fits = list(map(self.FITS.fullmatch, some))
            together = iter(self.marked(list(compress(some, fits))))
            alone = iter(encoded_words(self.tokenizer, [word for word, fit in zip(some, fits) if not fit]))
            out += [next(together if fit else alone) for fit in fits]
        return out

    def marked(self, words: list[str]) -> list[bytes]:
        """The ids of words that fit between marks."""
        text = "".join([word + self.MARK for word in words])
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        stops = np.flatnonzero(ids == self.mark[-1]) + 1 if self.mark else []
        if len(stops) != len(words):  # the vocabulary has no id for the mark alone
            return encoded_words(self.tokenizer, words)
        blob, starts = ids.tobytes(), [0, *(4 * stops).tolist()]
        return [blob[a:b] for a, b in zip(starts, (4 * (stops - len(self.mark))).tolist())]


def library_encoder(tokenizer_json: str, limit: int = 600_000) -> WordEncoder:
    """An encoder of the tokenizers library for the JSON text of a byte-level tokenizer.

    Strings of special tokens count as ordinary text and no special tokens are added. New
    words go to the library many at a time.
    """

    def build() -> Callable[[list[str]], list[bytes]]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        return LibraryWords(tokenizer).encode

    return worker_encoder((hash(tokenizer_json), limit), build, limit)
