"""BPE for vocabularies that mark the ends of words, by splitting at forced boundaries.

Merges join neighbours into tokens of the vocabulary only. Two symbols that stand side by
side in no token are therefore never joined, whatever surrounds them: between them lies a
certain cut, and what is left and right of it is encoded on its own. Fragments between cuts
are short and repeat across words, so a worker merges each distinct fragment once.

Defined results: a null or empty text has no ids and decodes to an empty text; strings of
special tokens count as ordinary text; repeated rows are encoded alike; other columns of the
input are left out.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.batches import in_parts
from ledgertide.llm.wordwise import WordEncoder, encoded_words, worker_encoder
from ledgertide.session import ship_package

PLAIN = re.compile("[ -&(-~]*")  # printable ASCII without the apostrophe, which begins endings like 's


class ForcedBoundaryBpe:
    """Encodes pieces of text with the JSON text of a tokenizer that marks the ends of words.

    The library normalises pieces and splits them into words and single symbols; for plain
    ASCII a table of bytes does the same, where it agrees with the library on every pair of
    characters. The cuts of all pieces are then found at once, in a table of the neighbours
    within tokens. The last symbol of a word has no neighbour after it, so words are cut from
    each other as well.
    """

    def __init__(self, tokenizer_json: str, limit: int = 300_000):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        parts = json.loads(tokenizer_json)
        vocab, end = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        if not end:
            raise ValueError("the vocabulary does not mark the ends of words")
        spelt = {token: self.spelling(token, end) for token in vocab}
        symbols = {token: i for i, token in enumerate(t for t, own in spelt.items() if len(own) == 1)}
        self.chars = [symbol.removesuffix(end) for symbol in symbols]
        self.ends_word = [len(symbol) > 1 for symbol in symbols]
        self.joined = np.zeros((len(symbols), len(symbols)), bool)
        for own in spelt.values():
            at = [symbols[symbol] for symbol in own]
            self.joined[at[:-1], at[1:]] = True
        self.splitter = Tokenizer.from_str(tokenizer_json)
        self.splitter.encode_special_tokens = True
        self.splitter.model = BPE(vocab=symbols, merges=[], end_of_word_suffix=end)
        # Fragments go to the library as they are; only those that end a word get its mark.
        parts |= {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}
        self.mergers = {True: Tokenizer.from_str(json.dumps(parts))}
        parts["model"]["end_of_word_suffix"] = None
        self.mergers[False] = Tokenizer.from_str(json.dumps(parts))
        self.limit = limit
        self.known: dict[bytes, bytes] = {}
        chars = [chr(b).lower() if 32 < b < 127 else " " for b in range(128)]
        self.inner = np.array([symbols.get(c, 0) for c in chars], np.uint16)
        self.last = np.array([symbols.get(c + end, 0) for c in chars], np.uint16)
        self.kind = np.array([0 if c == " " else 1 if c.isalpha() else 2 if c.isdigit() else 3 for c in chars], np.uint8)
        pairs = [a + b for a in map(chr, range(32, 127)) for b in map(chr, range(32, 127)) if PLAIN.fullmatch(a + b)]
        agree = zip(self.plain_symbols(pairs), self.library_symbols(pairs))
        self.trusted = all(np.array_equal(own, library) for own, library in agree)

    @staticmethod
    def spelling(token: str, end: str) -> list[str]:
        """The symbols that merge into ``token``."""
        if not token.endswith(end) or token == end:
            return list(token)
        return [*token[: -len(end) - 1], token[-len(end) - 1 :]]

    def library_symbols(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all pieces, and the piece that each belongs to."""
        coded = self.splitter.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        return np.array(coded.ids, np.uint16), np.array(coded.word_ids, np.int64)

    def plain_symbols(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for printable ASCII: runs of letters, single digits and runs of other signs."""
        data = np.frombuffer("\n".join(pieces).encode(), np.uint8)
        kind = self.kind[data]
        ends = np.r_[kind[1:] != kind[:-1], True][: len(kind)] | (kind == 2)
        symbol, piece = np.where(ends, self.last[data], self.inner[data]), np.cumsum(data == 10)
        return symbol[kind > 0], piece[kind > 0]

    def fragments(self, symbol: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The symbols cut at forced boundaries, and where each fragment begins."""
        starts = np.flatnonzero(np.r_[True, ~self.joined[symbol[:-1], symbol[1:]]][: len(symbol)])
        blob, edges = symbol.tobytes(), [*(2 * starts).tolist(), 2 * len(symbol)]
        return [blob[a:b] for a, b in zip(edges, edges[1:])], starts

    def joined_ids(self, symbol: np.ndarray, piece: np.ndarray, pieces: int) -> list[bytes]:
        """The ids of each piece: those of its fragments, one after the other."""
        fragments, starts = self.fragments(symbol)
        self.learn(set(fragments).difference(self.known))
        found = [self.known[fragment] for fragment in fragments]
        begins = np.searchsorted(piece[starts], np.arange(pieces + 1)).tolist()
        return [b"".join(found[a:b]) for a, b in zip(begins, begins[1:])]

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        out = []
        for i in range(0, len(pieces), 1 << 13):
            some = pieces[i : i + (1 << 13)]
            if len(self.known) > self.limit:
                self.known.clear()
            plain = [self.trusted and PLAIN.fullmatch(piece) is not None for piece in some]
            ways = {True: self.plain_symbols, False: self.library_symbols}
            ids = {}
            for way, symbols in ways.items():
                own = [piece for piece, is_plain in zip(some, plain) if is_plain == way]
                ids[way] = iter(self.joined_ids(*symbols(own), len(own)))
            out += [next(ids[is_plain]) for is_plain in plain]
        return out

    def learn(self, fragments: set[bytes]) -> None:
        """Encode new fragments, each on its own."""
        new: dict[bool, dict[bytes, str]] = {True: {}, False: {}}
        for fragment in fragments:
            symbols = memoryview(fragment).cast("H")
            new[self.ends_word[symbols[-1]]][fragment] = "".join([self.chars[symbol] for symbol in symbols])
        for ends_word, own in new.items():
            self.known.update(zip(own, encoded_words(self.mergers[ends_word], list(own.values()))))


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder of whole texts for the JSON text of a tokenizer."""
    key = "forced-boundaries", hash(tokenizer_json)
    return worker_encoder(key, lambda: ForcedBoundaryBpe(tokenizer_json).encode, limit=300_000)


def encode_texts(docs: DataFrame, tokenizer_json: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the token ids of every text, as little-endian unsigned 32-bit integers."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # as large as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for whole in batches:
            for batch in in_parts(whole, "text"):
                yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(encoder.ids(batch["text"]), pa.binary())})

    columns = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return columns.mapInArrow(encode, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``: the tokens in the byte alphabet, a space between."""
    ship_package(encoded.sparkSession)
    model = json.loads(tokenizer_json)
    tokens = {id: token for token, id in model["model"]["vocab"].items()}
    tokens |= {added["id"]: added["content"] for added in model["added_tokens"]}
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)  # as large as the vocabulary

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for whole in batches:
            for batch in in_parts(whole, "ids"):
                texts = [" ".join(map(token, np.frombuffer(own, "<u4").tolist())) for own in batch["ids"].to_pylist()]
                yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": pa.array(texts, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, decoded string")
