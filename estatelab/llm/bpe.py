"""Byte-level BPE: texts to token ids and back, from a vocabulary file.

The file is in the JSON form of the tokenizers library.  A text is cut into words by
the file's split pattern, and a word's bytes are merged pair by pair in the order of
merge ranks: a priority queue holds the pairs, the symbols form a doubly linked list,
and queue entries whose pair has changed meanwhile are skipped.  Decoding joins the
byte strings of the ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm.words import slices
from estatelab.session import ship_package

# The split pattern of byte-level vocabularies.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A token starts at every space but one amid white space.  The first pattern finds suspects fast.
SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
LOOSE_SPACE = regex.compile(r"\s (?=\s|\Z)")
CACHE_WORDS = 350_000  # encoded words in each of a worker's two generations


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Vocabulary:
    """Token strings, merge ranks and added tokens of a vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, symbols = content["model"]["vocab"], _byte_symbols()
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.strings = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, number in ids.items():
            if token not in self.added:
                self.strings[number] = bytes(symbols[c] for c in token)
        for token, number in self.added.items():
            self.strings[number] = token.encode()
        self.bytes = [0] * 256
        for symbol, byte in symbols.items():
            self.bytes[byte] = ids[symbol]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        contents = sorted(self.added, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, contents)) + ")") if contents else None

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word.  A queue entry is a merge rank and, in its lower bits, a position."""
        symbols = [self.bytes[b] for b in word]
        rank_of, merged, count = self.ranks.get, self.merged, len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        queue = [rank << 32 | at for at, (a, b) in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(a << 32 | b)) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            at, rank = entry & 0xFFFFFFFF, entry >> 32
            right = after[at]
            if right >= count or rank_of(symbols[at] << 32 | symbols[right]) != rank:
                continue  # one of the two symbols has changed
            symbols[at] = joined = merged[rank]
            symbols[right] = -1
            after[at] = following = after[right]
            if following < count:
                before[following] = at
                if (rank := rank_of(joined << 32 | symbols[following])) is not None:
                    heappush(queue, rank << 32 | at)
            if (previous := before[at]) >= 0 and (rank := rank_of(symbols[previous] << 32 | joined)) is not None:
                heappush(queue, rank << 32 | previous)
        return [s for s in symbols if s >= 0]


class _Spaced(dict):
    """Token ids, as the bytes of 32-bit integers, of what follows a space up to the next one.

    Words wander from the young generation to the old one and are forgotten with it.
    """

    def __init__(self, encoder: Encoder) -> None:
        super().__init__()
        self.encoder, self.old = encoder, {}

    def __missing__(self, part: str) -> bytes:
        value = self.old.get(part)
        if value is None:
            value = self.encoder.word(" " + part) if part.isalpha() else self.encoder.parts(" " + part)
        if len(self) >= CACHE_WORDS:
            self.old = dict(self)
            self.clear()
        self[part] = value
        return value


class Encoder:
    """Encodes texts and remembers their words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.spaced = vocabulary, _Spaced(self)

    def word(self, word: str) -> bytes:
        return array("i", self.vocabulary.merge(word.encode())).tobytes()

    def _words(self, text: str) -> bytes:
        return b"".join([self.spaced[w[1:]] if w[0] == " " and w[1:].isalpha() else self.word(w) for w in WORD.findall(text)])

    def parts(self, text: str) -> bytes:
        special, added = self.vocabulary.special, self.vocabulary.added
        if special is None or not special.search(text):
            return self._words(text)
        return b"".join(array("i", [added[part]]).tobytes() if part in added else self._words(part) for part in special.split(text))

    def __call__(self, text: str) -> bytes:
        if SPACE_BEFORE_SPACE.search(text) and LOOSE_SPACE.search(text):
            return self.parts(text)
        first, *parts = text.split(" ")
        return self.parts(first) + b"".join(map(self.spaced.__getitem__, parts))


_ENCODERS: dict[str, Encoder] = {}  # per worker process; later tasks find its words again


def encode_texts(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and token ids of every text; null and empty texts have none.

    Added tokens are recognised inside texts.  The vocabulary, of fixed size, is broadcast.
    """
    ship_package(docs.sparkSession)
    vocabulary = Vocabulary(vocabulary_file)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = hashlib.sha256(repr((vocabulary.strings, vocabulary.merged)).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = Encoder(shared.value)
        encoder = _ENCODERS[key]
        for batch in slices(batches, "text"):
            ids = [encoder(text) if text else b"" for text in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens], ["id", "tokens"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(encode, f"id {texts.schema['id'].dataType.simpleString()}, tokens array<int>").withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, vocabulary_file: str, id_column: str = "doc_id") -> DataFrame:
    """Add the text that the token ids stand for; bytes that are no UTF-8 become U+FFFD."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_file).strings)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string = shared.value.__getitem__
        for batch in batches:
            tokens = batch.column("tokens")
            offsets, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy()
            texts = [b"".join(map(string, ids[a:b].tolist())).decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    rows = encoded.select(F.col(id_column).alias("id"), F.coalesce("tokens", F.array().cast("array<int>")).alias("tokens"))
    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>, text string").withColumnRenamed("id", id_column)


def token_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode and decode every text and return the number of tokens and digests of both results."""
    decoded = decode_tokens(encode_texts(docs, vocabulary_file), vocabulary_file)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token digests of all documents with the byte-level vocabulary in TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
