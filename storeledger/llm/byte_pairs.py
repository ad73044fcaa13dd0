"""Byte-pair encoding and decoding of whole texts.

The adjacent pairs of a word's symbols are the leaves of a segment tree whose
nodes hold the lowest merge rank below them, the leftmost first. The root names
the next merge; merging changes three leaves, each with a logarithmic update,
until no pair can be merged. Words that repeat are looked up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import read_table
from storeledger.llm.tokens import SPLIT_PATTERN, byte_characters, default_tokenizer, token_bytes

# Encoded words that a worker remembers before it starts anew, and the longest of them.
_REMEMBERED = 500_000
_LONGEST = 64


class BytePairs:
    """The merges of a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocab, added = file["model"]["vocab"], file["added_tokens"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.merged = [vocab[a + b] for a, b in pairs]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.symbols = [0] * 256
        for character, byte in byte_characters().items():
            self.symbols[byte] = vocab[character]
        self.bytes = token_bytes(vocab, added)
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in added}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if added else None
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        ids = [self.symbols[b] for b in word]
        count, ranks = len(ids), self.ranks
        if count < 2:
            return ids
        # A leaf is rank * count + place, so that the least is the leftmost
        # pair of the lowest rank; pairs that do not merge are ``none``.
        none = len(self.merged) * count
        leaves = 1 << (count - 2).bit_length()
        tree = [none] * (2 * leaves)
        for i in range(count - 1):
            rank = ranks.get((ids[i], ids[i + 1]))
            if rank is not None:
                tree[leaves + i] = rank * count + i
        for node in range(leaves - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b

        def update(leaf: int, value: int) -> None:
            node = leaves + leaf
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    return
                tree[node] = value

        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while tree[1] != none:
            rank, i = divmod(tree[1], count)
            gone = after[i]
            following = after[gone]
            ids[i], ids[gone] = self.merged[rank], -1
            after[i] = following
            if gone < count - 1:
                update(gone, none)
            right = None
            if following < count:
                before[following] = i
                right = ranks.get((ids[i], ids[following]))
            update(i, none if right is None else right * count + i)
            if before[i] >= 0:
                left = ranks.get((ids[before[i]], ids[i]))
                update(before[i], none if left is None else left * count + before[i])
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = np.array(self.merge(word.encode("utf-8")), dtype="<u4").tobytes()
            if len(word) <= _LONGEST:
                if len(self.known) >= _REMEMBERED:
                    self.known.clear()
                self.known[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers; the text of a
        special token becomes that token."""
        parts = self.split_special.split(text) if self.split_special else [text]
        return b"".join(
            self.special[part] if k % 2 else b"".join(map(self._word, self.split.findall(part)))
            for k, part in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        tokens = map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The merges of a tokenizer file, read once per process."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the token ids of the whole
    text as little-endian 32-bit integers. A null text is an empty one, without
    ids. Other columns of ``docs`` are ignored."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pairs(tokenizer).encode
        for batch in batches:
            ids = pa.array([encode(t or "") for t in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encoded, "doc_id long, ids binary"
    )


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``encoded`` (doc_id, ids)."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_pairs(tokenizer).decode
        for batch in batches:
            texts = pa.array([decode(ids or b"") for ids in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, text string")


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents: number of tokens and digests of the ids
    and of the decoded text."""
    tokenizer = default_tokenizer()
    decoded = decode_texts(encode_texts(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )
