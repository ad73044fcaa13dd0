"""Token ids of whole texts for a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# The split pattern of byte-level BPE: contractions, words, numbers, other
# signs (each with one leading space) and runs of white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters whose classes (letter, number, white space) are the same in every
# regex library and Unicode version: printable ASCII, Latin letters, quotes.
_PLAIN = re.compile("[^\t\n\r -~¡-ɏ‘-”]")
_LONGEST_WORD = 1000


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: printable Latin-1 bytes stand for themselves, the others take
    the code points from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(vocab: dict[str, int], added: list[dict]) -> dict[int, bytes]:
    """The bytes of each token id; added tokens stand for their own text."""
    to_byte = byte_characters()
    special = {t["id"]: t["content"].encode() for t in added}
    return {i: bytes(map(to_byte.__getitem__, t)) for t, i in vocab.items() if i not in special} | special


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (uint32), equal to ``encode(text,
    add_special_tokens=False).ids`` of the tokenizers library on that file.

    Where ids follow the merge order, texts of plain characters go through
    tiktoken, which gives the same ids several times faster; all other texts
    and texts with very long words go through the tokenizers library."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    slow = Tokenizer.from_file(path)
    slow.no_truncation()
    slow.no_padding()

    def general(text: str) -> np.ndarray:
        return np.array(slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    vocab, merges, added = file["model"]["vocab"], file["model"]["merges"], file["added_tokens"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
    split = file["pre_tokenizer"] or {}
    if (
        file["normalizer"]
        or split.get("type") != "ByteLevel"
        or split.get("add_prefix_space")
        or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        or any(vocab["".join(pair)] != 256 + i for i, pair in enumerate(pairs))
    ):
        return general
    special = {t["content"]: t["id"] for t in added}
    ranks = {b: i for i, b in token_bytes(vocab, added).items() if i not in special.values()}
    fast = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    allowed = set(special)

    def encode(text: str) -> np.ndarray:
        if _PLAIN.search(text) or (len(text) > _LONGEST_WORD and max(map(len, text.split()), default=0) > _LONGEST_WORD):
            return general(text)
        return fast.encode_to_numpy(text, allowed_special=allowed).astype(np.uint32, copy=False)

    return encode
