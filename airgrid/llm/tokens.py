"""Token ids of whole texts, as raw unsigned 32-bit little-endian bytes."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space around which the text can't be cut into words one by one.
LOOSE = re.compile(r"\s\s|^\s|\s$")
CACHED_WORDS = 200_000


class _Words(dict):
    """Ids of words seen before; emptied when full, so that its size stays bounded."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word if word[:1] == "\n" else " " + word
        found = self[word] = np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        return found


class ByteEncoder:
    """The ids that the ``tokenizers`` file gives without special tokens, several times faster.

    Words repeat, so a text is cut at its spaces and each word is merged once.
    Texts with special strings or runs of white space are encoded whole.
    """

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        names = {t["content"] for t in spec["added_tokens"]}
        shown = _byte_letters()
        ranks = {bytes(shown[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in names}
        encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.encoding, self.words = encoding, _Words(encoding)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if LOOSE.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        first, *rest = text.replace("\n", " \n").split(" ")
        start = np.array(self.encoding.encode_ordinary(first), "<u4").tobytes()
        return start + b"".join(map(self.words.__getitem__, rest))


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable
    bytes for themselves, the others in order from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder:
    """One encoder per process and file."""
    return ByteEncoder(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
