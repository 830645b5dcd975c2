"""Token ids of texts, with a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken

#: The vocabulary's rule for splitting a text before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"

_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_KEPT_WORDS = 300_000


class _Words(dict):
    """Ids of words with the space before them; forgotten all at once when too many are kept."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.encoding.encode_ordinary(" " + word))
        if len(word) < 40:
            if len(self) >= _KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _loaded(folder: str) -> tuple[tiktoken.Encoding, _Words]:
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return encoding, _Words(encoding)


def byte_encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a folder of tokenizer files."""
    return _loaded(folder)[0]


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The ids of a text as unsigned 32-bit numbers; a null text has none.

    A space before a word always begins a new token, so the ids of a text are those of its words, most of which
    have been seen before. Texts with a space before other white space are split by the vocabulary's own rule.
    """
    if not text:
        return np.empty(0, np.uint32)
    encoding, words = _loaded(folder)
    if END_OF_TEXT in text or _LOOSE_SPACE.search(text):
        return np.array(encoding.encode(text, allowed_special="all"), np.uint32)
    first, *rest = text.split(" ")
    return np.fromiter(chain(encoding.encode_ordinary(first), chain.from_iterable(map(words.__getitem__, rest))), np.uint32)
