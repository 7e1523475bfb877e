"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import tiktoken

#: How the vocabulary's texts are cut before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file of the 50,256-entry byte-level vocabulary in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder:
    """Encodes whole texts; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit numbers."""
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary in a Python worker."""
    return Encoder(path)


def pieces(n_ids: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document: one if it fits, else all of ``longest`` but maybe the first."""
    start = 0
    for length in [n_ids % longest or longest, *[longest] * ((n_ids - 1) // longest)]:
        yield start, length
        start += length
