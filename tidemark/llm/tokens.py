"""Token ids of texts, looked up piece by piece.

A tokenizer sees each distinct piece once per task, or again after the table of
known pieces was full; texts are then put together from the remembered ids with
array operations.  That is exact where tokens never cross the borders between
pieces.  The table is the task's own, as Python workers outlive their tasks and
later tasks need the memory.  The tokenizer itself stays loaded: the library
keeps some memory of each one for good, which would add up over many tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm.buffers import Pieces, Slice, ragged

#: A task forgets its pieces when it knows more than this many.
REMEMBERED = 250_000


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceTokens:
    """Ids of the pieces seen so far, by piece hash."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.pool = np.empty(0, np.int32)

    def _learn(self, part: Slice, pieces: Pieces, keys: np.ndarray, at: np.ndarray) -> None:
        texts = [part.data[s:e].tobytes().decode() for s, e in zip(pieces.starts[at], pieces.ends[at], strict=True)]
        found = self.encode(texts)
        count = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.pool) + np.cumsum(count) - count
        ids = np.fromiter((i for one in found for i in one), np.int32, int(count.sum()))
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.first = np.insert(self.first, place, first)
        self.count = np.insert(self.count, place, count)
        self.pool = np.concatenate([self.pool, ids])

    def ids(self, part: Slice, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice's texts in a row, and where each text's ids begin."""
        if len(self.keys) > REMEMBERED:
            self._forget()
        keys, at, back = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        if not known.all():
            self._learn(part, pieces, keys[~known], at[~known])
        place = np.searchsorted(self.keys, keys)[back]
        count = self.count[place]
        ends = np.concatenate([[0], np.cumsum(count)])
        return self.pool[ragged(self.first[place], count)], ends[pieces.offsets]


@lru_cache
def bpe_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a ``tokenizers`` file, loaded once per process.

    It works in the calling thread alone: Spark already runs a task on every
    core, and each further thread would hold memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def bpe_tokens(path: str) -> PieceTokens:
    """Piece ids by a ``tokenizers`` file."""
    tokenizer = bpe_tokenizer(path)
    return PieceTokens(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def sentencepiece_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def sentencepiece_tokens(path: str) -> PieceTokens:
    """Piece ids by a ``sentencepiece`` model."""
    model = sentencepiece_model(path)
    return PieceTokens(lambda texts: model.encode(texts, num_threads=1))
