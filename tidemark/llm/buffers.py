"""Vectorised access to the texts of an Arrow column.

The Python tasks of this subpackage receive texts as Arrow batches.  These
helpers view the column's UTF-8 bytes as numpy arrays, so that words are found
and hashed for many documents at once instead of one Python object at a time.
White space means the six characters space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of this many bytes, which bounds the memory of
#: the numpy arrays.  A longer text makes a slice of its own.
SLICE_BYTES = 1 << 19

SPACE, LETTER, DIGIT, MARK, JOINER = range(5)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _byte_classes() -> np.ndarray:
    """Class of each byte value; an apostrophe and all non-ASCII bytes join what they touch."""
    classes = np.full(256, MARK, np.uint8)
    classes[[9, 10, 11, 12, 13, 32]] = SPACE
    classes[48:58] = DIGIT
    classes[65:91] = classes[97:123] = LETTER
    classes[39] = JOINER
    classes[128:] = JOINER
    return classes


BYTE_CLASS = _byte_classes()


class Slice(NamedTuple):
    """Some consecutive texts: rows ``start`` to ``stop``, their bytes, and where each begins."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


class Pieces(NamedTuple):
    """Words or units of a slice: where each begins and ends, its hash, and each text's first piece."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices; nulls count as empty, ``lower`` folds A-Z only."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        part = data[offsets[start] : offsets[stop]]
        if lower:
            part = np.frombuffer(part.tobytes().lower(), np.uint8)
        yield Slice(start, stop, part, offsets[start : stop + 1] - offsets[start])
        start = stop


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def returning_memory(task: Task) -> Task:
    """``task`` over Arrow batches, giving the memory it needed back to the system at its end.

    Spark keeps Python workers for later tasks, and the C library and Arrow keep
    what is freed; over several steps that adds up beside the executor's heap.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return run


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer slices arrive."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > SLICE_BYTES + 1:  # one long text: don't keep its tables
            return cls._table(_BASE, count), cls._table(_BASE_INVERSE, count)
        if len(cls.up) < count:
            cls.up = cls._table(_BASE, SLICE_BYTES + 1)
            cls.down = cls._table(_BASE_INVERSE, SLICE_BYTES + 1)
        return cls.up[:count], cls.down[:count]

    @staticmethod
    def _table(base: np.uint64, count: int) -> np.ndarray:
        factors = np.full(count, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, the same wherever the span stands."""
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def _pieces(part: Slice, breaks: np.ndarray, space: np.ndarray) -> Pieces:
    breaks[part.offsets[:-1][part.offsets[:-1] < len(part.data)]] = True
    starts = np.flatnonzero(breaks & ~space)
    closes = np.flatnonzero(np.append(breaks | space, True))
    ends = closes[np.searchsorted(closes, starts, "right")]
    return Pieces(starts, ends, span_hashes(part.data, starts, ends), np.searchsorted(starts, part.offsets))


def words(part: Slice) -> Pieces:
    """Maximal runs without white space."""
    space = BYTE_CLASS[part.data] == SPACE
    breaks = np.ones(len(space), bool)
    breaks[1:] = space[:-1] | space[1:]
    return _pieces(part, breaks, space)


_UNMARKED = np.where(BYTE_CLASS == MARK, 32, np.arange(256)).astype(np.uint8)


def plain_words(column: pa.Array) -> Iterator[tuple[Slice, Pieces]]:
    """Words of each slice of texts, with A-Z in lower case and without ASCII punctuation."""
    for part in slices(column, lower=True):
        part = part._replace(data=_UNMARKED[part.data])
        yield part, words(part)


def units(part: Slice) -> Pieces:
    """Words cut further where ASCII letters, digits and marks meet.

    Tokenizers that split text by character class before merging cut at all of
    these places, so a text's tokens are the tokens of its units in a row.
    """
    classes = BYTE_CLASS[part.data]
    space = classes == SPACE
    breaks = np.ones(len(space), bool)
    before, after = classes[:-1], classes[1:]
    breaks[1:] = (before != after) & ((before != JOINER) & (after != JOINER) | space[:-1] | space[1:])
    return _pieces(part, breaks, space)


def shingles(pieces: Pieces, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and each text's first run.

    A text of fewer words has its whole sequence as one run; one without words has none.
    """
    count = len(pieces.hashes)
    lengths = np.diff(pieces.offsets)
    runs = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    first = ragged(pieces.offsets[:-1], runs)
    end = np.repeat(pieces.offsets[1:], runs)
    total = np.repeat(np.minimum(lengths, size), runs).astype(np.uint64)
    for k in range(size):
        at = first + k
        word = np.where(at < end, pieces.hashes[np.minimum(at, max(count - 1, 0))], np.uint64(0)) if count else total
        total = total * _BASE + word
    return mixed(total), offsets


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after the other."""
    lengths = np.asarray(lengths, np.int64)
    shift = np.asarray(starts, np.int64) - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))
