"""Packing tokenised documents into fixed-length training sequences.

Documents are cut only when longer than a sequence.  Pieces are dealt at random
into blocks of bounded size, and each block is packed by itself: a best-fit
start, then a local search that exchanges pieces between underfull sequences so
that the sum of squared fills grows, until sequences run empty.  A block wastes
less than one sequence beyond what its pieces need in nearly all cases, so the
total stays close to ``tokens / length`` however many blocks there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import returning_memory, slices, units
from tidemark.llm.tables import appended, stored
from tidemark.llm.tokens import bpe_tokens, vocabulary
from tidemark.sources.tables import read_table

SEQUENCE_LENGTH = 4096
END_TOKEN = 1
#: Pieces packed together in one task.
BLOCK_PIECES = 8192
#: Underfull sequences that are all held against one another.
SEARCHED = 24


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_token: int = END_TOKEN
) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``length``.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length and ids (little-endian unsigned 32-bit numbers).  Each document ends
    with ``end_token``; a null or empty text is that token alone.  ``tokenizer``
    is a file of the ``tokenizers`` library whose tokens keep to words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bpe_tokens(tokenizer)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for part in slices(batch.column(1), lower=True):
                ids, offsets = known.ids(part, units(part))
                rows = []
                for k, doc_id in enumerate(doc_ids[part.start : part.stop]):
                    own = np.append(ids[offsets[k] : offsets[k + 1]], end_token).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), length)):
                        one = own[start : start + length]
                        rows.append((doc_id, piece, start, len(one), one.tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
    return source.mapInArrow(returning_memory(cut), "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Place every row of ``pieces`` in a sequence of at most ``length`` tokens.

    ``pieces`` has doc_id, piece, length and any other columns; the result adds
    sequence_id and offset, which replace columns of those names.  Equal rows
    are packed as often as they occur.  The rows are read twice: once to count
    them, once to pack.
    """
    spark = pieces.sparkSession
    blocks = -(-pieces.count() // block_pieces)
    if not blocks:
        return spark.createDataFrame([], appended(pieces.schema, "sequence_id bigint, offset bigint"))
    schema = appended(pieces.schema, "sequence_id bigint, offset bigint")
    dealt = appended(pieces.schema, "_block bigint")

    def pack_block(rows: pd.DataFrame) -> pd.DataFrame:
        bins = pack_lengths(rows["length"].to_numpy(), length)
        sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        for number, members in enumerate(bins):
            sizes = rows["length"].to_numpy()[members]
            sequence[members] = rows["_block"].iloc[0] * block_capacity + number
            offset[members] = np.cumsum(sizes) - sizes
        return rows.assign(sequence_id=sequence, offset=offset)[schema.names]

    block_capacity = 1 << 32
    # a fixed number of partitions, as Spark would join these few bytes of long work into one task
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))
    return (
        pieces.withColumn("_block", block)
        .select(dealt.names)
        .repartition(min(blocks, tasks), "_block")
        .groupBy("_block")
        .applyInPandas(pack_block, schema)
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` grouped into bins whose sums are at most ``capacity``."""
    bins = _best_fit(lengths, capacity)
    least = -(-int(lengths.sum()) // capacity)
    full = [b for b in bins if b.free == 0]
    part = [b for b in bins if b.free]
    while len(full) + len(part) > least and part and _improve(part):
        full += [b for b in part if b.free == 0]
        part = [b for b in part if b.free and b.items]
    return [[i for _, i in b.items] for b in full + part]


class _Bin:
    """A sequence being filled: free room, and its pieces as sorted (length, position)."""

    __slots__ = ("free", "items")

    def __init__(self, free: int):
        self.free = free
        self.items: list[tuple[int, int]] = []

    def add(self, item: tuple[int, int]) -> None:
        insort(self.items, item)
        self.free -= item[0]

    def drop(self, item: tuple[int, int]) -> None:
        self.items.remove(item)
        self.free += item[0]


def _best_fit(lengths: np.ndarray, capacity: int) -> list[_Bin]:
    """Longest first, each piece into the fullest bin that has room."""
    bins: list[_Bin] = []
    rooms: list[tuple[int, int]] = []  # (free room, bin), sorted
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(rooms, (size, -1))
        if at == len(rooms):
            bins.append(_Bin(capacity))
            number = len(bins) - 1
        else:
            number = rooms.pop(at)[1]
        bins[number].add((size, i))
        if bins[number].free:
            insort(rooms, (bins[number].free, number))
    return bins


def _improve(bins: list[_Bin]) -> bool:
    """Shift pieces from emptier to fuller bins until a bin is full or empty; false if nothing can be shifted.

    The emptiest bin is held against all others, and the emptiest few against one another.
    """
    ranked = sorted(bins, key=lambda b: -b.free)
    pairs = [(ranked[0], b) for b in reversed(ranked[1:])]
    pairs += [(a, b) for i, a in enumerate(ranked[1:SEARCHED], 2) for b in ranked[i:SEARCHED]]
    moved = False
    for source, target in pairs:
        while source.free >= target.free > 0 and (step := _best_exchange(source, target)):
            out, back = step
            for item in out:
                source.drop(item)
            for item in back:
                target.drop(item)
            for item in out:
                target.add(item)
            for item in back:
                source.add(item)
            moved = True
        if not source.items:
            break
    return moved


def _best_exchange(source: _Bin, target: _Bin) -> tuple[list, list] | None:
    """The move or exchange that fills ``target`` most.

    ``source`` is never fuller than ``target``, so whatever fills ``target``
    further raises the sum of squared fills, and the search must end.
    """
    best, gain = None, 0
    given = [[x] for x in source.items] + [[x, y] for x, y in zip(source.items, source.items[1:], strict=False)]
    for out in given:
        size = sum(x[0] for x in out)
        if gain < size <= target.free:
            best, gain = (out, []), size
        # one piece back: the shortest that still lets ``out`` fit
        at = bisect_left(target.items, (size - target.free, -1))
        if at < len(target.items) and size - target.items[at][0] > gain:
            best, gain = (out, [target.items[at]]), size - target.items[at][0]
        if len(out) > 1:
            continue
        for first in target.items:  # two pieces back
            at = bisect_left(target.items, (size - target.free - first[0], -1))
            while at < len(target.items) and target.items[at] is first:
                at += 1
            if at < len(target.items) and size - first[0] - target.items[at][0] > gain:
                best, gain = (out, [first, target.items[at]]), size - first[0] - target.items[at][0]
    return best


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their place in the packed sequences and a checksum of their ids."""
    pieces = token_pieces(docs, vocabulary("word_bpe_49k.json", tokenizer_dir))
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(spark, light, "token-pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_documents(spark, read_table(spark, data_dir, "documents"))
