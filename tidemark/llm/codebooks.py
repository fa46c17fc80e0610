"""Compressing vectors to short codes, one small number for each part of a vector.

A vector is cut into equal parts, and each part is named by the nearest entry
of that part's codebook.  Codebooks are fitted by k-means in whole numbers, so
that the result doesn't depend on how rows are spread over tasks.

The parts are kept in flat blocks sorted along a Hilbert curve, with the box
and the sum of each block.  In a round, a block's box tells which entries can
be nearest to any of its points.  With one such entry the block's sum is all
that is needed; otherwise the points are held against the short list only.
Blocks are formed where the rows are read: no vector is ever shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hilbert import Blocks, flat_blocks, hilbert_order, nearest_entries, shortlists
from tidemark.llm.tables import stored
from tidemark.llm.vectors import matrix, usable, whole_numbers
from tidemark.sources.tables import read_table

#: Points in a block.
BLOCK_POINTS = 16
#: Components that are sorted and cut into blocks at a time.
SORTED_VALUES = 1 << 20

BLOCK_SCHEMA = "part int, size int, low binary, high binary, total binary, points binary"
SUM_SCHEMA = "part int, entry int, place int, total bigint, n bigint"


def vector_codes(
    spark: SparkSession,
    df: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Codes of all vectors of ``df``, each with its squared error.

    Components become ``floor(scale * x)``.  Every codebook starts as the parts
    of the vectors with the smallest vec_ids, and in each of ``rounds`` rounds
    an entry moves to the rounded-down mean of the parts nearest to it.

    Returns vec_id, code (two hex digits for each part), error, label_error
    (the error of all vectors with that label) and codebooks_sha256.  Vectors
    that are null, not finite or shorter than others are left out.  Rows without
    vec_id get a code but never start an entry; repeated rows count as often as
    they occur.  ``parts`` must divide the length of the vectors.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = df.select("vec_id", F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    good, _, dims = usable(rows, "vector")
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    first = good.where("vec_id IS NOT NULL").orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    books = np.zeros((parts, len(first), dims // parts), np.int64)
    if first:
        books = whole_numbers(np.array([r.vector for r in first]), scale).reshape(len(first), parts, -1).swapaxes(0, 1)
        blocks = stored(spark, _blocks(good, parts, dims, scale), "vector-blocks")
        for _ in range(rounds):
            books = _moved(blocks, books)
    elif dims:
        raise ValueError("no vector has a vec_id to start the codebooks from")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(spark, _coded(good, books, dims, scale), "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return coded.join(errors, coded["label"].eqNullSafe(errors["label"]), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def _portions(batch: pa.RecordBatch, parts: int, dims: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some rows at a time, with their whole-number vectors cut into parts: (part, row, component)."""
    step = max(BLOCK_POINTS, SORTED_VALUES // dims)
    for at in range(0, len(batch), step):
        rows = batch.slice(at, step)
        vectors = whole_numbers(matrix(rows.column("vector"), dims), scale)
        yield rows, vectors.reshape(len(vectors), parts, -1).swapaxes(0, 1)


def _blocks(good: DataFrame, parts: int, dims: int, scale: int) -> DataFrame:
    """All vectors' parts as rows of Hilbert-sorted blocks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, cut in _portions(batch, parts, dims, scale):
                for part, points in enumerate(cut):
                    made = flat_blocks(points[hilbert_order(points)], BLOCK_POINTS)
                    packed = [[x.astype(kind).tobytes() for x in column] for column, kind in (
                        (made.low, np.int32), (made.high, np.int32), (made.total, np.int64), (made.points, np.int32)
                    )]
                    columns = [pa.array(np.full(len(made.sizes), part, np.int32)), pa.array(made.sizes.astype(np.int32))]
                    columns += [pa.array(column, pa.binary()) for column in packed]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "size", "low", "high", "total", "points"])

    return good.select("vector").mapInArrow(build, BLOCK_SCHEMA)


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean of its parts, unused ones where they were."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            part = batch.column("part").to_numpy()
            for k in np.unique(part).tolist():
                _add_nearest(_unpacked(batch.filter(pa.array(part == k)), width), books[k], total[k], n[k])
        part, entry, place = (x.ravel().astype(np.int32) for x in np.indices(total.shape))
        counts = np.repeat(n.ravel(), width)
        columns = [x[counts > 0] for x in (part, entry, place, total.ravel(), counts)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["part", "entry", "place", "total", "n"])

    sums = blocks.mapInArrow(add_up, SUM_SCHEMA).groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n"))
    moved = books.copy()
    for part, entry, place, total, n in sums.collect():  # one row for each component of the codebooks at most
        moved[part, entry, place] = total // n
    return moved


def _unpacked(batch: pa.RecordBatch, width: int) -> Blocks:
    read = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).astype(np.int64)
    low, high, total = (read(n, k).reshape(-1, width) for n, k in (("low", np.int32), ("high", np.int32), ("total", np.int64)))
    points = read("points", np.int32).reshape(-1, BLOCK_POINTS, width)
    return Blocks(points, batch.column("size").to_numpy(), low, high, total)


def _add_nearest(blocks: Blocks, entries: np.ndarray, total: np.ndarray, n: np.ndarray) -> None:
    """Add each point to the sum and count of its nearest entry."""
    listed = shortlists(blocks.low, blocks.high, entries)
    sole = listed.sum(axis=1) == 1
    owner = listed[sole].argmax(axis=1)
    np.add.at(total, owner, blocks.total[sole])
    np.add.at(n, owner, blocks.sizes[sole])
    choice, _ = nearest_entries(blocks.points[~sole], listed[~sole], entries)
    real = np.arange(choice.shape[1]) < blocks.sizes[~sole, None]
    np.add.at(total, choice[real], blocks.points[~sole][real])
    np.add.at(n, choice[real], 1)


def _coded(good: DataFrame, books: np.ndarray, dims: int, scale: int) -> DataFrame:
    """vec_id, label, code and error of every vector."""
    parts = len(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, cut in _portions(batch, parts, dims, scale):
                codes, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for part, points in enumerate(cut):
                    order = hilbert_order(points)
                    made = flat_blocks(points[order], BLOCK_POINTS)
                    listed = shortlists(made.low, made.high, books[part])
                    choice, distance = nearest_entries(made.points, listed, books[part])
                    codes[order, part] = choice.ravel()[: len(order)]
                    error[order] += distance.ravel()[: len(order)]
                text = pa.array([code.tobytes().hex() for code in codes], pa.string())
                columns = [rows.column("vec_id"), rows.column("label"), text, pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in good.schema if f.name != "vector")
    return good.mapInArrow(encode, f"{names}, code string, error bigint")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-part codes of all vectors, from codebooks of 64 entries."""
    return vector_codes(spark, read_table(spark, data_dir, "embeddings"))
