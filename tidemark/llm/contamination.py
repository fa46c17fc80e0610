"""Finding benchmark items inside training documents, also when edited.

A copy that scores ``m`` or more of an item of ``n`` words still has at least
``(2 m - 1) n - 1`` of the item's pairs of neighbouring words, wherever its edits
stand, and edits shift these pairs against each other by ``2 (1 - m) n`` words at
most.  That leaves few places to look at without losing a copy:

1. For each pair of words of the benchmark, count the documents that have it.
   An item may do without half as many pairs as every copy keeps; these are its
   commonest.  All others are its seeds.
2. Where a document has as many seeds close together as every copy must have,
   the item is aligned word by word with the passage around them
   (Smith-Waterman), so changed, added and missing words lower the score instead
   of hiding the copy.

The bound says nothing about items of five words or fewer at a score of 0.6;
their copies are found if one pair is left.  An item of one word is found only
in documents that are that word.

Words are compared without case (A-Z) and without ASCII punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import Pieces, plain_words, ragged, shingles
from tidemark.sources.tables import read_table

SEED_WORDS = 2
#: Possible starts of a copy, in words, that one alignment covers.
STRETCH = 8
#: Share of an item's words that must align, less half a word for each edit.
MIN_SCORE = 0.6
#: Benchmark items held against the documents in one pass.
BLOCK_ITEMS = 20_000

def contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Pairs (doc_id, item_id, score) of documents and the benchmark items they contain.

    ``score`` is the best local alignment of the item within the document: 1 for
    a whole copy, less half a word's share for every word changed or added.
    Items and documents without words match nothing; an item without id is found
    like others and has a null item_id.  Items are taken in blocks
    of :data:`BLOCK_ITEMS`, with two passes over the documents for each block,
    so neither the driver nor a task holds more than one block.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("bigint"), "text")
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text IS NOT NULL")
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = spark.createDataFrame([], "doc_id bigint, item_id bigint, score double")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = found.unionByName(_search(source, own.toArrow(), min_score))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def _search(docs: DataFrame, items: pa.Table, min_score: float) -> DataFrame:
    texts, runs = [], []
    for part, own in plain_words(items["text"].combine_chunks()):
        hashes, offsets = shingles(own, SEED_WORDS)
        texts += np.split(own.hashes, own.offsets[1:-1])
        runs += np.split(hashes, offsets[1:-1])
    sizes = np.array([len(x) for x in runs], np.int64)
    known = np.unique(np.concatenate(runs)) if runs else np.empty(0, np.uint64)
    item_ids = items["item_id"].combine_chunks()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, own in plain_words(batch.column(1)):
                at, run, offsets = _hits(own, known)
                doc = np.searchsorted(offsets, at, "right")
                total += np.bincount(np.unique(run * (len(offsets) + 1) + doc) // (len(offsets) + 1), minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["run", "docs"])

    counts = docs.mapInArrow(count, "run bigint, docs bigint").groupBy("run").agg(F.sum("docs").alias("docs")).toArrow()
    docs_with = np.zeros(len(known), np.int64)
    docs_with[counts["run"].to_numpy()] = counts["docs"].to_numpy()

    length = np.array([len(x) for x in texts], np.int64)
    sure = np.maximum(np.ceil((2 * min_score - 1) * length - 1 - 1e-9), 1).astype(np.int64)
    spare = sure // 2
    needed = sure - spare
    reach = np.floor(2 * (1 - min_score) * length + 1e-9).astype(np.int64)

    # every (seed, item, place in the item), sorted by seed
    code = np.searchsorted(known, np.concatenate(runs)) if runs else np.empty(0, np.int64)
    item = np.repeat(np.arange(len(runs)), sizes)
    place = ragged(np.zeros(len(runs), np.int64), sizes)
    commonest = np.lexsort((-docs_with[code], item))
    order = commonest[place >= spare[item]]  # places count up within each item, and so do ranks
    order = order[np.argsort(code[order], kind="stable")]
    code, item, place = code[order], item[order], place[order]
    seeds, first, uses = np.unique(code, return_index=True, return_counts=True)
    seeds = known[seeds]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0)
            for part, own in plain_words(batch.column(1)):
                at, seed, offsets = _hits(own, seeds)
                doc = np.searchsorted(offsets, at, "right") - 1
                word = own.offsets[doc] + at - offsets[doc]
                use = ragged(first[seed], uses[seed])
                start = np.repeat(word, uses[seed]) - place[use]
                rows = np.stack([np.repeat(doc, uses[seed]), item[use], start], 1)
                rows = rows[np.lexsort(rows.T[::-1])]
                # a copy begins only where enough seeds follow within reach
                last = np.arange(len(rows)) + needed[rows[:, 1]] - 1
                ahead = rows[np.minimum(last, len(rows) - 1)]
                near = (ahead[:, :2] == rows[:, :2]).all(1) & (ahead[:, 2] - rows[:, 2] <= reach[rows[:, 1]])
                rows = rows[near & (last < len(rows))]
                # starts of an item in the same stretch of a few words share one passage
                rows[:, 2] -= rows[:, 2] % STRETCH
                rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(1))] if len(rows) else rows
                begin = rows[:, 2] - reach[rows[:, 1]]
                end = rows[:, 2] + STRETCH + length[rows[:, 1]] + reach[rows[:, 1]]
                score = align(own, rows[:, 0], begin, end, [texts[i] for i in rows[:, 1]])
                hit = score >= min_score
                ids = doc_ids.take(pa.array(rows[hit, 0] + part.start))
                columns = [ids, item_ids.take(pa.array(rows[hit, 1])), pa.array(score[hit])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score"])

    return docs.mapInArrow(search, "doc_id bigint, item_id bigint, score double")


def _hits(own: Pieces, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the texts that are in sorted ``known``: their numbers, places in ``known``, and each text's first run."""
    runs, offsets = shingles(own, SEED_WORDS)
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64), offsets
    place = np.minimum(np.searchsorted(known, runs), len(known) - 1)
    at = np.flatnonzero(known[place] == runs)
    return at, place[at], offsets


def align(
    own: Pieces, doc: np.ndarray, begin: np.ndarray, end: np.ndarray, items: list[np.ndarray], batch: int = 2048
) -> np.ndarray:
    """Smith-Waterman score of each item within words ``begin`` to ``end`` of its document, as a share of the item's words.

    A matching word counts 1; a changed, added or missing word costs 1/2.
    """
    scores = np.zeros(len(items))
    begin, end = np.maximum(begin, own.offsets[doc]), np.minimum(end, own.offsets[doc + 1])
    order = np.argsort([len(x) for x in items], kind="stable")  # alike lengths share arrays
    for rows in np.split(order, range(batch, len(order), batch)):
        if not len(rows):
            continue
        length = np.array([len(items[i]) for i in rows])
        width = int(length.max())
        words_of = np.zeros((len(rows), width), np.uint64)
        for k, i in enumerate(rows):
            words_of[k, : length[k]] = items[i]
        inside = np.arange(width) < length[:, None]
        first, stop = begin[rows], end[rows]
        cost = np.arange(width) / 2
        best, row = np.zeros(len(rows)), np.zeros((len(rows), width + 1))
        for step in range(int((stop - first).max())):
            at = first + step
            word = own.hashes[np.minimum(at, len(own.hashes) - 1)]
            match = np.where((words_of == word[:, None]) & inside, 1.0, -0.5)
            cell = np.maximum(np.maximum(row[:, :-1] + match, row[:, 1:] - 0.5), 0)
            cell = np.maximum.accumulate(cell + cost, axis=1) - cost
            cell[at >= stop] = 0
            row[:, 1:] = cell
            best = np.maximum(best, cell.max(axis=1))
        scores[rows] = best / length
    return scores


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    return docs.join(contaminated(docs, benchmark, min_score).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it aligns."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
