"""Mining hard negatives: for each anchor and similar item of its label, close items of other labels.

Every vector stores its angles to a few reference directions.  By the triangle
inequality on the sphere they bound the angle between an anchor and a whole
block of vectors; times the norms, that bounds their scores.  Only blocks whose
bounds overlap the wanted window of scores are scored, in whole numbers.

Anchors and rows meet in tiles: a group of rows and a block of anchors make one
task, whose size doesn't depend on the table.  A tile returns its best few rows
for each anchor, and the best of all tiles are the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.buffers import ragged
from tidemark.llm.tables import stored
from tidemark.llm.vectors import matrix, usable, whole_numbers

#: Reference directions, taken from rows that a hash of the id picks: a large group of like vectors is sure to have one.
REFERENCES = 16
#: Components of all rows of a tile, and of all its anchors.
TILE_VALUES = 1 << 22
#: Rows in a block, and anchors that are scored at a time.
BLOCK_ROWS, BATCH_ANCHORS = 128, 64
#: What rounding may add to an angle: twice the largest error of an arc cosine near 1, and some more.
ANGLE_ERROR = 1e-6


def hard_negatives(
    df: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` holds, a condition on vec_id.

    A score is the inner product of two vectors of components ``floor(scale * x)``;
    higher scores come first, and among equal ones the smaller vec_id.  An
    anchor's positives are its first ``positives`` other rows of the same label.
    For each of them, the first ``negatives`` rows of other labels follow that
    score between ``least_percent`` and ``most_percent`` of the positive.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; a positive without such a row has none.  Rows without vec_id
    or label take no part, nor do vectors that are null, not finite or shorter
    than others.  Of rows that repeat a vec_id, the one with the smallest label
    and vector counts.
    """
    spark = df.sparkSession
    rows = df.select("vec_id", F.xxhash64(F.col(label_col)).alias("kind"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    good, n_rows, dims = usable(rows.where("vec_id IS NOT NULL AND label IS NOT NULL"), "vector")
    if not n_rows:
        empty = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        return spark.createDataFrame([], empty)
    one = good.groupBy("vec_id").agg(F.min(F.struct("label", "kind", "vector")).alias("row")).select("vec_id", "row.kind", "row.vector")
    table = stored(spark, _with_angles(one, scale, dims), "vector-angles")
    chosen = table.where(anchors)
    side = max(1, TILE_VALUES // dims)
    groups = max(n_rows // side + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = chosen.count() // side + 1

    ranked = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    best = lambda found, count: found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)
    same = best(_tiles(table, chosen.withColumn("wanted", F.array().cast("array<bigint>")), groups, blocks, dims, _alike(positives)), positives)
    same = stored(
        spark, same.selectExpr("anchor_id", "rank AS slot", "other_id AS positive_id", "score AS positive_score"), "positives"
    )
    scores = F.array_sort(F.collect_list(F.struct("slot", "positive_score")))
    wanted = same.groupBy(F.col("anchor_id").alias("vec_id")).agg(scores["positive_score"].alias("wanted"))
    searching = chosen.join(wanted, "vec_id").select(*chosen.columns, "wanted")
    unlike = best(_tiles(table, searching, groups, blocks, dims, _unlike(negatives, least_percent, most_percent)), negatives)
    return same.join(unlike, ["anchor_id", "slot"]).selectExpr(
        "anchor_id", "positive_id", "rank", "other_id AS negative_id", "positive_score", "score AS negative_score"
    )


def _with_angles(rows: DataFrame, scale: int, dims: int) -> DataFrame:
    """Rows with their whole-number vector, its norm and its angles to the reference directions."""
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("vector").collect()
    references = whole_numbers(np.array([r.vector for r in picked]), scale).astype(np.float64)
    references /= np.maximum(np.linalg.norm(references, axis=1, keepdims=True), 1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_numbers(matrix(batch.column("vector"), dims), scale)
            norms = np.linalg.norm(whole.astype(np.float64), axis=1)
            angles = np.arccos(np.clip(whole @ references.T / np.maximum(norms, 1)[:, None], -1, 1))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]) for x in (whole.astype(np.int32), angles)]
            columns = [batch.column("vec_id"), batch.column("kind"), pa.array(norms)]
            columns += [x.cast(pa.list_(x.type.value_type)) for x in lists]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "kind", "norm", "whole", "angles"])

    return rows.mapInArrow(measure, "vec_id bigint, kind bigint, norm double, whole array<int>, angles array<double>")


class Rows:
    """One side of a tile, sorted by label, nearest reference and the angle to it."""

    def __init__(self, table: pa.Table, dims: int):
        column = lambda name: table.column(name).combine_chunks()
        angles = matrix(column("angles"), len(table.column("angles")[0]))
        nearest = angles.argmin(axis=1)
        kind = column("kind").to_numpy()
        order = np.lexsort((angles[np.arange(len(angles)), nearest], nearest, kind))
        self.order = order
        self.ids, self.kind = column("vec_id").to_numpy()[order], kind[order]
        self.norm, self.angles = column("norm").to_numpy()[order], angles[order]
        self.whole = matrix(column("whole"), dims)[order]
        #: Blocks don't run across labels.
        first = np.flatnonzero(np.append(True, np.diff(self.kind) != 0))
        ends = np.append(first[1:], len(order))
        self.starts = np.concatenate([np.arange(a, b, BLOCK_ROWS) for a, b in zip(first, ends, strict=True)])
        self.sizes = np.diff(np.append(self.starts, len(order)))


def score_bounds(anchors: Rows, part: slice, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any row of each block."""
    angle = anchors.angles[part, None]
    low = np.minimum.reduceat(rows.angles, rows.starts)
    high = np.maximum.reduceat(rows.angles, rows.starts)
    near = np.maximum(low - angle, angle - high).max(axis=2) - ANGLE_ERROR
    far = np.minimum(angle + high, 2 * np.pi - angle - low).min(axis=2) + ANGLE_ERROR
    most, least = np.cos(np.clip(near, 0, np.pi)), np.cos(np.clip(far, 0, np.pi))
    short, long = np.minimum.reduceat(rows.norm, rows.starts), np.maximum.reduceat(rows.norm, rows.starts)
    norm = anchors.norm[part, None]
    spare = 1 + norm * long * 1e-12
    return norm * least * np.where(least < 0, long, short) - spare, norm * most * np.where(most < 0, short, long) + spare


def first_scores(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores; the smaller id wins a tie."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def _alike(count: int) -> tuple[Callable, Callable]:
    """Choosing an anchor's first ``count`` other rows of its label."""

    def needed(anchors: Rows, part: slice, wanted: list, rows: Rows, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        same = rows.kind[rows.starts] == anchors.kind[part, None]
        # so many rows, and the anchor itself, are sure to score as high as the block that completes their number
        low = np.where(same, low, -np.inf)
        order = np.argsort(-low, axis=1)
        complete = (np.cumsum(rows.sizes[order], axis=1) > count).argmax(axis=1)
        sure = np.take_along_axis(low, np.take_along_axis(order, complete[:, None], axis=1), axis=1)
        return same & ((high >= sure) | (rows.sizes.sum() <= count))

    def choose(anchor: int, kind: int, wanted: np.ndarray, ids: np.ndarray, kinds: np.ndarray, scores: np.ndarray):
        others = np.flatnonzero((kinds == kind) & (ids != anchor))
        yield 0, others[first_scores(scores[others], ids[others], count)]

    return needed, choose


def _unlike(count: int, least: int, most: int) -> tuple[Callable, Callable]:
    """Choosing the first ``count`` rows of other labels in the window of each positive."""
    window = lambda scores: (-(-least * scores // 100), most * scores // 100)

    def needed(anchors: Rows, part: slice, wanted: list, rows: Rows, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        overlap = np.zeros(low.shape, bool)
        for k, scores in enumerate(wanted[part]):
            for bottom, top in zip(*window(scores), strict=True):
                overlap[k] |= (high[k] >= bottom) & (low[k] <= top) & (bottom <= top)
        return overlap & (rows.kind[rows.starts] != anchors.kind[part, None])

    def choose(anchor: int, kind: int, wanted: np.ndarray, ids: np.ndarray, kinds: np.ndarray, scores: np.ndarray):
        for slot, (bottom, top) in enumerate(zip(*window(wanted), strict=True), 1):
            inside = np.flatnonzero((scores >= bottom) & (scores <= top) & (kinds != kind))
            yield slot, inside[first_scores(scores[inside], ids[inside], count)]

    return needed, choose


def _tiles(table: DataFrame, anchors: DataFrame, groups: int, blocks: int, dims: int, rule: tuple[Callable, Callable]) -> DataFrame:
    """The rows that ``rule`` chooses for each anchor in each tile: (anchor_id, slot, other_id, score)."""
    needed, choose = rule
    tile = ["row_group", "anchor_block"]
    place = lambda salt, count: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if len(left) and len(right):
            rows, asked = Rows(left, dims), Rows(right, dims)
            wanted = [np.array(x, np.int64) for x in right.column("wanted").take(pa.array(asked.order)).to_pylist()]
            exact = np.float64 if rows.norm.max() * asked.norm.max() < 1 << 52 else np.int64
            for at in range(0, len(asked.ids), BATCH_ANCHORS):
                part = slice(at, at + BATCH_ANCHORS)
                used = needed(asked, part, wanted, rows, *score_bounds(asked, part, rows)).any(axis=0)
                near = ragged(rows.starts[used], rows.sizes[used])
                scores = (asked.whole[part].astype(exact) @ rows.whole[near].astype(exact).T).astype(np.int64)
                for k, own in enumerate(scores, at):
                    anchor, kind = asked.ids[k], asked.kind[k]
                    for slot, at_best in choose(anchor, kind, wanted[k], rows.ids[near], rows.kind[near], own):
                        count = len(at_best)
                        found.append(np.array([np.full(count, anchor), np.full(count, slot), rows.ids[near[at_best]], own[at_best]]))
        return pa.table(dict(zip(("anchor_id", "slot", "other_id", "score"), np.concatenate(found, axis=1), strict=True)))

    left = table.withColumns({"row_group": place(1, groups), "anchor_block": every(blocks)}).groupBy(tile)
    # toDF gives the columns identities of their own, as both sides come from one table
    right = anchors.toDF(*anchors.columns).withColumns({"anchor_block": place(2, blocks), "row_group": every(groups)}).groupBy(tile)
    return left.cogroup(right).applyInArrow(meet, "anchor_id bigint, slot bigint, other_id bigint, score bigint")
