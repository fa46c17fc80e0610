"""Finding vectors that are nearly equal, by filters that cover the sphere with caps.

Each vector is decoded to the filters of three random product codes that it is
closest to (see :mod:`tidemark.llm.capcodes`).  Two vectors at the wanted cosine
share a filter but for one pair in 100,000, while unrelated ones seldom do.
Vectors are joined on their filters and confirmed by their exact cosine.

* Equal vectors with equal labels are one node from the start.
* Filters are first counted by id alone; vectors travel only to filters that
  they share with others.
* Uncrowded filters share a task; a crowded one is cut into blocks, and each
  pair of blocks is a task of its own.
* A pair that shares several filters counts in the first of them.  Tasks return
  a number of links for each vector and as many links as keep groups together,
  never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import ragged
from tidemark.llm.capcodes import CapCode, needed_slack
from tidemark.llm.components import connected_components
from tidemark.llm.tables import stored
from tidemark.llm.vectors import matrix, usable
from tidemark.sources.tables import read_table

CODES = 3
#: How likely a pair at the wanted cosine may be to share no filter.
MISSED = 1e-5
#: Filters of a code for each vector in the table.
FILTERS_PER_VECTOR = 4
#: Vectors of one filter that are compared in one task; a pair of blocks has up to twice as many.
BLOCK_VECTORS = 512
#: Vectors whose uncrowded filters share a task; each has some forty filters.
TASK_VECTORS = 1000
#: Filters of at most this many vectors are looked through together.
FEW = 32
#: Pairs whose cosines are computed at a time.
PAIRS = 1 << 16


def near_vectors(
    spark: SparkSession, df: DataFrame, cosine: float = 0.93, vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal labels whose cosine is at least ``cosine``.

    Returns for every row vec_id, n_links (other vectors linked with it),
    component_id (the smallest vec_id that can be reached over links) and kept
    (whether the row is that one).  Rows without label or vec_id, with a vector
    that is null, zero, not finite or shorter than the others, are linked with
    nothing.  Rows that repeat a vec_id count as vectors of their own; if their
    vectors differ, each has the links of all of them.
    """
    vector = F.col(vector_col)
    rows = df.select("vec_id", F.col(label_col).alias("label"), vector.alias("vector"))
    good, n_rows, dims = usable(rows.where("vec_id IS NOT NULL AND label IS NOT NULL"), "vector")
    good = good.where(F.exists("vector", lambda x: x != 0))
    alone = {"n_links": F.lit(0).cast("bigint"), "component_id": F.col("vec_id"), "kept": F.lit(True)}
    if not n_rows:
        return rows.select("vec_id").withColumns(alone)

    key = ["label", "hash_a", "hash_b"]
    hashed = lambda frame: frame.withColumns({k: F.xxhash64(F.lit(k), "vector") for k in key[1:]})
    same = hashed(good).groupBy(key).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    nodes = stored(spark, _with_filters(same, cosine, n_rows, dims), "vector-filters")
    links = stored(spark, _links(nodes, cosine, dims, n_rows), "vector-links")
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(spark, links.select("node", "other"))
    found = (
        nodes.select(*key, "node", "copies")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .select(*key, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    known = hashed(rows).select("vec_id", *key).join(found, key, "left").where("vec_id IS NOT NULL")
    nameless = rows.where("vec_id IS NULL").select("vec_id").withColumns(alone)
    return known.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id")).unionByName(nameless)


def _units(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as doubles of length 1; scaled by their largest component first, so that squares neither vanish nor overflow."""
    vectors = matrix(column, dims).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _with_filters(nodes: DataFrame, cosine: float, n_rows: int, dims: int) -> DataFrame:
    """``nodes`` with the ascending list of filters that each vector falls into."""
    n_filters = FILTERS_PER_VECTOR * n_rows
    slack = needed_slack(CapCode(dims, n_filters, 0), cosine, MISSED ** (1 / CODES))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = [CapCode(dims, n_filters, seed) for seed in range(CODES)]
        for batch in batches:
            units = _units(batch.column("vector"), dims)
            found = [code.near(units, slack)[:2] for code in codes]
            row = np.concatenate([r for r, _ in found])
            name = np.concatenate([f * CODES + seed for seed, (_, f) in enumerate(found)])
            order = np.lexsort((name, row))
            offsets = np.searchsorted(row[order], np.arange(len(units) + 1)).astype(np.int32)
            filters = pa.ListArray.from_arrays(offsets, name[order])
            yield pa.RecordBatch.from_arrays([*batch.columns, filters], [*batch.schema.names, "filters"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInArrow(decode, f"{names}, filters array<bigint>")


def _links(nodes: DataFrame, cosine: float, dims: int, n_rows: int) -> DataFrame:
    """For vectors compared in a task: (node, other, n), the ``n`` rows linked with it there and one end of its group."""
    name = ["node", "hash_a"]
    places = nodes.select(*name, "label", F.explode("filters").alias("filter"))
    crowds = places.groupBy("label", "filter").agg(F.count("*").alias("crowd")).where("crowd > 1")
    shared = places.join(crowds, ["label", "filter"]).groupBy(name).agg(
        F.collect_list(F.struct("filter", "crowd")).alias("shared")
    )
    blocks = F.ceil(F.col("crowd") / BLOCK_VECTORS)
    bucket = F.xxhash64("label", "filter")
    packs = n_rows // TASK_VECTORS + 1
    tasks = (
        nodes.join(shared, name)
        .select("node", "hash_a", "label", "copies", "vector", "filters", F.inline("shared"))
        .withColumns({"bucket": bucket, "own": F.pmod("hash_a", blocks)})
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .select(
            "node", "copies", "vector", "filters", "filter", "bucket", "own",
            # uncrowded filters share a task
            F.when(blocks == 1, F.pmod("bucket", F.lit(packs))).otherwise(F.col("bucket")).alias("task"),
            F.least("own", "other").alias("left_block"),
            F.greatest("own", "other").alias("right_block"),
        )
    )

    def compare(rows: pa.Table) -> pa.Table:
        column = lambda name: rows.column(name).combine_chunks()
        node, copies, filter_, bucket, own = (
            column(c).to_numpy(zero_copy_only=False) for c in ("node", "copies", "filter", "bucket", "own")
        )
        units = _units(column("vector"), dims)
        lists = column("filters")
        filters, offsets = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        across = rows.column("left_block")[0] != rows.column("right_block")[0]
        found = [np.zeros((3, 0), np.int64)]
        for members in _promising(bucket, units, cosine):
            near = units[members] @ units[members].T >= cosine
            np.fill_diagonal(near, False)
            if across:
                near &= own[members][:, None] != own[members]
            some = near.any(axis=1)
            members, near = members[some], near[some][:, some]
            if not len(members):
                continue
            near &= ~_met_before(filters, offsets, members, filter_[members[0]])
            linked = near.any(axis=1)
            ends = node[members[_groups(near)]]
            found.append(np.array([node[members], ends, near @ copies[members]])[:, linked])
        return pa.table(dict(zip(("node", "other", "n"), np.concatenate(found, axis=1), strict=True)))

    return tasks.groupBy("task", "left_block", "right_block").applyInArrow(compare, "node bigint, other bigint, n bigint")


def _promising(bucket: np.ndarray, units: np.ndarray, cosine: float) -> Iterator[np.ndarray]:
    """Rows of each bucket that is large or holds a pair at ``cosine``."""
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0))
    sizes = np.diff(np.append(starts, len(order)))
    chosen = sizes > FEW
    ends = np.repeat(starts + sizes, sizes)
    after = np.where(np.repeat(chosen, sizes), 0, ends - np.arange(len(order)) - 1)  # later rows of the same bucket
    owner = np.repeat(np.arange(len(starts)), sizes)
    for at in range(0, len(order), PAIRS // FEW):
        count = after[at : at + PAIRS // FEW]
        one = np.repeat(np.arange(at, at + len(count)), count)
        other = ragged(np.arange(at, at + len(count)) + 1, count)
        # a little lower, as the order of summation may differ
        near = np.einsum("ij,ij->i", units[order[one]], units[order[other]]) >= cosine - 1e-9
        chosen[owner[one[near]]] = True
    for k in np.flatnonzero(chosen):
        yield order[starts[k] : starts[k] + sizes[k]]


def _met_before(filters: np.ndarray, offsets: np.ndarray, members: np.ndarray, here: int) -> np.ndarray:
    """Which pairs of ``members`` share a filter that comes before ``here``."""
    sizes = offsets[members + 1] - offsets[members]
    names, row = filters[ragged(offsets[members], sizes)], np.repeat(np.arange(len(members)), sizes)
    _, place, count = np.unique(names, return_inverse=True, return_counts=True)
    useful = (names < here) & (count[place] > 1)
    _, place = np.unique(place[useful], return_inverse=True)
    within = np.zeros((len(members), int(place.max(initial=-1)) + 1), np.float32)
    within[row[useful], place] = 1
    return within @ within.T > 0


def _groups(near: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the first row that it can reach."""
    first = np.arange(len(near))
    while True:
        lower = np.minimum(first, np.where(near, first, len(near)).min(axis=1, initial=len(near)))
        if (lower == first).all():
            return first
        first = lower


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors with the group of near copies of equal label that each belongs to."""
    return near_vectors(spark, read_table(spark, data_dir, "embeddings"))
