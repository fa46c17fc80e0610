"""Finding documents that are nearly equal, by MinHash with exact confirmation.

A document is the set of its 5-word shingles.  Two permutations give the whole
signature: the first scatters the shingles over a ring, the second, shifted by
one place more for each coordinate, ranks the ring's places; a coordinate is
the lowest rank in the set.  Documents that agree on all coordinates of a band
may be near copies.

* Documents with equal sets are one node from the start.
* Documents that share a band with others form families, which hold every pair
  that could be linked.
* Families are compared on full sets.  Small ones share a task; a large one is
  cut into blocks, and each pair of blocks is a task of its own, so no task
  grows with the family.  Only as many links leave a task as keep its groups
  together.

A band has 5 coordinates.  There are as many bands as it takes for a pair at the
wanted similarity to share none with a probability of about one in 100,000: 20
at 0.85, 29 at 0.8.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import mixed, ragged, returning_memory, shingles, slices, words
from tidemark.llm.components import connected_components
from tidemark.llm.tables import likely_among, stored
from tidemark.sources.tables import read_table

SHINGLE_WORDS = 5
BAND_ROWS = 5
#: How likely a pair at the wanted similarity may be to share no band.
MISSED = 1e-5
#: Places on the ring that the permutations work on.
RING = 1 << 18
#: Shingles compared in one task; a pair of blocks has up to twice as many.
BLOCK_SHINGLES = 250_000


def word_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingles of texts, slice by slice: first and last row, hashes, each text's first hash."""
    for part in slices(column, lower=True):
        runs, offsets = shingles(words(part), size)
        sets = [np.unique(runs[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield part.start, part.stop, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def circulant_signature(hashes: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """A row of ``coordinates`` numbers for each set; no set may be empty."""
    scatter, rank = (np.random.default_rng(seed).permutation(RING).astype(np.int32) for seed in (1, 2))
    place = scatter[(hashes & np.uint64(RING - 1)).astype(np.int64)]
    ring = np.concatenate([rank, rank[:coordinates]])
    signature = np.empty((len(offsets) - 1, coordinates), np.int32)
    for shift in range(coordinates):
        signature[:, shift] = np.minimum.reduceat(ring[shift:][place], offsets[:-1])
    return signature


def bands_for(percent: int) -> int:
    """Bands needed to find pairs whose similarity is ``percent`` or more."""
    return 1 if percent >= 100 else round(math.log(MISSED) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def signatures(docs: DataFrame, bands: int) -> DataFrame:
    """Per document: set size, a 128-bit hash of the set, and a key for each of ``bands`` bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, hashes, offsets in word_sets(batch.column(1)):
                size = np.diff(offsets)
                some = np.flatnonzero(size)
                first, second = np.zeros((2, len(size)), np.uint64)
                keys = np.zeros((len(size), bands), np.uint64)
                if len(some):
                    begins = offsets[:-1][some]
                    first[some] = np.add.reduceat(mixed(hashes + np.uint64(1)), begins)
                    second[some] = np.add.reduceat(mixed(~hashes), begins)
                    rows = circulant_signature(hashes, np.append(begins, len(hashes)), bands * BAND_ROWS)
                    for k in range(BAND_ROWS):
                        keys[some] = mixed(keys[some] + rows[:, k::BAND_ROWS].astype(np.uint64) + np.uint64(1))
                lists = pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.view(np.int64).ravel()
                )
                columns = [batch.column(0).slice(start, stop - start), pa.array(size.astype(np.int64))]
                columns += [pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    return source.mapInArrow(returning_memory(sign), schema)


def spanning_links(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of sets with ``100 * intersection >= percent * union``, enough of them to join all such sets.

    Sets are visited along links, and each is held against the sets not yet
    reached, so a group of many near copies takes few comparisons.
    """
    size = np.diff(offsets)
    owner = np.repeat(np.arange(len(size)), size)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(ranked)))
    code = np.empty(len(hashes), np.int64)
    code[order] = np.cumsum(new) - 1
    having = owner[order]  # sets that have a shingle, shingle by shingle
    waiting = np.ones(len(size), bool)
    links = []
    for seed in range(len(size)):
        stack = [seed] if waiting[seed] else []
        waiting[seed] = False
        while stack:
            one = stack.pop()
            own = code[offsets[one] : offsets[one + 1]]
            own = own[count[own] > 1]
            if not len(own):
                continue
            found, common = np.unique(having[ragged(first[own], count[own])], return_counts=True)
            near = found[waiting[found] & (100 * common >= percent * (size[one] + size[found] - common))]
            waiting[near] = False
            links += [(one, other) for other in near.tolist()]
            stack += near.tolist()
    return links


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have ``100 * intersection >= percent * union``.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that can be
    reached over links) and kept (whether the document is that one).  A text
    without words is linked with nothing.  Rows of the same doc_id count as one
    document.  A row without doc_id joins the group of a document with the same
    shingles, else it stays by itself, kept and with a null component.
    """
    signed = stored(spark, signatures(docs, bands_for(percent)), "signatures")
    key = ["n_shingles", "set_a", "set_b"]
    same = signed.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    nodes = stored(spark, same, "distinct-sets")

    bands = nodes.where("first_id IS NOT NULL").select("first_id", F.posexplode("bands").alias("band", "key"))
    hubs = bands.groupBy("band", "key").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(spark, bands.join(hubs, ["band", "key"]).select("first_id", "hub"))
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())

    groups = connected_components(spark, _confirmed_links(spark, docs, nodes, families, percent))
    first = nodes.join(groups, nodes["first_id"] == groups["node"], "left").select(
        *key, F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.drop("bands")
        .join(first, key, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _confirmed_links(
    spark: SparkSession, docs: DataFrame, nodes: DataFrame, families: DataFrame, percent: int
) -> DataFrame:
    """Links between members of the same family, found on their full sets."""
    members = families.join(nodes, families["node"] == nodes["first_id"]).select("node", "component", "n_shingles")
    members = stored(spark, members, "family-members")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    small = members.join(sizes.where("blocks = 1"), "component").agg(F.sum("n_shingles")).first()[0] or 0
    packs = small // BLOCK_SHINGLES + 1

    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(own)).otherwise(
        F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda x: x != F.col("own"))
    ))
    tasks = (
        members.join(sizes, "component")
        .withColumn("own", own)
        .select("node", "component", "blocks", "own", other.alias("other"))
        .select(
            "node",
            # small families share a task; negative numbers keep them apart from large ones
            F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("component"), F.lit(packs)))
            .otherwise(F.col("component")).alias("family"),
            F.least("own", "other").alias("left_block"),
            F.greatest("own", "other").alias("right_block"),
        )
    )
    texts = likely_among(docs.select(F.col("doc_id").cast("bigint").alias("node"), "text"), members, "node")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found, sizes = [], [np.zeros(1, np.int64)]
        for _, _, hashes, offsets in word_sets(pa.array(rows["text"], pa.string())):
            found.append(hashes)
            sizes.append(np.diff(offsets))
        links = spanning_links(np.concatenate(found), np.cumsum(np.concatenate(sizes)), percent)
        ids = rows["node"].to_numpy()
        return pd.DataFrame({"a": ids[[x for x, _ in links]], "b": ids[[y for _, y in links]]}, dtype="int64")

    return tasks.join(texts, "node").groupBy("family", "left_block", "right_block").applyInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the group of near copies that each belongs to."""
    return near_duplicates(spark, read_table(spark, data_dir, "documents"))
