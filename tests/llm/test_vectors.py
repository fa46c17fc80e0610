"""Near copies, codes and hard negatives of vectors against brute force on small rows that the tests make up."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.capcodes import CapCode, needed_slack
from tidemark.llm.caps import embedding_copies, near_vectors
from tidemark.llm.codebooks import embedding_codes, vector_codes
from tidemark.llm.hilbert import flat_blocks, hilbert_order, nearest_entries, shortlists
from tidemark.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, node string, filter long, score double"
ODD = [None, [], [float("nan")] * 16, [float("inf")] + [0.5] * 15, [0.1, None] * 8, [1.0] * 8]


def vectors(seed=1, dims=16, rows=400):
    """Random vectors with groups of like ones, equal ones, zero vectors, unusable ones, and columns of clashing names."""
    rng = np.random.default_rng(seed)
    made = rng.standard_normal((rows, dims))
    made[50:90] = made[50] + 0.1 * rng.standard_normal((40, dims))  # one hot group
    made[100:110] = made[100]
    made[110:120] = made[110] * np.linspace(1, 3, 10)[:, None]
    made[130] = 0
    labels = rng.integers(0, 3, rows)
    labels[50:115] = 1
    data = [(i, v, int(k)) for i, (v, k) in enumerate(zip(made.astype(np.float32).tolist(), labels, strict=True))]
    data += [(1000 + i, v, 1) for i, v in enumerate(ODD)] + [(1100, made[50].tolist(), None), (None, made[50].tolist(), 1)]
    return [(*row, "x", 7, 0.5) for row in data]


def usable(rows, label=True):
    return [
        r for r in rows
        if r[0] is not None and r[1] and len(r[1]) == 16 and all(x is not None and math.isfinite(x) for x in r[1])
        and not (label and r[2] is None)
    ]


def test_pairs_share_a_filter_as_often_as_promised():
    code = CapCode(64, 20_000, 5)
    slack = needed_slack(code, 0.93, 0.02)
    rng = np.random.default_rng(9)
    one, other = rng.standard_normal((2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other = 0.93 * one + math.sqrt(1 - 0.93**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    pairs = [set(zip(*code.near(x, slack)[:2], strict=True)) for x in (one, other)]
    assert len({row for row, _ in pairs[0] & pairs[1]}) > 0.97 * 3000


def test_near_vectors(spark):
    rows = vectors()
    good = [r for r in usable(rows) if any(r[1])]
    units = np.array([r[1] for r in good]) / np.linalg.norm([r[1] for r in good], axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    reach = np.linalg.matrix_power((near | np.eye(len(near), dtype=bool)).astype(float), 8) > 0
    wanted = {r[0]: (0, r[0], True) for r in rows}
    wanted |= {r[0]: (int(n), good[k.argmax()][0], bool(good[k.argmax()][0] == r[0])) for r, n, k in zip(good, near.sum(1), reach, strict=True)}
    found = near_vectors(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and sum(n > 30 for n, _, _ in wanted.values()) > 30
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == wanted


def test_near_vectors_in_many_blocks(spark, monkeypatch):
    rows = [r for r in vectors(2) if r[0] is not None]
    df = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(near_vectors(spark, df).collect())
    monkeypatch.setattr("tidemark.llm.caps.BLOCK_VECTORS", 7)
    assert sorted(near_vectors(spark, df).collect()) == whole


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(1 << 10)] * 2, indexing="ij"), -1).reshape(-1, 2)
    steps = np.abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_shortlists_hold_the_nearest_entry():
    rng = np.random.default_rng(4)
    points, entries = rng.integers(-9, 9, (500, 3)), rng.integers(-9, 9, (20, 3))
    entries[7] = entries[3]  # a tie
    blocks = flat_blocks(points[hilbert_order(points)], 8)
    listed = shortlists(blocks.low, blocks.high, entries)
    choice, distance = nearest_entries(blocks.points, listed, entries)
    apart = ((blocks.points[:, :, None] - entries) ** 2).sum(axis=3)
    assert (choice == apart.argmin(axis=2)).all() and (distance == apart.min(axis=2)).all()
    assert listed.mean() < 0.7 and blocks.total.sum() == points.sum()


def plain_codes(rows, parts, entries, rounds):
    """Codes by the definition, one vector at a time."""
    rows = sorted(usable(rows, label=False))
    cut = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int).reshape(len(rows), parts, -1)
    books = cut[:entries].copy()
    for step in range(rounds + 1):
        apart = ((cut[:, None] - books) ** 2).sum(axis=3)
        near = apart.argmin(axis=1)
        for k, p in np.ndindex(*books.shape[:2]) if step < rounds else ():
            if (near[:, p] == k).any():
                books[k, p] = [int(x) // int((near[:, p] == k).sum()) for x in cut[near[:, p] == k, p].sum(axis=0)]
    error = apart.min(axis=1).sum(axis=1)
    by_label = Counter()
    for r, e in zip(rows, error, strict=True):
        by_label[r[2]] += int(e)
    digest = hashlib.sha256(",".join(str(x) for x in books.swapaxes(0, 1).ravel()).encode()).hexdigest()
    return [(r[0], bytes(n.tolist()).hex(), int(e), by_label[r[2]], digest) for r, n, e in zip(rows, near, error, strict=True)]


@pytest.mark.parametrize("parts, entries, rounds", [(4, 8, 2), (16, 500, 1), (1, 3, 0)])
def test_vector_codes(spark, parts, entries, rounds):
    rows = [r for r in vectors(3) if r[0] is not None]
    entries = min(entries, 200)
    found = vector_codes(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), parts, entries, rounds)
    assert sorted(map(tuple, found.collect())) == plain_codes(rows, parts, entries, rounds)


def test_codes_need_equal_parts(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes(spark, spark.createDataFrame(vectors(), SCHEMA), parts=5)


def plain_negatives(rows):
    """Every anchor's positives and negatives by the definition."""
    rows = sorted(usable(rows))
    whole = [[math.floor(256 * float(np.float32(x))) for x in r[1]] for r in rows]
    found = []
    for anchor, own in zip(rows, whole, strict=True):
        if anchor[0] % 10:
            continue
        scored = sorted(
            ((-sum(a * b for a, b in zip(own, other, strict=True)), r[0], r[2]) for r, other in zip(rows, whole, strict=True) if r is not anchor)
        )
        for positive, pid, _ in [x for x in scored if x[2] == anchor[2]][:5]:
            inside = [x for x in scored if x[2] != anchor[2] and -50 * positive <= -100 * x[0] <= -95 * positive][:3]
            found += [(anchor[0], pid, k, nid, -positive, -score) for k, (score, nid, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [1 << 22, 16 * 40])
def test_hard_negatives(spark, monkeypatch, tile):
    monkeypatch.setattr("tidemark.llm.negatives.TILE_VALUES", tile)
    monkeypatch.setattr("tidemark.llm.negatives.BLOCK_ROWS", 5)
    rows = vectors(6)
    found = hard_negatives(spark.createDataFrame(rows + rows[:20], SCHEMA), F.col("vec_id") % 10 == 0)
    wanted = plain_negatives(rows)
    assert wanted and sorted(map(tuple, found.collect())) == wanted


def test_empty_tables(spark):
    none, unusable = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, None, 1, "x", 7, 0.5)], SCHEMA)
    assert near_vectors(spark, none).count() == vector_codes(spark, none).count() == 0
    assert hard_negatives(none, F.col("vec_id") == 1).count() == hard_negatives(unusable, F.col("vec_id") == 1).count() == 0
    assert vector_codes(spark, unusable).count() == 0
    assert [tuple(r) for r in near_vectors(spark, unusable).collect()] == [(1, 0, 1, True)]


def test_registered_reports_cover_their_tables(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    copies, codes = embedding_copies(spark, odd), embedding_codes(spark, odd)
    assert copies.count() == table.count()
    assert codes.count() == table.where("embedding IS NOT NULL").count()
    assert {len(r.code) for r in codes.collect()} == {32}
