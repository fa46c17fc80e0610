"""Line dedup, near-duplicate search, components and decontamination against brute force on small rows."""

import random
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import drop_near_copies
from tidemark.llm.components import connected_components
from tidemark.llm.contamination import contaminated, drop_contaminated
from tidemark.llm.lines import drop_repeated_lines
from tidemark.llm.neardup import bands_for, near_duplicates
from tidemark.llm.perfecthash import PerfectHash
from tidemark.llm.tables import likely_among

SPACE = " \t\n\v\f\r"


def invented_text(rng, words, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def test_perfect_hash_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 5000, dtype=np.uint64))
    assert sorted(PerfectHash.build(keys).numbers(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).numbers(keys[:3])) == 3


def test_bitmap_filter_keeps_every_wanted_row(spark):
    rows = spark.range(200_000).selectExpr("id - 1000 AS node", "'x' AS text").union(spark.sql("SELECT NULL, 'y'"))
    wanted = rows.where("node % 40 = 7").select("node")
    left = likely_among(rows, wanted, "node")
    assert left.columns == ["node", "text"]
    assert left.join(wanted, "node").count() == wanted.count()
    assert left.count() < 1.1 * wanted.count()
    assert likely_among(rows, wanted.limit(0), "node").count() == 0


def test_components_of_a_long_chain_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(40)] + [(7, 7), (None, 3), (100, 90), (100, 90)]
    random.Random(1).shuffle(chain)
    found = connected_components(spark, spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 41)} | {100: 90}
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("min_docs, min_chars", [(3, 1), (2, 4)])
def test_repeated_lines(spark, min_docs, min_chars):
    rng = random.Random(5)
    lines = ["Shared  line", "shared  LINE \t", "Ünique", "", " ", "ab", "x\r", "É", "é"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 6))), "kept") for i in range(12)]
    rows += [(20, None, None), (21, "", "e"), (22, "only " * 30_000, "long"), (0, rows[0][1], "kept")]
    key = lambda x: "".join(c.lower() if c.isascii() else c for c in x.strip(SPACE))
    docs = Counter(k for _, t, _ in rows for k in {key(x) for x in (t or "").split("\n")} if len(k) >= min_chars)
    wanted = []
    for i, text, note in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if docs[key(x)] < min_docs]
        wanted.append((i, note, "\n".join(kept), len(own), len(own) - len(kept)))
    # the input has a column named like a result
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_lines string").withColumnRenamed("n_lines", "note")
    clash = frame.selectExpr("doc_id", "note", "text", "'old' AS N_Lines")
    found = drop_repeated_lines(spark, clash, min_docs=min_docs, min_chars=min_chars)
    assert found.columns == ["doc_id", "note", "text", "n_lines", "n_dropped"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, wanted))
    assert drop_repeated_lines(spark, frame.limit(0)).count() == 0


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(11)
    base = invented_text(rng, 150).split()
    rows = [(i, invented_text(rng, rng.randrange(1, 80))) for i in range(100, 140)]
    for i in range(60):  # copies with one to six words changed
        copy = list(base)
        for _ in range(rng.randrange(1, 7)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
        rows.append((i, " ".join(copy)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "A b c"), (204, "a  B\tc"), (205, rows[0][1].upper())]
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }


def test_near_duplicates_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.neardup.BLOCK_SHINGLES", 400)
    rng = random.Random(2)
    base = invented_text(rng, 200).split()
    rows = [(i, " ".join([*base[:i], f"n{i}", *base[i + 1 :]])) for i in range(30)] + [(None, "some text"), (50, "x")]
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 for i in range(30)} | {None: None, 50: 50}
    assert sum(r.kept for r in found) == 3


def test_training_data_keeps_one_of_two_texts_four_fifths_alike(spark):
    rng = random.Random(12)
    rows = []
    for i in range(0, 80, 2):
        text = invented_text(rng, 104).split()  # 100 shingles, of which two changed words touch ten
        copy = ["new" if k in (30, 70) else w for k, w in enumerate(text)]
        rows += [(i, " ".join(text)), (i + 1, " ".join(copy))]
    left = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in left.collect()) == list(range(0, 80, 2))
    assert bands_for(85) == 20 and bands_for(80) == 29


def test_benchmark_items_are_found_whole_and_edited(spark):
    rng = random.Random(4)
    items = [(i, invented_text(rng, 30)) for i in range(8)] + [(8, None), (9, ""), (1, None)]
    edited = items[2][1].split()
    edited[4], edited[15] = "other", "changed"
    del edited[22]
    filler = lambda: invented_text(rng, 60)
    docs = [(i, f"{filler()} {items[0][1].upper()}. {filler()}") for i in range(20)]  # one item in very many documents
    docs += [(30, f"{filler()} {' '.join(edited)}"), (31, items[3][1]), (32, None), (33, "")]
    docs += [(i, filler()) for i in range(40, 80)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(docs, bench).collect()}
    assert set(found) == {(i, 0) for i in range(20)} | {(30, 2), (31, 3)}
    assert found[31, 3] == 1 and 0.8 < found[30, 2] < 1
    assert drop_contaminated(docs, bench).count() == 42
    assert drop_contaminated(docs, bench.limit(0)).count() == 64


def alignment(item, text):
    best, row = 0, [0] * (len(item) + 1)
    for word in text:
        new = [0]
        for k, own in enumerate(item):
            new.append(max(0, row[k] + (1 if own == word else -0.5), row[k + 1] - 0.5, new[k] - 0.5))
        best, row = max(best, *new), new
    return best / len(item)


def test_edited_items_are_found_beside_whole_ones(spark):
    rng = random.Random(8)
    items = [invented_text(rng, rng.randrange(12, 50)).split() for _ in range(12)]
    docs = []
    for item in items:
        docs.append(item)
        docs.append([f"new{k}" if k % 5 == 2 else w for k, w in enumerate(item)])
        docs.append([x for k, w in enumerate(item) for x in ([w, "added"] if k % 2 else [w])])
        docs.append([w for w in item if rng.random() > 0.2])
        docs.append([w if rng.random() > 0.25 else "other" for w in item])
    docs = [invented_text(rng, 40).split() + d + invented_text(rng, 40).split() for d in docs]
    wanted = {(d, i): s for d, text in enumerate(docs) for i, item in enumerate(items) if (s := alignment(item, text)) >= 0.6}
    frame = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(frame, bench).collect()}
    assert len(wanted) > 40 and found == pytest.approx(wanted)


def test_item_after_many_repeats_of_its_first_words(spark):
    item = invented_text(random.Random(3), 38).split()
    # the second text makes other words of the item the commoner ones
    rows = [(1, " ".join(item[:3] * 60 + item)), (2, " ".join(item[10:20]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    assert [tuple(r) for r in contaminated(docs, bench).collect()] == [(1, 5, 1.0)]


def test_items_without_id_are_found_like_others(spark):
    text = invented_text(random.Random(12), 30)
    bench = spark.createDataFrame([(None, text), (4, None), (5, "other words entirely")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before {text} after"), (2, "clean")], "doc_id long, text string")
    assert [tuple(r) for r in contaminated(docs, bench).collect()] == [(1, None, 1.0)]
