"""Quality measures, packing and sharding against plain Python on small rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.fertility import judged, text_measures
from tidemark.llm.packing import pack, pack_lengths, token_pieces
from tidemark.llm.sharding import interleave
from tidemark.llm.tokens import vocabulary

TEXTS = [
    "The cat's HAT, isn't it? <|endoftext|> naïve café 12,345.67 ... !!", None, "", "  \n\t ", "é'S ünder score…!",
    "one two three four five six seven eight nine " * 6, "a | b | c # d\na | b | c # d\n\n\nx", "word " * 6000, "日本語 Ωmega ''s",
]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_measures(spark):
    docs = spark.createDataFrame([(i, None, t) for i, t in enumerate(TEXTS)], "doc_id long, lang string, text string")
    rows = judged(text_measures(docs, vocabulary("piece_bpe_32k.model"))).collect()
    assert {
        r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows
    } == {i: counts(t or "") for i, t in enumerate(TEXTS)}
    assert all(r.base_failed and not r.kept for r in rows)  # short or repetitive, all of them


def test_garbled_texts_fall_outside_their_peers(spark):
    rng = random.Random(6)
    prose = "the river runs past old houses where people talk about weather and bread every morning".split()
    rows = [(i, "en", " ".join(rng.choices(prose, k=100))) for i in range(80)]
    rows += [(100 + i, "en", " ".join(f"x{rng.randrange(10**6)}#%q" for _ in range(25))) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    measured = text_measures(docs, vocabulary("piece_bpe_32k.model"))
    assert {r.doc_id for r in judged(measured).where("kept").collect()} >= set(range(80))
    low = measured.selectExpr("doc_id", "chars_per_token").where("doc_id >= 100").agg({"chars_per_token": "max"}).first()[0]
    assert low < 2


MEASURED = (
    "doc_id long, lang string, n_words long, n_repeat_words long, n_tokens long, "
    "chars_per_token double, byte_share double, token_entropy double"
)


def prose_measures(count, lang="en"):
    """Made-up measures that vary by 0.2 around 2.2 characters per token and 6.5 bits."""
    return [
        (i, lang, 200, 0, 400, 2.2 + (i % 11 - 5) * 0.04, 0.0, 6.5 + (i * 7 % 11 - 5) * 0.04) for i in range(count)
    ]


def test_text_somewhat_low_in_two_measures_is_rejected(spark):
    rows = prose_measures(110) + [
        (200, "en", 200, 0, 400, 1.7, 0.0, 6.0), (201, "en", 200, 0, 400, 1.7, 0.0, 6.5), (202, "en", 200, 0, 400, 2.2, 0.0, 6.0)
    ]
    kept = {r.doc_id for r in judged(spark.createDataFrame(rows, MEASURED)).where("kept").collect()}
    assert kept == {*range(110), 201, 202}


def test_texts_with_few_peers_are_judged_by_wider_groups(spark):
    rows = prose_measures(110)
    for lang, tokens, at in (("en", 800, 200), ("en", 60_000, 210), ("is", 400, 220), (None, 60_000, 230)):
        rows += [(at, lang, 200, 0, tokens, 1.2, 0.0, 5.0), (at + 1, lang, 200, 0, tokens, 2.2, 0.0, 6.8)]
    kept = {r.doc_id for r in judged(spark.createDataFrame(rows, MEASURED)).where("kept").collect()}
    assert kept == {*range(110), 201, 211, 221, 231}


def test_pieces_have_the_tokenizers_own_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = defaultdict(list)
    for r in token_pieces(docs, path, length=64).orderBy("doc_id", "piece").collect():
        assert (r.piece, r.start) == (len(found[r.doc_id]) // 64, len(found[r.doc_id])) and 1 <= r.length <= 64
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}


def test_local_search_reaches_the_fewest_bins():
    # best fit needs three bins here, exchanges bring it down to two
    lengths = np.array([6, 5, 3, 2, 2, 2])
    bins = pack_lengths(lengths, 10)
    assert len(bins) == 2 and sorted(i for b in bins for i in b) == list(range(6))
    lengths = np.random.default_rng(1).integers(1, 900, 2000)
    bins = pack_lengths(lengths, 1000)
    assert max(lengths[b].sum() for b in bins) <= 1000 and sorted(i for b in bins for i in b) == list(range(2000))
    assert len(bins) <= 1.01 * lengths.sum() / 1000 + 1


def test_packed_rows_lie_gapless(spark):
    rng = random.Random(9)
    rows = [(i % 50, i // 50, rng.randrange(1, 101), "old") for i in range(300)] + [(1, 1, 100, "old")] * 2
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, offset string")
    found = pack(pieces, length=100, block_pieces=64).collect()
    assert len(found) == len(rows)
    bins = defaultdict(list)
    for r in found:
        bins[r.sequence_id].append((r.offset, r.length))
    for own in bins.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 100
    assert pack(pieces.limit(0)).count() == 0


def test_every_shard_has_the_mixture(spark):
    sources = ["big"] * 500 + ["small"] * 77 + [None] * 40 + [""] * 9
    rows = [(i, s, "x") for i, s in enumerate(sources)] + [(3, "big", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    found = interleave(spark, docs, shards=7).collect()
    slots, mixture = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        mixture[r.source, r.shard] += 1
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, n in Counter(s for _, s, _ in rows).items():
        assert all(abs(mixture[source, k] - n / 7) <= 1.5 for k in range(7))
    assert interleave(spark, docs.limit(0)).count() == 0


def test_many_small_sources_are_spread_over_the_order(spark):
    docs = spark.range(600).selectExpr("id AS doc_id", "concat('s', id) AS source")
    shards = Counter(r.shard for r in interleave(spark, docs, shards=6).where("doc_id < 300").collect())
    assert all(25 <= shards[k] <= 75 for k in range(6))
