"""Quality rules on how a text falls into words, lines and tokens.

Plain counts reject texts that are very short or repeat themselves.  Beyond
them, a public vocabulary measures each text: characters per token, the share
of tokens that stand for single bytes, and how evenly tokens are used.  Prose
of one language keeps to a narrow range of each measure, while garbled text,
encoded data and symbol-ridden pages fall outside it.  Much junk is only somewhat
low in several measures at once, so they are also judged together.  The ranges
come from documents of the same language and about the same length, or from a
wider group where these are few.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import BYTE_CLASS, SPACE, mixed, returning_memory, shingles, slices, words
from tidemark.llm.tables import appended, stored, with_columns
from tidemark.llm.tokens import sentencepiece_model, sentencepiece_tokens, vocabulary
from tidemark.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: How many widths of the middle half of its peers a measure may lie outside that half,
#: and how many all measures together may lie on the bad side of their medians.
FENCE = 4.0
#: A range needs this many documents; where there are fewer, a wider group gives it.
MIN_PEERS = 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]
#: The least width of each measure's middle half, and the side on which junk lies.
WIDTHS, BAD_SIDES = (0.1, 0.01, 0.1), (-1, 1, -1)
#: Short texts have less entropy, by about this many bits over the root of their tokens.
SHORT_TEXT_BITS = 12
_ADDED = ", ".join([f"{c} bigint" for c in [*COUNTS, "n_tokens"]] + [f"{c} double" for c in MEASURES])


@functools.cache
def _byte_tokens(model: str) -> np.ndarray:
    """Which ids of the vocabulary stand for a single byte."""
    known = sentencepiece_model(model)
    return np.array([known.is_byte(i) for i in range(known.vocab_size())])


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeated_words(own, texts: int) -> np.ndarray:
    """Words of each text inside windows of eight words that the text has twice or more."""
    runs, offsets = shingles(own, REPEAT_WINDOW)
    text = np.repeat(np.arange(texts), np.diff(offsets))
    keys = mixed(runs + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ranked = np.sort(keys)
    again = np.flatnonzero(np.isin(keys, ranked[1:][ranked[1:] == ranked[:-1]]))
    begin = own.offsets[text[again]] + again - offsets[text[again]]
    covered = np.zeros(len(own.hashes) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(covered, begin, 1)
    np.add.at(covered, begin + REPEAT_WINDOW, -1)
    return _per_text(np.cumsum(covered)[: len(own.hashes)] > 0, own.offsets)


def _entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Entropy in bits of each text's token frequencies."""
    count = np.diff(offsets)
    text = np.repeat(np.arange(len(count)), count)
    ranked = np.sort((text << 32) | ids)
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.empty(0, np.int64)
    times = np.diff(np.append(first, len(ranked)))
    sums = np.bincount(ranked[first] >> 32, times * np.log2(times), len(count))
    some = np.maximum(count, 1)
    return np.log2(some) - sums / some


def text_measures(docs: DataFrame, model: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with the word, line, symbol and token measures of every text.

    The measures replace columns of the same names.  ``model`` is a
    ``sentencepiece`` file.  A text without words measures 0 throughout.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bytes_ = sentencepiece_tokens(model), _byte_tokens(model)
        symbol = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            rest = batch.remove_column(at)
            for part in slices(batch.column(at)):
                texts = part.stop - part.start
                own = words(part)
                ids, offsets = known.ids(part, own)
                repeats = []
                for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True):
                    lines = [x for x in part.data[a:b].tobytes().split(b"\n") if x.strip()]
                    repeats.append(len(lines) - len(set(lines)))
                chars = (BYTE_CLASS[part.data] != SPACE) & ((part.data & 0xC0) != 0x80)
                n_tokens = np.diff(offsets)
                some = np.maximum(n_tokens, 1)
                word_chars = _per_text(chars, part.offsets)
                found = [np.diff(own.offsets), word_chars, _per_text(symbol[part.data], part.offsets), repeats]
                found += [_repeated_words(own, texts), n_tokens]
                found += [word_chars / some, _per_text(bytes_[ids], offsets) / some, _entropy(ids, offsets)]
                named = zip([*COUNTS, "n_tokens", *MEASURES], found, strict=True)
                yield with_columns(rest.slice(part.start, texts), {n: pa.array(np.asarray(x)) for n, x in named})

    kept = appended(docs.drop(text_col).schema, _ADDED)
    return docs.mapInArrow(returning_memory(measure), kept)


def _peer_groups(lengths: tuple[int, ...]) -> Column:
    """Groups of a row from the narrowest to the widest, each with the length class moved by all of ``lengths``.

    They are: same ``_group`` and length, same group and neighbouring lengths,
    same group, neighbouring lengths of all groups, all texts.
    """
    group, size, whole = F.col("_group"), F.col("_size"), F.lit(-1).cast("bigint")
    none = F.when(F.lit(False), group)
    near = [size + k for k in lengths]
    groups = [(0, group, size), *[(1, group, x) for x in near], (2, group, whole)]
    groups += [*[(3, none, x) for x in near], (4, none, whole)]
    return F.inline(F.array(*[
        F.struct(F.lit(level).alias("_level"), own.alias("_peer_group"), x.alias("_peer_size")) for level, own, x in groups
    ]))


def judged(
    measured: DataFrame, group_col: str = "lang", fence: float = FENCE, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Adds base_failed and kept to the result of :func:`text_measures`.

    A text is kept if it has enough words, repeats few of them, and its token
    measures lie within its peers' ranges, each alone and all together.  Peers
    are the texts that pass the plain rules, with the same ``group_col`` (null is
    a group too) and a token count between the same powers of two.  Where they are
    fewer than ``min_peers``, the next wider group that has enough takes their
    place, at last all texts.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = measured.withColumn("base_failed", failed)
    rows = rows.withColumn("_size", F.floor(F.log2(F.col("n_tokens") + 1))).withColumn("_group", F.col(group_col))
    missing = SHORT_TEXT_BITS / F.sqrt(F.greatest("n_tokens", F.lit(1)))
    values = [F.col(m) + missing if m == "token_entropy" else F.col(m) for m in MEASURES]
    rows = rows.select("*", *[v.alias(f"_{m}") for v, m in zip(values, MEASURES, strict=True)])

    key = ["_level", "_peer_group", "_peer_size"]
    quarters = [F.percentile_approx(f"_{m}", [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES]
    peers = rows.where(~F.col("base_failed")).select(_peer_groups((-1, 0, 1)), *[f"_{m}" for m in MEASURES])
    ranges = peers.groupBy(key).agg(F.count("*").alias("_peers"), *quarters)
    ranges = ranges.where((F.col("_peers") >= min_peers) | (F.col("_level") == 4)).alias("r")
    asking = rows.select("_group", "_size").distinct().select("_group", "_size", _peer_groups((0,))).alias("a")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"r.{k}")) for k in key]
    chosen = asking.join(ranges, same).groupBy("_group", "_size").agg(
        F.min_by(F.struct(*MEASURES), F.col("a._level")).alias("_ranges")
    ).withColumnsRenamed({"_group": "_own_group", "_size": "_own_size"})

    inside, together = F.lit(True), F.lit(0.0)
    for measure, least, side in zip(MEASURES, WIDTHS, BAD_SIDES, strict=True):
        low, middle, high = (F.col(f"_ranges.{measure}")[k] for k in range(3))
        value, width = F.col(f"_{measure}"), F.greatest(high - low, F.lit(least))
        inside = inside & value.between(low - fence * width, high + fence * width)
        together = together + F.greatest(side * (value - middle) / width, F.lit(0.0))
    judged_rows = rows.join(
        chosen, F.col("_group").eqNullSafe(F.col("_own_group")) & (F.col("_size") == F.col("_own_size")), "left"
    )
    fits = F.coalesce(inside & (together <= fence), F.lit(True))
    return judged_rows.withColumn("kept", ~F.col("base_failed") & fits).select(*measured.columns, "base_failed", "kept")


def quality_report(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts, token measures and verdict for every document."""
    source = docs.select("doc_id", "lang", "text")
    measured = text_measures(source, vocabulary("piece_bpe_32k.model", tokenizer_dir))
    return judged(stored(spark, measured, "text-measures"))


def token_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report over all documents."""
    report = quality_report(spark, read_table(spark, data_dir, "documents"))
    return report.select("doc_id", *COUNTS, "base_failed", "kept", "n_tokens", *MEASURES)
