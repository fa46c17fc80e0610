"""Telling a text's language with error-correcting output codes.

Every language has a codeword of bits.  For each bit, a classifier of character
trigrams tells the languages that have the bit from those that don't.  A text's
answers are held against all codewords: each wrong or hesitant answer costs a
loss, weighted by how well its classifier separates the languages, and the
cheapest codeword wins.  Since codewords differ in many bits, some wrong answers
do no harm.  Two codewords at nearly the same cost make the answer ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import BYTE_CLASS, JOINER, LETTER, slices
from tidemark.llm.tables import id_remainder, spread_sample
from tidemark.sources.tables import read_table

UNKNOWN = "und"
FEATURES = 1 << 14
#: Documents of each language that the classifiers are counted from, at most on average.
TRAINING_DOCS = 5_000
#: Answers are trusted fully from this mean log-likelihood ratio a character.
FULL_MARGIN = 0.25
#: Below this gap between the two best scores the answer is flagged.
AMBIGUOUS_GAP = 0.2

_LETTERS = np.where((BYTE_CLASS == LETTER) | (BYTE_CLASS == JOINER), np.arange(256), 32).astype(np.uint32)


class LanguageModel(NamedTuple):
    """``code`` has a row of +1 and -1 for each language, ``weights`` a column for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(count: int, seed: int = 0) -> np.ndarray:
    """A codeword for each of ``count`` languages, far apart from one another.

    Up to five languages get every way to split them in two; more get the best
    of many random codes.
    """
    if count <= 5:
        splits = [s for s in itertools.product((1, -1), repeat=count) if s[0] == 1 and -1 in s]
        return np.array(splits, np.int8).reshape(-1, count).T
    draw, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = draw.choice(np.array([1, -1], np.int8), (count, 10 * int(np.ceil(np.log2(count)))))
        agree = code.astype(int) @ code.T
        np.fill_diagonal(agree, -code.shape[1])
        if (distance := code.shape[1] - agree.max()) > apart and (abs(code.sum(axis=0)) < count).all():
            best, apart = code, distance
    return best


def trigrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Trigram features of texts: first and last row, a feature for each byte, each text's first, and whether it has letters."""
    column = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    for part in slices(column):
        data = np.append(_LETTERS[part.data], [32, 32]).astype(np.uint32)
        second, third = data[1:-1].copy(), data[2:].copy()
        ends = part.offsets[1:][np.diff(part.offsets) > 0]
        second[ends - 1] = third[ends - 1] = 32
        third[np.maximum(ends - 2, 0)] = 32
        mixed = (data[:-2] << np.uint32(16) | second << np.uint32(8) | third) * np.uint32(2654435761)
        features = (mixed >> np.uint32(18)).astype(np.int64)
        plain = np.concatenate([[0], np.cumsum(BYTE_CLASS[part.data] == LETTER)])
        letters = np.diff(plain[part.offsets]) > 0
        for k in np.flatnonzero(~letters & (np.diff(part.offsets) > 0)):  # only other scripts, or no letters at all
            text = part.data[part.offsets[k] : part.offsets[k + 1]].tobytes().decode()
            letters[k] = any(c.isalpha() for c in text)
        yield part.start, part.stop, features, part.offsets, letters


def language_model(docs: DataFrame, limit: int = TRAINING_DOCS) -> LanguageModel | None:
    """Learn from ``docs`` (text, lang), about ``limit`` documents of each language; None without labels."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return None
    chosen = F.lit(False)
    for name in languages:
        chosen = chosen | (F.col("lang") == name) & spread_sample(sizes[name], limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * FEATURES, np.int64)
        for batch in batches:
            number = pc.index_in(batch.column(1), pa.array(languages, batch.column(1).type)).to_numpy()
            for start, stop, features, offsets, _ in trigrams(batch.column(0)):
                own = np.repeat(number[start:stop].astype(np.int64), np.diff(offsets))
                total += np.bincount(own * FEATURES + features, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["cell", "n"])

    counted = known.where(chosen).select("text", "lang").mapInArrow(count, "cell bigint, n bigint")
    cells = counted.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(len(languages) * FEATURES, 0.1)
    counts[cells["cell"].to_numpy()] += cells["n"].to_numpy()
    likely = counts.reshape(len(languages), FEATURES)
    likely = likely / likely.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.stack(
        [np.log(likely[bit > 0].mean(axis=0) / likely[bit < 0].mean(axis=0)) for bit in code.T], axis=1
    ) if code.size else np.zeros((FEATURES, 0))
    trust = np.maximum((likely @ weights * code).min(axis=0), 0.01) if code.size else np.zeros(0)
    return LanguageModel(languages, code, weights, trust / max(trust.sum(), 0.01))


def decoded(margins: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its score from 0 to 1, and the gap to the next, for rows of mean margins."""
    if len(model.languages) == 1:
        return np.zeros(len(margins), int), np.ones(len(margins)), np.ones(len(margins))
    agree = np.clip(margins / FULL_MARGIN, -1, 1)[:, None, :] * model.code
    likely = np.exp(-8 * (np.log1p(np.exp(-4 * agree)) / 4 * model.trust).sum(axis=2))
    likely /= likely.sum(axis=1, keepdims=True)
    ranked = np.sort(likely, axis=1)
    return likely.argmax(axis=1), ranked[:, -1], ranked[:, -1] - ranked[:, -2]


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row of ``docs``.

    A null text or one without letters is ``und`` with score 0, and so is every
    text if there is no model.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, features, offsets, letters in trigrams(batch.column(1)):
                names, score = np.full(stop - start, UNKNOWN, object), np.zeros(stop - start)
                gap = np.ones(stop - start)
                if model and letters.any():
                    length = np.maximum(np.diff(offsets), 1)
                    margins = np.stack([
                        np.diff(np.concatenate([[0], np.cumsum(bit[features])])[offsets]) / length
                        for bit in model.weights.T
                    ], axis=1) if model.code.size else np.zeros((stop - start, 0))
                    best, top, apart = decoded(margins[letters], model)
                    names[letters] = np.array(model.languages, object)[best]
                    score[letters], gap[letters] = top, apart
                columns = [batch.column(0).slice(start, stop - start), pa.array(names, pa.string()), pa.array(score)]
                columns.append(pa.array(gap < AMBIGUOUS_GAP))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    schema = "doc_id bigint, lang_pred string, score double, ambiguous boolean"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(predict, schema)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents labelled by a model that never saw the third of them held out for testing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 3) == 1
    found = predict_languages(docs, language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
