"""Scoring toxic texts, learnt from confirmed cases and unlabelled text only.

Labels name some toxic documents; whatever is not named may still be toxic, so
it cannot serve as a clean class.  The training therefore estimates the risk on
clean text as the risk on unlabelled text less the share that toxic text has in
it, and never lets that estimate fall below zero (non-negative
positive-unlabelled learning).

A text is seen as how often its words, and the beginnings of its words, occur
in a hundred words.  The model is linear in the frequencies that differ most
between confirmed and unlabelled texts, and trained in numpy on a bounded
sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import plain_words, span_hashes
from tidemark.llm.tables import id_remainder, spread_sample
from tidemark.sources.tables import read_table

#: Words and beginnings are told apart by this many hash values.
FEATURES = 1 << 18
#: Bytes of the beginnings that count beside the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Words added to every length, so that one word in a short text doesn't weigh too much.
EXTRA_WORDS = 20
#: Frequencies that the model looks at, at most, and by how many standard errors they must differ.
SELECTED = 200
MIN_APART = 4.0
#: Confirmed and unlabelled documents that the model learns from, at most on average.
TRAINING_DOCS = 6_000
STEPS, RATE, DECAY = 400, 0.05, 1e-3


def word_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Features of each slice of texts: first and last row, features, the text of each, and words per text."""
    for part, own in plain_words(column):
        text = np.repeat(np.arange(part.stop - part.start), np.diff(own.offsets))
        hashes, texts = [own.hashes], [text]
        for size in BEGINNINGS:
            longer = own.ends - own.starts > size
            hashes.append(span_hashes(part.data, own.starts[longer], own.starts[longer] + size))
            texts.append(text[longer])
        features = (np.concatenate(hashes) % np.uint64(FEATURES)).astype(np.int64)
        yield part.start, part.stop, features, np.concatenate(texts), np.diff(own.offsets)


def fit_positive_unlabelled(values: np.ndarray, toxic: np.ndarray, prior: float) -> np.ndarray:
    """Weights of the columns of ``values``, and the bias at the end.

    ``toxic`` marks the confirmed rows, the others are unlabelled, and ``prior``
    is the share of toxic texts among all.
    """
    spread = values.std(axis=0) + 1e-6
    scaled = np.column_stack([values / spread, np.ones(len(values))])
    sides = scaled[toxic], scaled[~toxic]
    weights, first, second = np.zeros((3, scaled.shape[1]))
    # start with the two means at 1 and -1: from zero, calling everything clean can look best
    means = [x.mean(axis=0)[:-1] for x in sides]
    apart = means[0] - means[1]
    weights[:-1] = 2 * apart / max(apart @ apart, 1e-6)
    weights[-1] = -(means[0] + means[1]) @ weights[:-1] / 2
    for step in range(1, STEPS + 1):
        scores = [1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in sides]
        slopes = [(s * (1 - s)) @ x / len(x) for s, x in zip(scores, sides, strict=True)]  # of the sigmoid loss
        if scores[1].mean() >= prior * scores[0].mean():
            gradient = slopes[1] - 2 * prior * slopes[0]
        else:  # the estimated risk on clean texts has gone below zero: step back from it
            gradient = prior * slopes[0] - slopes[1]
        gradient[:-1] += DECAY * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return np.append(weights[:-1] / spread, weights[-1])


def constant_model(share: float) -> np.ndarray:
    """Weights with which every text scores ``share``."""
    share = np.clip(share, 1e-13, 1 - 1e-13)
    return np.append(np.zeros(FEATURES), np.log(share / (1 - share)))


def train(texts: pa.Array, toxic: np.ndarray, prior: float) -> np.ndarray:
    """Weights of all features and the bias at the end, from sample texts of which ``toxic`` are confirmed.

    Without confirmed texts every text will score 0, and where all are confirmed, ``prior``.
    """
    if toxic.all() or not toxic.any():
        return constant_model(prior if toxic.any() else 0)
    rows, columns, lengths = [], [], []
    for start, _, features, text, words in word_features(texts):
        rows.append(text + start)
        columns.append(features)
        lengths.append(words)
    row, column = np.concatenate(rows), np.concatenate(columns)
    value = 100 / (np.concatenate(lengths)[row] + EXTRA_WORDS)
    means, errors = [], []
    for side in (toxic, ~toxic):
        own, count = side[row], max(side.sum(), 1)
        means.append(np.bincount(column[own], value[own], FEATURES) / count)
        errors.append(np.bincount(column[own], value[own] ** 2, FEATURES) / count**2)
    # frequencies that are higher in confirmed texts by far more than chance
    apart = (means[0] - means[1]) / np.sqrt(errors[0] + errors[1] + 1e-6)
    selected = np.argsort(-apart, kind="stable")[:SELECTED]
    selected = selected[apart[selected] >= MIN_APART]
    place = np.full(FEATURES, -1)
    place[selected] = np.arange(len(selected))
    used = place[column] >= 0
    cells = row[used] * len(selected) + place[column[used]]
    values = np.bincount(cells, value[used], len(toxic) * len(selected)).reshape(len(toxic), len(selected))
    fitted = fit_positive_unlabelled(values, toxic, prior)
    weights = np.zeros(FEATURES + 1)
    weights[selected], weights[-1] = fitted[:-1], fitted[-1]
    return weights


def text_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability-like score of each text, from 0 to 1; one without words has the bias alone."""
    found = []
    for start, stop, features, text, words in word_features(texts):
        sums = np.bincount(text, weights[features], stop - start)
        margin = 100 * sums / (words + EXTRA_WORDS) + weights[-1]
        found.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
    return np.concatenate(found) if found else np.empty(0)


def toxicity_model(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> np.ndarray:
    """Train on ``docs`` (doc_id, text), of which ``labels`` (doc_id, toxic) confirms some.

    About ``limit`` confirmed and ``limit`` other documents, spread by hash, are
    trained on in one task.  The share of toxic text is that among the labels.
    Without a confirmed document every score will be 0.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    confirmed = known.where("toxic = 1").select("doc_id").distinct()
    labelled, prior, toxic = known.agg(F.count("*"), F.avg(F.col("toxic").cast("double")), F.sum("toxic")).first()
    if not toxic:
        return constant_model(0)
    some = confirmed.where(F.rand(0) < limit / toxic) if toxic > limit else confirmed
    marked = docs.join(F.broadcast(some.withColumn("confirmed", F.lit(True))), "doc_id", "left")
    marked = marked.where(F.col("confirmed") | spread_sample(docs.count(), limit))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        weights = train(pa.array(rows["text"], pa.string()), rows["toxic"].to_numpy(bool), prior)
        return pd.DataFrame({"weights": [weights.tobytes()]})

    sample = marked.select("doc_id", "text", F.coalesce("confirmed", F.lit(False)).alias("toxic"))
    found = sample.groupBy().applyInPandas(fit, "weights binary").first()
    return np.frombuffer(found["weights"]) if found else constant_model(0)


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; higher means likelier toxic, from 0 to 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(text_scores(batch.column(1), weights), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by a model that never saw the fifth of them held out for testing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    seen = id_remainder("doc_id", 5) != 0
    weights = toxicity_model(docs.where(seen), read_table(spark, data_dir, "labels").where(seen))
    return score_toxicity(docs, weights).select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
