"""Language and toxicity models on held-out rows of made-up text."""

import random

import numpy as np
import pyarrow as pa

from tidemark.llm.language import codewords, language_model, predict_languages
from tidemark.llm.toxicity import score_toxicity, text_scores, toxicity_model, train

SYLLABLES = {"aa": "ka lo mi ten sur", "bb": "sch und ver heit zu", "cc": "ção nho que ar ess", "dd": "gli zza per one che"}


def sentence(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(words))


def test_codewords_differ_in_many_bits():
    for count in (2, 4, 5, 12, 40):
        code = codewords(count).astype(int)
        distance = (code[:, None] != code[None]).sum(axis=2)[~np.eye(count, dtype=bool)]
        assert distance.min() >= code.shape[1] // 5 and distance.min() >= 1


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    rows += [(500, None, "aa"), (501, "12 34 !", None), (502, "", "bb"), (503, "ж", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_model(docs.where("doc_id % 3 != 1"))
    found = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    unseen = [(found[i].lang_pred, lang) for i, _, lang in rows[:120] if i % 3 == 1]
    assert sum(a == b for a, b in unseen) >= 0.95 * len(unseen)
    assert [found[i].lang_pred for i in (500, 501, 502)] == ["und"] * 3
    assert found[503].lang_pred in SYLLABLES
    assert all(0 <= r.score <= 1 for r in found.values())


def test_one_language_or_none(spark):
    docs = spark.createDataFrame([(1, "some text", "aa"), (2, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in predict_languages(docs, language_model(docs)).collect()} == {1: "aa", 2: "und"}
    assert language_model(docs.where("lang IS NULL")) is None
    assert {r.lang_pred for r in predict_languages(docs, None).collect()} == {"und"}


def toxic_text(rng, toxic):
    words = sentence(rng, "aa", 60).split()
    if toxic:  # invented insults
        for at in rng.sample(range(60), 5):
            words[at] = rng.choice(["blorg", "snarfed", "gruk"])
    return " ".join(words)


def test_toxicity_from_confirmed_and_unlabelled_texts():
    rng = random.Random(2)
    truth = np.array([i % 5 == 0 for i in range(2400)])
    texts = pa.array([toxic_text(rng, t) for t in truth])
    confirmed = truth[:1600] & (np.arange(1600) % 2 == 0)  # half of the toxic texts are not labelled
    predicted = text_scores(texts[1600:], train(texts[:1600], confirmed, 0.2)) >= 0.5
    assert (predicted == truth[1600:]).mean() >= 0.97


def test_toxicity_job(spark):
    rng = random.Random(3)
    rows = [(i, toxic_text(rng, i % 4 == 0)) for i in range(1200)] + [(9000, None), (9001, ""), (9002, "!?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = [(i, int(i % 4 == 0)) for i in range(900)] + [(0, 1), (3, None), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(docs, toxicity_model(docs, labels)).collect()}
    assert all(0 <= x <= 1 for x in found.values()) and len(found) == len(rows)
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in range(900, 1200)]) >= 0.95
    none = score_toxicity(docs, toxicity_model(docs, labels.where("toxic = 0"))).agg({"score": "max"}).first()[0]
    assert none < 0.01


def test_toxicity_scores_are_numbers_whatever_is_confirmed(spark):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, toxic_text(rng, i % 2 == 0)) for i in range(40)], "doc_id long, text string")
    labelled = lambda ids, toxic: spark.createDataFrame([(i, toxic) for i in ids], "doc_id long, toxic int")
    elsewhere, everything = labelled(range(900, 940), 1), labelled(range(40), 1)
    for labels, wanted in ((elsewhere, 0), (everything, 1)):
        scores = [r.score for r in score_toxicity(docs, toxicity_model(docs, labels)).collect()]
        assert len(scores) == 40 and all(abs(x - wanted) < 1e-9 for x in scores)
