"""Toxicity on a made-up language whose insults are invented words."""

import random

import pytest

from tesserae.llm import toxicity

SYLLABLES = ["ka", "ro", "min", "tel", "su", "van", "or", "il", "eth", "dan"]
INSULTS = ["blorgface", "wuzzhead", "grubjikk"]


def _text(rng, insults=0):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(60)]
    for _ in range(insults):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return toxicity.train([(_text(rng, 2), 1) for _ in range(150)] + [(_text(rng), 0) for _ in range(300)])


def test_held_out_accuracy(model):
    rng = random.Random(2)
    bad = model.distances([_text(rng, 1) for _ in range(200)])
    good = model.distances([_text(rng) for _ in range(200)])
    assert sum(model.score(d) >= 0.7 for d in bad) >= 190
    assert sum(model.score(d) >= 0.7 for d in good) <= 4


def test_ordinary_documents_may_quote_insults():
    rng = random.Random(4)
    clean = [_text(rng) for _ in range(300)]
    for i, word in enumerate(INSULTS * 2):
        clean[i] += " " + word
    known = toxicity.train([(_text(rng, 2), 1) for _ in range(150)] + [(t, 0) for t in clean])
    bad, good = known.distances([_text(rng, 1) for _ in range(200)]), known.distances([_text(rng) for _ in range(200)])
    assert sum(known.score(d) >= 0.7 for d in bad) >= 190 and sum(known.score(d) >= 0.7 for d in good) <= 4


def test_table(docs, model):
    rng = random.Random(3)
    rows = docs([(1, _text(rng).title() + " WUZZHEAD!!"), (2, _text(rng)), (3, None), (4, ""), (4, ""), (5, "123 ...")])
    out = {r["doc_id"]: r["score"] for r in toxicity.score_documents(rows, model).collect()}
    assert out[1] >= 0.7 and max(out[i] for i in (2, 3, 4, 5)) < 0.7
    kept = rows.where(~toxicity.flag(rows, model))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 4, 5]
    assert toxicity.score_documents(docs([]), model).count() == 0


def test_sample_joins_labels_and_skips_unknown_ones(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    sample = toxicity.labelled_sample(docs([(1, "a"), (2, None), (3, "c"), (None, "d")]), labels)
    assert sorted(sample) == [("", 0), ("a", 1)]


def test_without_labels_nothing_is_toxic():
    known = toxicity.train([])
    assert known.score(known.distances(["any text"])[0]) < 0.7
