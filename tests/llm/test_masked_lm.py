"""Masked language model on a made-up language in which each word fixes its neighbours."""

import random

import numpy as np
import pytest

from tesserae.llm import masked_lm


def _text(rng, order=True):
    words = []
    for _ in range(40):
        k = rng.randrange(8)
        words += [f"a{k}", f"b{k}", f"c{k}"]
    if not order:
        rng.shuffle(words)
    return " ".join(words)


def test_ordered_text_scores_above_shuffled_text(docs):
    rng = random.Random(1)
    model = masked_lm.train(docs([(i, _text(rng)) for i in range(400)]), passes=3, masked=0.5, batch=256)
    rows = docs([(i, _text(rng, i % 2 == 0)) for i in range(40)] + [(50, None), (51, ""), (51, ""), (52, "a1")])
    out = masked_lm.score_documents(rows, model).toPandas()
    own = out[out["doc_id"] < 50].set_index("doc_id")["per_word"]
    assert own[own.index % 2 == 0].min() > own[own.index % 2 == 1].max()
    rest = out[out["doc_id"] >= 50].set_index("doc_id")
    assert len(rest) == 4 and rest.loc[50, "n_words"] == 0 and rest.loc[50, "log_likelihood"] == 0
    assert np.isnan(rest.loc[50, "per_word"]) and rest.loc[52, "log_likelihood"] < 0


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    network = masked_lm.Network({k: rng.standard_normal(s).astype(np.float32) for k, s in masked_lm._SHAPES.items()})
    every = np.arange(masked_lm.CLASSES ** 2)
    around = np.tile(rng.integers(0, len(every), 2 * masked_lm.SIDE), (len(every), 1))
    assert np.isclose(np.exp(network.log_probabilities(every, around)).sum(), 1, atol=1e-4)


def test_windows_stop_at_document_borders():
    border = masked_lm.CLASSES ** 2
    got = masked_lm.Network.windows(np.array([1, 2, 3, 4]), np.array([3, 0, 1]))
    assert got.tolist() == [[border, border, 2, 3], [border, 1, 3, border], [1, 2, border, border], [border] * 4]


def test_empty_table(docs):
    assert masked_lm.score_documents(docs([])).count() == 0


@pytest.mark.parametrize("listed", [200_000, 1_000])
def test_rare_and_unknown_words_score_below_common_ones(docs, monkeypatch, listed):
    monkeypatch.setattr(masked_lm, "_LISTED", listed)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(30_000)]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=400)) for _ in range(300)]
    model = masked_lm.train(docs(list(enumerate(texts))))
    counts = {r["word"]: r["n"] for r in model[2].collect()}
    once = [w for w, n in counts.items() if n == 1]
    rows = docs([(0, " ".join(words[40:60])), (1, " ".join(once[:20])), (2, " ".join(f"new{i}" for i in range(20)))])
    common, rare, new = (r["per_word"] for r in masked_lm.score_documents(rows, model).orderBy("doc_id").collect())
    assert common > rare + 2 and common > new + 2


def test_words_of_a_shared_id_divide_its_probability(docs):
    text = " ".join(f"w{i} " * (1 + i % 3) for i in range(80_000))
    known, _, counts = masked_lm.train(docs([(0, text)]))
    assert known.classes > masked_lm.CLASSES
    parts = {}
    for r in counts.collect():
        parts[known[r["word"]]] = parts.get(known[r["word"]], 0) + np.exp(known.shares[r["word"]])
    assert np.allclose(list(parts.values()), 1)
