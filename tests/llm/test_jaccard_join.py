"""Near copies against all pairs compared one by one."""

import random

import numpy as np
import pytest

from tesserae.llm import jaccard_join


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()


def _want(rows):
    up = {i: i for i, _ in rows}

    def find(i):
        return i if up[i] == i else find(up[i])

    sets = [(i, _set(t)) for i, t in rows]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                up[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def _rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(40, 400))
        for _ in range(rng.randint(1, 6)):  # chains: each copy changes the one before
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            for _ in range(rng.randint(0, len(words) // 40)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    shared = " ".join(rng.choices(vocabulary, k=60))
    rows += [(len(rows) + i, shared + " " + " ".join(rng.choices(vocabulary, k=40))) for i in range(20)]
    n = len(rows)
    return rows + [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, "Short One"), (n + 4, "short  one"), (n + 5, "other"),
                   (n + 6, "É a b c d"), (n + 7, "é a b c d")]


@pytest.mark.parametrize("cell", [4_000_000, 700])
def test_groups(docs, cell):
    rows = _rows()
    out = jaccard_join.similar_groups(docs(rows), cell_shingles=cell)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out.collect()} == _want(rows)


def test_documents_that_share_a_passage_do_not_meet_in_one_cell(docs, monkeypatch):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(4000)]
    shared = " ".join(rng.choices(vocabulary, k=70))
    rows = [(i, shared + " " + " ".join(rng.choices(vocabulary, k=30))) for i in range(80)]
    largest, links = [], jaccard_join._links

    def counted(members, text):
        largest.append(max((r["count"] for r in members.groupBy("part", "cell").count().collect()), default=0))
        return links(members, text)

    monkeypatch.setattr(jaccard_join, "_links", counted)
    out = jaccard_join.similar_groups(docs(rows), cell_shingles=800)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out.collect()} == _want(rows)
    assert len(largest) > 1 and max(largest) < 40


def test_one_of_each_group_stays(docs):
    text = " ".join(f"w{i}" for i in range(50))
    rows = docs([(3, text), (1, text.upper()), (2, "alone"), (2, "alone"), (4, None), (5, None), (None, "x")])
    out = jaccard_join.without_near_copies(rows.withColumnRenamed("lang", "component_id"))
    assert out.columns == ["doc_id", "text", "component_id", "source", "n_chars"]
    assert sorted(r["doc_id"] or 0 for r in out.collect()) == [0, 1, 2, 4, 5]
    assert jaccard_join.without_near_copies(docs([])).count() == 0


def test_texts_that_share_a_key_are_told_apart(docs):
    text = " ".join(f"w{i}" for i in range(50))
    rows = docs([(7, text), (7, "another text"), (2, text + " end"), (2, "unrelated"), (None, text), (None, "x y")])
    out = jaccard_join.without_near_copies(rows).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in out) == [
        (0, "x y"), (2, "unrelated"), (2, text + " end"), (7, "another text")]


def test_tree_finds_what_all_pairs_find():
    rng = np.random.default_rng(4)
    base = [rng.choice(10_000, 80, replace=False).astype(np.uint64) for _ in range(60)]
    sets = [np.unique(np.concatenate([b[rng.integers(0, 12):], rng.integers(0, 10_000, 5).astype(np.uint64)]))
            for b in base for _ in range(5)]
    roots = jaccard_join.link_sets(sets, np.arange(len(sets)))
    up = list(range(len(sets)))

    def find(i):
        return i if up[i] == i else find(up[i])

    for i in range(len(sets)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                up[max(find(i), find(j))] = min(find(i), find(j))
    parts = {}
    for i, r in enumerate(roots):
        parts.setdefault(find(i), set()).add(int(r))
    assert all(len(p) == 1 for p in parts.values()) and len({min(p) for p in parts.values()}) == len(parts)
