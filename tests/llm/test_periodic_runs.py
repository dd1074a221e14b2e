"""Runs against a search that tries every period at every place, and what is left of the text."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tesserae.llm import periodic_runs


def every_run(words, min_length):
    """``(start, length, period)`` by comparing all words that are ``period`` apart."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(min_length, 2 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((s, e - s, q) for (s, e), q in found.items())


@st.composite
def loops(draw):
    """Words of which some are copied from a fixed distance before, with a few changes."""
    words = draw(st.lists(st.integers(0, draw(st.integers(0, 4))), max_size=60))
    if words:
        start, period = draw(st.integers(0, len(words) - 1)), draw(st.integers(1, 20))
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        for i in draw(st.lists(st.integers(0, len(words) - 1), max_size=2)):
            words[i] = 0
    return words


@settings(max_examples=600, deadline=None)
@given(loops(), st.sampled_from([1, 4, 12]))
def test_all_runs_are_found(words, min_length):
    start, end, period = periodic_runs.find_runs(np.array(words, np.int64), min_length)
    assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == every_run(words, min_length)


def test_report(docs):
    texts = {1: "x " + "a b c " * 5 + "y", 2: None, 3: "", 4: "z\n" * 40, 5: "no run here", 6: "a b c d e f " * 2 + "q " * 12,
             7: "a b b a b b " * 6}
    got = {r["doc_id"]: r for r in periodic_runs.run_report(docs([*texts.items(), (1, texts[1])])).collect()}
    for key, text in texts.items():
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        runs = every_run(words, 12)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        row = got[key]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert periodic_runs.run_report(docs([])).count() == 0


def test_long_loop_is_quick():
    start, end, period = periodic_runs.find_runs(np.arange(400_000) % 777)
    assert (start.tolist(), end.tolist(), period.tolist()) == ([0], [400_000], [777])
    start, _, _ = periodic_runs.find_runs(np.zeros(400_000, np.int64))
    assert len(start) == 1
