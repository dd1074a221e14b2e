"""Stretches of a text that repeat with a fixed period, and the text without the repetitions.

The search builds a dictionary of basic factors: for each power of two ``L`` it numbers the stretches of
``L`` words so that equal ones share a number.  Where a stretch returns less than ``2 * L`` words later, the
distance is a possible period.  Stretches that overlap themselves return in arithmetic progressions, and
only distances to the ends of progressions are looked at, so a long repetition gives few candidates.
Each candidate is then extended to both sides with the same numbers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.llm.tables import map_texts

MIN_LENGTH = 12

_words = re.compile(r"[^\x20\x09-\x0D]+").findall


class Factors:
    """Numbers of the stretches of 1, 2, 4, ... words of a sequence.

    ``levels[k][i]`` is the number of the ``2 ** k`` words from ``i`` on, or ``-1 - i`` if no other stretch equals
    them.  Levels end when all stretches are different.
    """

    def __init__(self, words: np.ndarray):
        """``words``: a number per word; negative ones equal no other word."""
        n = len(words)
        alone = -1 - np.arange(n + 1)
        self.levels: list[np.ndarray] = []
        #: Per level, the places of repeated stretches, equal ones next to each other and ascending.
        self.places: list[np.ndarray] = []
        at, key = np.flatnonzero(words >= 0), words[words >= 0]
        while True:
            order = np.argsort(key, kind="stable")
            at, key = at[order], key[order]
            new = np.diff(key, prepend=-1) != 0
            number = np.cumsum(new) - 1
            repeated = np.bincount(number)[number] > 1
            at, number = at[repeated], number[repeated]
            if not len(at):
                break
            level = alone.astype(np.int32 if n < 1 << 31 else np.int64)
            level[at] = number
            self.levels.append(level)
            self.places.append(at)
            step = 1 << len(self.levels) - 1
            at = np.sort(at[at + step < n])
            at = at[level[at + step] >= 0]
            key = level[at].astype(np.int64) * (n + 1) + level[at + step]

    def same_after(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many words from ``one`` and from ``two`` on are the same."""
        length = np.zeros(len(one), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            end = len(level) - 1
            length += (level[np.minimum(one + length, end)] == level[np.minimum(two + length, end)]).astype(np.int64) << k
        return length

    def same_before(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many words before ``one`` and before ``two`` are the same; ``one`` is smaller."""
        length = np.zeros(len(one), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            a, b = one - length - (1 << k), two - length - (1 << k)
            length += ((a >= 0) & (self.levels[k][a] == self.levels[k][b])).astype(np.int64) << k
        return length


def _returns(at: np.ndarray, number: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(place, distance)`` of stretches of ``size`` words that return, with ``size <= distance < 2 * size``.

    Occurrences at most half a stretch apart form a progression.  A period that is longer than the stretch leads
    from any occurrence to the first one of a progression, or from a last one to a last one.
    """
    near = np.zeros(len(at) + 1, bool)  # whether an occurrence continues the progression of the one before
    near[1:-1] = (number[1:] == number[:-1]) & (2 * (at[1:] - at[:-1]) <= size)
    places, distances = [], []
    every = np.arange(len(at))
    for source, target in ((every, np.flatnonzero(~near[:-1])), (np.flatnonzero(~near[1:]),) * 2):
        following = np.searchsorted(target, source, "right")
        while len(source):
            inside = following < len(target)
            source, following = source[inside], following[inside]
            to = target[following]
            distance = at[to] - at[source]
            inside = (number[to] == number[source]) & (distance < 2 * size)
            fits = inside & (distance >= size)
            places.append(at[source[fits]])
            distances.append(distance[fits])
            source, following = source[inside], following[inside] + 1
    return np.concatenate(places), np.concatenate(distances)


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs of a sequence of word numbers, by start, then period.

    A run is a stretch with smallest period ``q`` and at least ``max(min_length, 2 * q)`` words that neither
    neighbouring word continues.  Negative numbers equal no other word, so they end every run.
    """
    factors = Factors(words)
    starts, ends, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, at in enumerate(factors.places):
        place, period = _returns(at, factors.levels[k][at], 1 << k)
        order = np.lexsort((place, period))
        place, period = place[order], period[order]
        # neighbouring places with the same period lie in the same run
        first = (np.diff(place, prepend=-2) > 1) | (np.diff(period, prepend=-1) != 0)
        place, period = place[first], period[first]
        start = place - factors.same_before(place, place + period)
        end = place + period + factors.same_after(place, place + period)
        long = end - start >= np.maximum(min_length, 2 * period)
        starts.append(start[long])
        ends.append(end[long])
        periods.append(period[long])
    start, end, period = map(np.concatenate, (starts, ends, periods))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # multiples of a period give the same stretch
    smallest = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _search(texts: list[str], min_length: int) -> tuple[list[list[str]], np.ndarray, list[np.ndarray]]:
    """Words of each text, where each text begins in their row, and the runs of the row.

    The texts are searched together, with a word that equals no other between them.  Words of different
    texts have different numbers.
    """
    split, numbers = [_words(t) for t in texts], []
    following = count()
    for words in split:
        number = defaultdict(following.__next__)
        numbers += [np.fromiter(map(number.__getitem__, words), np.int64, len(words)), np.array([-1])]
    begins = np.cumsum([0, *(len(w) + 1 for w in split)])
    return split, begins, list(find_runs(np.concatenate(numbers), min_length))


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  min_length: int = MIN_LENGTH) -> DataFrame:
    """``(key, runs, collapsed)`` per row: all runs of the whole text, and its words without the repetitions.

    ``runs`` is an array of ``(start, length, period)`` in words, by start, then period; see :func:`find_runs`.
    ``collapsed`` has the words joined by single spaces; those that a run holds after its first
    period are left out.  A null or empty text has no runs and an empty ``collapsed``.  Rows with
    equal or null keys each get their own row.
    """

    def make():
        def step(keys, texts):
            split, begins, (start, end, period) = _search(texts, min_length)
            dropped = np.zeros(int(begins[-1]) + 1, np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, end, -1)
            kept = np.cumsum(dropped) == 0
            owner = np.searchsorted(start, begins)
            runs, collapsed = [], []
            for i, words in enumerate(split):
                a, b, at = owner[i], owner[i + 1], begins[i]
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in zip(
                    (start[a:b] - at).tolist(), (end[a:b] - start[a:b]).tolist(), period[a:b].tolist())])
                if a < b:
                    words = [words[j] for j in np.flatnonzero(kept[at:at + len(words)]).tolist()]
                collapsed.append(" ".join(words))
            return {"k": keys, "runs": runs, "collapsed": collapsed}
        return step

    kind = documents.select(key).schema[0].dataType.simpleString()
    schema = f"k {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_texts(documents, key, text, schema, make).withColumnRenamed("k", key)


def run_report(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per document: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then that with the smaller period; without runs its columns are
    null.  ``exponent_milli`` is how often the period fits into the run, in thousandths.  The runs are
    hashed as lines ``start,length,period``.
    """
    found = collapse_runs(documents, min_length=min_length)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"),
                                                                 r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("longest.shorter")
    return found.select("doc_id", "n_runs", F.col("longest.start").alias("start"), length.alias("length"),
                        F.col("longest.period").alias("period"),
                        F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
