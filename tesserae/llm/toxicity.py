"""Toxicity by compression distance: which of two zstandard dictionaries shortens a window more.

One dictionary is trained on toxic text and one on ordinary text.  A window of text is a word,
written as the codes of its character triples so that even a short word fills enough bytes for
the compressor.  A window that the toxic dictionary compresses much better than the ordinary
one speaks for toxicity; a document is as toxic as its most telling window.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesserae.llm.tables import map_texts

_NOISE = re.compile(r"[\W\d_]+")
_MEMO = 100_000
_LEVEL = 6  # below, the compressor misses some of the matches, which looks like a distance


def windows(text: str) -> set[str]:
    """The distinct windows of a text: its words in lower case, with their punctuation."""
    return set(text.lower().split())


def encode(words: list[str]) -> list[bytes]:
    """Per window, four pseudo-random bytes for each triple of its letters and borders."""
    letters = [_NOISE.sub("", w) for w in words]
    codes = np.frombuffer("".join(f"  {w} " for w in letters).encode("utf-32-le"), np.uint32).astype(np.uint64)
    if not len(codes):
        return []
    triple = (codes[:-2] << np.uint64(42)) ^ (codes[1:-1] << np.uint64(21)) ^ codes[2:]
    mixed = (triple ^ (triple >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    data, made, at = (mixed >> np.uint64(32)).astype(np.uint32).tobytes(), [], 4
    for w in letters:
        made.append(data[at:at + 4 * len(w)])
        at += 4 * (len(w) + 3)
    return made


def _without_copies(found: list[set[str]], bands: int = 12, rows: int = 5) -> list[set[str]]:
    """Drop near copies, so that what they repeat counts once: one band of agreeing min-hashes marks a copy."""
    factors = np.random.default_rng(3).integers(1, 1 << 63, (bands * rows, 1), dtype=np.uint64) | np.uint64(1)
    seen: set[tuple] = set()
    kept = []
    for words in found:
        hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        least = (hashed * factors).min(axis=1, initial=np.iinfo(np.uint64).max).reshape(bands, rows)
        marks = {(i, *m) for i, m in enumerate(least.tolist())}
        if not marks & seen:
            kept.append(words)
        seen |= marks
    return kept


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary; few samples are repeated until the trainer has enough to work with."""
    samples = [s for s in samples if len(s) >= 8] or [b"\0" * 8]
    total = sum(map(len, samples))
    repeats = max(1, -(-8 * size // total), -(-64 // len(samples)))
    return zstandard.train_dictionary(size, samples * repeats, k=32, d=8, level=_LEVEL).as_bytes()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    ready = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    ready.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=ready, write_content_size=False, write_dict_id=False)


@dataclass
class DistanceModel:
    """Two dictionaries and the calibration of the distance between them.

    Toxic documents are written in ordinary language as well, so their compressor knows both
    dictionaries.  ``slope`` and ``centre`` turn the largest distance of a document into its score.
    """

    toxic: bytes
    ordinary: bytes
    slope: float = 1.0
    centre: float = 0.0

    def __post_init__(self):
        self._open()

    def _open(self):
        self._toxic, self._ordinary = map(_compressor, (self.toxic + self.ordinary, self.ordinary))
        self._memo: dict[str, int] = {}

    def __getstate__(self):
        return self.toxic, self.ordinary, self.slope, self.centre

    def __setstate__(self, state):
        self.toxic, self.ordinary, self.slope, self.centre = state
        self._open()

    def distances(self, texts: list[str]) -> list[int]:
        """Per text, the most bytes that the toxic dictionary saves on one of its windows."""
        found = [windows(t) for t in texts]
        if len(self._memo) > _MEMO:
            self._memo.clear()
        memo = self._memo
        new = list(set().union(*found).difference(memo))
        toxic, ordinary = self._toxic.compress, self._ordinary.compress
        memo.update(zip(new, (len(ordinary(c)) - len(toxic(c)) for c in encode(new))))
        return [max(map(memo.__getitem__, words), default=0) for words in found]

    def score(self, strongest: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (strongest - self.centre), -50, 50))))


def labelled_sample(documents: DataFrame, labels: DataFrame, each: int = 1500, key: str = "doc_id",
                    text: str = "text", label: str = "toxic") -> list[tuple[str, int]]:
    """``(text, label)`` of labelled documents, chosen by a hash of the key.

    At most ``each`` toxic ones and twice as many ordinary ones.
    """
    order = F.xxhash64(key, F.lit("toxicity"))
    marks = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label"))
    chosen = [marks.where(F.col("_label") == kind).orderBy(order, key).limit(n) for kind, n in ((0, 2 * each), (1, each))]
    # at most 3 * each keys: a proven size
    rows = documents.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen[0].union(chosen[1])), key)
    return [(r["_text"] or "", r["_label"]) for r in rows.select("_text", "_label").collect()]


def _telling(toxic: dict[str, int], ordinary: dict[str, int], n_toxic: int, n_ordinary: int) -> set[str]:
    """Windows that are at least ten times as frequent in toxic documents, and not by chance.

    The counts are those of documents with the window.  Chance is bounded by ``exp(-n * d)``, with ``d`` the divergence of
    the window's share of toxic documents from that of all documents, times the number of windows to choose from.
    """
    if not n_toxic or not n_ordinary:
        return set()
    expected, found = n_toxic / (n_toxic + n_ordinary), set()
    for word, n in toxic.items():
        other = ordinary.get(word, 0)
        if n * n_ordinary >= 10 * other * n_toxic:
            share = n / (n + other)
            divergence = share * np.log(share / expected) + (other and (1 - share) * np.log((1 - share) / (1 - expected)))
            if len(toxic) * np.exp(-(n + other) * divergence) < 0.001:
                found.add(word)
    return found


def train(sample: list[tuple[str, int]], threshold: float = 0.7, size: int = 524_288) -> DistanceModel:
    """Train both dictionaries on labelled texts and calibrate the score.

    Toxic documents are mostly ordinary text as well, so the toxic dictionary learns from the windows that
    :func:`_telling` finds in them, and the ordinary dictionary from every other window of ordinary documents.  Ordinary
    documents may quote a telling window now and then.
    The score reaches ``threshold`` at the distance that separates the classes best.
    Without toxic or ordinary samples every document scores below the threshold.
    """
    texts = {kind: _without_copies([windows(t) for t, k in sample if k == kind]) for kind in (0, 1)}
    ordinary: dict[str, int] = {}
    toxic: dict[str, int] = {}
    for counts, kind in ((ordinary, 0), (toxic, 1)):
        for words in texts[kind]:
            for w in words:
                counts[w] = counts.get(w, 0) + 1
    telling = _telling(toxic, ordinary, len(texts[1]), len(texts[0]))
    common = sorted(ordinary.keys() - telling, key=lambda w: (-ordinary[w], w))
    # few and short, so all of them fit; the most frequent ones stand last, where the compressor looks first
    insults = b"".join(encode(sorted(telling, key=lambda w: (toxic[w], w))))[-size // 32:]
    model = DistanceModel(insults, _dictionary(encode(common), size))
    del texts, ordinary, toxic
    distances = [d for at in range(0, len(sample), 200) for d in model.distances([t for t, _ in sample[at:at + 200]])]
    scored = list(zip(distances, [k for _, k in sample]))
    model.slope, model.centre = _calibrate(scored, threshold)
    return model


def _calibrate(scored: list[tuple[float, int]], threshold: float) -> tuple[float, float]:
    """Slope and centre: ``threshold`` is reached half-way across the cut with the fewest errors."""
    values = np.array([s for s, _ in scored], float)
    kinds = np.array([k for _, k in scored], int)
    if not kinds.any() or kinds.all():
        return 1.0, 1e6
    cuts = np.unique(values)
    cuts = np.append((cuts[1:] + cuts[:-1]) / 2, cuts[-1] + 1)
    # a rejected clean document weighs as much as a missed toxic one, class by class
    errors = [(values[kinds == 0] > c).mean() * 2 + (values[kinds == 1] <= c).mean() for c in cuts]
    best = np.flatnonzero(np.isclose(errors, min(errors)))
    cut, slope = cuts[best[len(best) // 2]], 0.5
    return slope, float(cut - np.log(threshold / (1 - threshold)) / slope)


def score_documents(documents: DataFrame, model: DistanceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score, distance)`` per row: 0 to 1, and the bytes saved on the most telling window.

    The whole text is read.  Texts without a word (null, empty, digits only) have distance 0 and
    score like other documents without a telling window; repeated rows give repeated rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value

        def step(keys, texts):
            distances = known.distances(texts)
            return {"k": keys, "score": [known.score(d) for d in distances], "distance": distances}
        return step

    kind = documents.select(key).schema[0].dataType.simpleString()
    return map_texts(documents, key, text, f"k {kind}, score double, distance int", make).withColumnRenamed("k", key)


def flag(documents: DataFrame, model: DistanceModel, threshold: float = 0.7, text: str = "text") -> Column:
    """A column that is true where the text scores at least ``threshold``; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        known, read = shared.value, texts.fillna("").tolist()
        return pd.Series([known.score(d) >= threshold for at in range(0, len(read), 500)
                          for d in known.distances(read[at:at + 500])], dtype=bool)

    return toxic(F.col(text))
