"""Secret scan: fixed credential patterns plus strings that look random to character Markov models.

Two order-2 Markov models over characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples.  A long unbroken string whose
log-likelihood ratio favours the random model is reported beside the pattern matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.llm.tables import map_texts

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{16,}(?![\w+/=-])")
_ORDINARY = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{8,}(?![\w+/=-])")

ALPHABET = "\nABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SIZE = len(ALPHABET)
_CODE = np.zeros(256, np.int64)
_CODE[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(_SIZE)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the pattern matches, leftmost and non-overlapping per kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _triples(strings: list[str]) -> np.ndarray:
    """Counts of character triples; every string starts after two line breaks and ends with one."""
    codes = _CODE[np.frombuffer(("\n\n" + "\n\n".join(strings) + "\n").encode(), np.uint8)]
    triple = (codes[:-2] * _SIZE + codes[1:-1]) * _SIZE + codes[2:]
    return np.bincount(triple[codes[1:-1] + codes[2:] > 0], minlength=_SIZE ** 3)


@dataclass(frozen=True)
class RatioModel:
    """Log-likelihood ratio of a random string to an ordinary identifier, per character triple."""

    ratio: np.ndarray
    threshold: float

    def score(self, string: str) -> float:
        codes = _CODE[np.frombuffer(("\n\n" + string + "\n").encode(), np.uint8)]
        return float(self.ratio[codes[:-2], codes[1:-1], codes[2:]].sum())

    def spans(self, text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Long strings that score above the threshold and overlap no span of ``taken``."""
        return [(m.start(), 3, m.end()) for m in _apart(_CANDIDATE, text, taken) if self.score(m[0]) > self.threshold]


def _apart(pattern: re.Pattern, text: str, taken: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Matches that overlap no span of ``taken``, in one walk along both."""
    spans, at, reached = sorted(taken), 0, 0
    for m in pattern.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reached = max(reached, spans[at][2])
            at += 1
        if reached <= m.start():
            yield m


def sample_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``(random, triple, n)``: triple counts of the labelled strings of all documents.

    What a pattern catches is a sample of the random class; other unbroken strings of eight
    characters and more are samples of the ordinary class, alone and joined to identifiers.  Counts are summed inside each task
    first; there are at most ``2 * len(ALPHABET) ** 3`` of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _SIZE ** 3), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 250):  # few at a time, so that their arrays stay small
                ordinary, random = _labelled(batch.column(0).slice(at, 250).to_pylist())
                totals[0] += _triples(ordinary + _identifiers(ordinary))
                totals[1] += _triples(random)
        kind, triple = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(kind == 1), pa.array(triple), pa.array(totals[kind, triple])], names=["random", "triple", "n"])

    counts = documents.select(text).mapInArrow(count, "random boolean, triple long, n long")
    return counts.groupBy("random", "triple").agg(F.sum("n").alias("n"))


def _labelled(texts: list[str | None]) -> tuple[list[str], list[str]]:
    """Ordinary and random strings of some texts."""
    ordinary, random = [], []
    for text in filter(None, texts):
        spans = pattern_spans(text)
        random += [_value(text[s:e], kind) for s, kind, e in spans]
        if spans:
            ordinary += [m[0] for m in _apart(_ORDINARY, text, spans)]
        else:
            ordinary += _ORDINARY.findall(text)
    return ordinary, random


def _identifiers(words: list[str]) -> list[str]:
    """The words strung together as names in programs, paths and addresses are, a fifth of them each way."""
    low = [w.lower() for w in words if w.isalpha()]
    return ["_".join(low[::5]), "_".join(low[1::5]).upper(), "-".join(low[2::5]), "/".join(low[3::5]),
            "".join(w.capitalize() for w in low[4::5])]


def _value(match: str, kind: int) -> str:
    """The secret itself: for an assignment, what follows the sign."""
    value = re.split(r"""[:=]\x20*["']?""", match, maxsplit=1)[-1] if kind == 0 else match
    return re.sub(r"[^A-Za-z0-9+/_=-]", "", value)


def generated_strings(seed: int = 7, each: int = 4000) -> list[str]:
    """Random strings over the usual key alphabets, so formats that no pattern knows are represented."""
    rng = np.random.default_rng(seed)
    letters = ALPHABET[1:63]
    alphabets = (letters, letters + "_-", letters + "+/", letters[:26] + "234567", "0123456789abcdef")
    return ["".join(rng.choice(list(chars), rng.integers(16, 65))) for chars in alphabets for _ in range(each)]


def train(documents: DataFrame, text: str = "text", prior: float = 12.0, weight: float = 8.0,
          surprise: float = 0.2) -> RatioModel:
    """Fit both models over all documents and the generated strings.

    A probability backs off from two characters of context to one to none, the shorter context
    counting as ``weight`` observations; a share of ``surprise`` of the characters may be anything, so
    that a few unseen triples do not make a name random.  ``prior`` is the log of how much more common an
    ordinary string is than a secret; a string is reported above it.  An empty corpus leaves
    the ordinary model uniform.
    """
    totals = np.zeros((2, _SIZE ** 3))
    totals[1] += _triples(generated_strings())
    for row in sample_counts(documents, text).collect():
        totals[int(row["random"]), row["triple"]] += row["n"]
    logs = []
    for counts in totals.reshape(2, _SIZE, _SIZE, _SIZE):
        one, two = counts.sum((0, 1)), counts.sum(0)
        p1 = (one + 0.5) / (one.sum() + 0.5 * _SIZE)
        p2 = (two + weight * p1) / (two.sum(-1, keepdims=True) + weight)
        p3 = (counts + weight * p2) / (counts.sum(-1, keepdims=True) + weight)
        logs.append(np.log((1 - surprise) * p3 + surprise / _SIZE))
    return RatioModel((logs[1] - logs[0]).astype(np.float32), prior)


def find_secrets(documents: DataFrame, model: RatioModel | None = None, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(key, spans)`` per row: every secret of the whole text as ``{start, end, kind}``.

    Positions are code points, ends exclusive; spans are ordered by start, then kind
    (``assign``, ``access``, ``hex``, ``random``).  A null or empty text has no spans; repeated
    rows give repeated rows; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model or train(documents, text))

    def make():
        scorer = shared.value

        def step(keys, texts):
            return {"k": keys, "spans": [
                [{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in all_spans(t, scorer)] for t in texts]}
        return step

    kind = documents.select(key).schema[0].dataType.simpleString()
    schema = f"k {kind}, spans array<struct<start:int,end:int,kind:string>>"
    return map_texts(documents, key, text, schema, make).withColumnRenamed("k", key)


def all_spans(text: str, model: RatioModel) -> list[tuple[int, int, int]]:
    base = pattern_spans(text)
    return sorted(base + model.spans(text, base))


def redact(documents: DataFrame, model: RatioModel | None = None, text: str = "text",
           mark: str = "[secret]") -> DataFrame:
    """All rows and columns of ``documents`` with every secret of ``text`` replaced by ``mark``.

    Null texts stay null.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model or train(documents, text))

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda t: _redacted(t, shared.value, mark), na_action="ignore")

    return documents.withColumn(text, clean(text))


def _redacted(text: str, model: RatioModel, mark: str) -> str:
    parts, at = [], 0
    for start, _, end in all_spans(text, model):
        if end > at:
            parts += [text[at:start], mark] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])

