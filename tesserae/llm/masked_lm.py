"""Masked pseudo-likelihood of documents under a small bidirectional window network.

The network predicts a word from the two words on either side of it.  The log-probabilities of all
words of a document, each given its surroundings, add up to its pseudo-log-likelihood.
Probabilities are those of the word's class times those of the word within its class, so that a
prediction costs the square root of the ids.  The number of ids grows with the distinct words of the
corpus; words that share an id divide its probability by how often each of them was counted.
Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.llm.tables import cut_lineage, map_texts

CLASSES = 32  # classes of ids, and ids in each, of a small corpus
SIDE = 2
WIDTH = 16
_MEMO = 200_000
_ROWS = 1024  # words whose chances are worked on at once, so that they stay in the processor's cache
_BLOCK = 1 << 14  # weights that are sent and averaged at once
_GROUPS = 64
_LISTED = 200_000  # words whose counts every task holds; those of all others are joined


def _shapes(classes: int) -> dict[str, tuple[int, ...]]:
    return {"words": (classes * classes + 1, WIDTH), "sides": (2 * SIDE, WIDTH, WIDTH), "bias": (WIDTH,),
            "classes": (WIDTH + 1, classes), "members": (classes, WIDTH + 1, classes)}


_SHAPES = _shapes(CLASSES)


def tokens(text: str) -> list[str]:
    return text.lower().split()


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over all documents, counted inside each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in batches:
            for t in batch.column(0).to_pylist():
                totals.update(tokens(t or ""))
            if len(totals) > _MEMO:
                yield _rows(totals)
                totals = Counter()
        yield _rows(totals)

    return documents.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rows(totals: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())],
                                      names=["word", "n"])


def _bucket(word: str, buckets: int) -> int:
    """The same as ``pmod(xxhash64(word), buckets)`` in Spark."""
    value = xxhash.xxh64_intdigest(word, 42)
    return (value - (value >> 63 << 64)) % buckets


class Vocabulary(dict):
    """Ids of words: frequent ones have their own, all others share ids by a hash.

    ``shares`` has the log of a word's part in the count of its id for the words listed, which is 0
    for words with an id of their own; ``totals`` has the counts of the shared ids.
    """

    def __init__(self, words: list[str], classes: int, shares: dict[str, float], totals: np.ndarray):
        super().__init__({w: i for i, w in enumerate(words)})
        self.own, self.words, self.classes, self.shares, self.totals = len(words), words, classes, shares, totals

    def __reduce__(self):
        return Vocabulary, (self.words, self.classes, self.shares, self.totals)

    def __missing__(self, word: str) -> int:
        if len(self) > self.own + _MEMO:
            self.clear()
            self.update({w: i for i, w in enumerate(self.words)})
        self[word] = i = self.own + _bucket(word, len(self.totals))
        return i

    def ids(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def share(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log share of each word in its id, and whether the log of its own count is still to be added to that."""
        logs = list(map(self.shares.get, words))
        unlisted = np.array([x is None for x in logs], bool)
        return np.array([-log(self.totals[self[w] - self.own]) if x is None else x for w, x in zip(words, logs)]), unlisted


@dataclass
class Network:
    """Weights of the window network; ``weights`` has the arrays named in ``_shapes``."""

    weights: dict[str, np.ndarray]

    @property
    def classes(self) -> int:
        return len(self.weights["members"])

    @classmethod
    def fresh(cls, classes: int = CLASSES, seed: int = 5) -> Network:
        rng = np.random.default_rng(seed)
        return cls({k: (rng.standard_normal(s) * (0 if k in ("bias", "classes", "members") else 0.2)).astype(np.float32)
                    for k, s in _shapes(classes).items()})

    @staticmethod
    def windows(ids: np.ndarray, breaks: np.ndarray, border: int = CLASSES * CLASSES) -> np.ndarray:
        """The ids around each position; ``breaks`` are the lengths of the documents in ``ids``.

        Beyond a document's ends stands the id ``border``.
        """
        at = np.arange(len(ids)) + np.repeat(np.arange(len(breaks)), breaks) * SIDE + SIDE
        padded = np.full(len(ids) + SIDE * (len(breaks) + 1), border)
        padded[at] = ids
        return np.stack([padded[at + d] for d in (*range(-SIDE, 0), *range(1, SIDE + 1))], axis=1)

    def _hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        seen = w["words"].take(around, axis=0)  # much faster than an index
        hidden = np.tanh(seen.reshape(len(around), -1) @ w["sides"].reshape(-1, WIDTH) + w["bias"])
        return seen, np.concatenate([hidden, np.ones((len(hidden), 1), np.float32)], axis=1)

    def log_probabilities(self, ids: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Log-probability of each id given the ids around it."""
        w = self.weights
        order = np.argsort(ids)
        kind, member = np.divmod(ids[order], self.classes)
        hidden = self._hidden(around.take(order, axis=0))[1]
        sorted_out = np.empty(len(ids), np.float32)
        for rows in _blocks(0, len(ids)):
            sorted_out[rows] = _log_chance(hidden[rows] @ w["classes"], kind[rows])
        for c, a, b in _by_class(kind):
            for rows in _blocks(a, b):
                sorted_out[rows] += _log_chance(hidden[rows] @ w["members"][c], member[rows])
        out = np.empty_like(sorted_out)
        out[order] = sorted_out
        return out

    def learn(self, ids: np.ndarray, around: np.ndarray, rate: float) -> None:
        """One step of gradient descent on a batch of masked words, which is sorted by class first."""
        w, n = self.weights, len(ids)
        order = np.argsort(ids)
        around = around.take(order, axis=0)
        kind, member = np.divmod(ids[order], self.classes)
        seen, hidden = self._hidden(around)
        back = np.empty_like(hidden)
        step = np.zeros_like(w["classes"])
        for rows in _blocks(0, n):
            error = _chances(hidden[rows] @ w["classes"])
            error[np.arange(len(error)), kind[rows]] -= 1
            back[rows] = error @ w["classes"].T
            step += hidden[rows].T @ error
        for c, a, b in _by_class(kind):
            change = 0
            for rows in _blocks(a, b):
                inner = _chances(hidden[rows] @ w["members"][c])
                inner[np.arange(len(inner)), member[rows]] -= 1
                back[rows] += inner @ w["members"][c].T
                change += hidden[rows].T @ inner
            w["members"][c] -= rate / sqrt((b - a) * n / self.classes + 1) * change
        back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
        sides = w["sides"].reshape(-1, WIDTH)
        to_words = (back @ sides.T).reshape(-1, WIDTH)
        w["classes"] -= rate / n * step
        sides -= rate / n * (seen.reshape(n, -1).T @ back)
        w["bias"] -= rate / n * back.sum(axis=0)
        around = around.ravel()
        order = np.argsort(around)
        first = np.flatnonzero(np.diff(around[order], prepend=-1))
        times = np.diff(first, append=len(around))
        w["words"][around[order[first]]] -= (rate / np.sqrt(n * (times + 1.0)))[:, None].astype(np.float32) * \
            np.add.reduceat(to_words.take(order, axis=0), first)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights[k].ravel() for k in _SHAPES])

    @classmethod
    def from_flat(cls, flat: np.ndarray, classes: int = CLASSES) -> Network:
        weights, at = {}, 0
        for k, shape in _shapes(classes).items():
            size = int(np.prod(shape))
            weights[k] = flat[at:at + size].reshape(shape).astype(np.float32)
            at += size
        return cls(weights)


def _chances(x: np.ndarray) -> np.ndarray:
    """Softmax of each row, in place."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def _log_chance(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the softmax of each row at its ``chosen`` column; ``x`` is overwritten."""
    x -= x.max(axis=1, keepdims=True)
    picked = x[np.arange(len(x)), chosen]
    return picked - np.log(np.exp(x, out=x).sum(axis=1))


def _blocks(start: int, end: int) -> Iterator[slice]:
    """The rows from ``start`` to ``end``, some at a time."""
    return (slice(at, min(at + _ROWS, end)) for at in range(start, end, _ROWS))


def _by_class(kind: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each class of the ascending ``kind`` with its first row and the one after its last."""
    first = np.flatnonzero(np.diff(kind, prepend=-1))
    return zip(kind[first].tolist(), first.tolist(), [*first[1:].tolist(), len(kind)])


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Ids for the words of ``counts``; the most frequent words have three quarters of them for their own.

    There are about 4 ids per square root of the distinct words, so that the ids follow the corpus
    and each keeps enough occurrences to learn from.
    """
    classes = max(CLASSES, ceil(2 * counts.count() ** 0.25))
    own = classes * classes * 3 // 4
    top = counts.orderBy(F.desc("n"), "word").limit(max(own, _LISTED)).toPandas()
    words, times = top["word"].tolist(), top["n"].tolist()
    own = min(own, len(words))
    totals = np.zeros(classes * classes - own, np.int64)
    bucket = F.pmod(F.xxhash64("word"), F.lit(len(totals)))
    shared = counts.groupBy(bucket.alias("i")).agg(F.sum("n").alias("n")).toPandas()
    totals[shared["i"]] = shared["n"]
    for w, n in zip(words[:own], times):
        totals[_bucket(w, len(totals))] -= n
    totals = np.maximum(totals, 1)  # ids that only new words will have
    shares = dict.fromkeys(words[:own], 0.0)
    shares |= {w: log(n / totals[_bucket(w, len(totals))]) for w, n in zip(words[own:], times[own:])}
    return Vocabulary(words[:own], classes, shares, totals)


def train(documents: DataFrame, text: str = "text", passes: int = 1, masked: float = 1.0, batch: int = 8192,
          rate: float = 2.0) -> tuple[Vocabulary, Network, DataFrame]:
    """Train on all documents, in ``passes`` over the corpus; also returns the written counts of all words.

    In each pass every task starts from the same weights and masks a share of ``masked`` of the
    words of its documents, each by itself and in random order; it learns to predict those from
    both sides.  The tasks' weights are then averaged by how many words each has learned from: they are sent
    in blocks, which a number of groups of tasks average first.  The driver only receives one set.
    """
    counts = cut_lineage(word_counts(documents, text))
    known = vocabulary(counts)
    context = documents.sparkSession.sparkContext
    network = Network.fresh(known.classes)
    for turn in range(passes):
        shared = context.broadcast((known, network))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids_of, start = shared.value
            own, seen = Network({k: v.copy() for k, v in start.weights.items()}), 0
            rng = np.random.default_rng(turn)
            for chunk in batches:
                found = [tokens(t or "") for t in chunk.column(0).to_pylist()]
                for words, places, breaks in _chunks(found, 1 << 17):
                    ids = ids_of.ids(words)[places]
                    if not len(ids):
                        continue
                    around = Network.windows(ids, breaks, ids_of.classes ** 2)
                    chosen = rng.permutation(len(ids))[:max(1, int(len(ids) * masked))]
                    for at in range(0, len(chosen), batch):
                        rows = chosen[at:at + batch]
                        own.learn(ids[rows], around.take(rows, axis=0), rate / (1 + turn))
                    seen += len(chosen)
            if seen:
                flat = own.flat()
                yield _sums({i: (flat[at:at + _BLOCK], seen) for i, at in enumerate(range(0, len(flat), _BLOCK))})

        sent = documents.select(text).mapInArrow(learn, _SUMS).withColumn("group", F.spark_partition_id() % _GROUPS)
        groups = sent.repartition("i", "group").drop("group").mapInArrow(_average, _SUMS)
        blocks = {r["i"]: r["w"] for r in groups.repartition("i").mapInArrow(_average, _SUMS).collect()}
        if blocks:
            flat = np.concatenate([np.frombuffer(blocks[i], np.float32) for i in sorted(blocks)])
            network = Network.from_flat(flat, known.classes)
        shared.destroy()
    return known, network, counts


_SUMS = "i long, w binary, n long"


def _sums(blocks: dict[int, tuple[np.ndarray, int]]) -> pa.RecordBatch:
    """Blocks of averaged weights, each with the number of words behind it."""
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks, pa.int64()), pa.array([w.astype(np.float32).tobytes() for w, _ in blocks.values()], pa.binary()),
         pa.array([n for _, n in blocks.values()], pa.int64())], names=["i", "w", "n"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the blocks of a partition that have the same number, one after the other."""
    blocks: dict[int, tuple[np.ndarray, int]] = {}
    for batch in batches:
        for i, w, n in zip(*(c.to_pylist() for c in batch.columns)):
            mean, seen = blocks.get(i, (0.0, 0))
            blocks[i] = mean + (np.frombuffer(w, np.float32) - mean) * (n / (seen + n)), seen + n
    yield _sums(blocks)


def _chunks(found: list[list[str]], size: int) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """The different words, their places in the texts, and lengths of documents, about ``size`` words at once."""
    held, breaks = [], []
    for at, words in enumerate(found):
        held += words
        breaks.append(len(words))
        if len(held) >= size or at == len(found) - 1:
            coded = pa.array(held, pa.string()).dictionary_encode()
            yield coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.array(breaks)
            held, breaks = [], []


def score_documents(documents: DataFrame, model: tuple[Vocabulary, Network, DataFrame] | None = None,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, log_likelihood, per_word)`` per row.

    ``log_likelihood`` is the sum over all words of the text, ``per_word`` its mean.  Null texts and
    texts without words have a sum of 0 and no mean; repeated rows give repeated rows.  A word the
    model has not counted is scored as one that was counted once.
    """
    known, net, counts = model or train(documents, text)
    shared = documents.sparkSession.sparkContext.broadcast((known, net))

    def make():
        ids_of, network = shared.value

        def step(keys, texts):
            sizes, sums, unlisted = [], [], []
            for words, places, breaks in _chunks([tokens(t) for t in texts], 1 << 17):
                shares, rare = ids_of.share(words)
                logs = shares[places]
                if len(places):
                    logs += _scores(network, ids_of.ids(words)[places], breaks)
                ends = np.cumsum(breaks)
                total = np.concatenate([[0.0], np.cumsum(logs)])
                sizes += breaks.tolist()
                sums += (total[ends] - total[ends - breaks]).tolist()
                at = np.flatnonzero(rare[places])
                names = [words[i] for i in places[at].tolist()]
                cuts = np.searchsorted(at, np.concatenate([[0], ends])).tolist()
                unlisted += [names[a:b] for a, b in zip(cuts, cuts[1:])]
            return {"k": keys, "n_words": sizes, "part": sums, "unlisted": unlisted}
        return step

    kind = documents.select(key).schema[0].dataType.simpleString()
    schema = f"k {kind}, n_words long, part double, unlisted array<string>"
    scored = cut_lineage(map_texts(documents, key, text, schema, make).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("unlisted").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(1)))).alias("rest"))
    total = F.col("part") + F.coalesce("rest", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("k").alias(key), "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word"))


def _scores(network: Network, ids: np.ndarray, breaks: np.ndarray, rows: int = 16384) -> np.ndarray:
    around = Network.windows(ids, breaks, network.classes ** 2)
    return np.concatenate([network.log_probabilities(ids[a:a + rows], around[a:a + rows])
                           for a in range(0, len(ids), rows)])
