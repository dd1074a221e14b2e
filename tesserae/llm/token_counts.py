"""Token counts by a two-tier lookup inside the tasks.

Every task sums up the token numbers of a text's words.  The numbers of words that are frequent in
the corpus come from a small hash table that each executor gets; other words are encoded once, by the
tokenizer's rules, and remembered by the worker.  No word is ever shuffled: the frequent words are found
with summaries of bounded size, one per task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tesserae.llm.bpe import Merges, words_of
from tesserae.llm.tables import map_texts

#: Words of the table.  A word that makes up more than ``1 / TABLE_WORDS`` of all words is among them.
TABLE_WORDS = 50_000
#: Longer words stay out of the table, which bounds its size; they are encoded where they occur.
_LONGEST = 64
#: Words that a worker remembers besides the table.
_REMEMBERED = 200_000
_MERGERS = 16


class FrequentWords:
    """Counts of frequent words in bounded memory, which can be added up.

    Once there are too many words, all counts are lowered by that of the first word too many, and words at
    zero go.  A count is thus too low by at most ``words seen / size``, however many summaries were merged.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts: Counter[str] = Counter()

    def add(self, words: Iterable[str] | dict[str, int]) -> None:
        self.counts.update(words)
        if len(self.counts) > 4 * self.size:
            self.shrink()

    def shrink(self) -> None:
        if len(self.counts) <= self.size:
            return
        numbers = np.fromiter(self.counts.values(), np.int64, len(self.counts))
        lowered = int(-np.partition(-numbers, self.size)[self.size])
        self.counts = Counter({w: n - lowered for w, n in self.counts.items() if n > lowered})


def frequent_words(documents: DataFrame, text: str = "text", size: int = TABLE_WORDS) -> list[str]:
    """The words that take more than ``1 / size`` of all words, and at most ``size`` in all, over every text.

    Each task sends one summary; a few tasks merge them, and the driver merges what these send.
    """
    schema = "words array<string>, n array<long>"

    def send(summary: FrequentWords) -> pa.RecordBatch:
        summary.shrink()
        kept = {w: n for w, n in summary.counts.items() if len(w) <= _LONGEST}
        return pa.RecordBatch.from_arrays([pa.array([list(kept)], pa.list_(pa.string())),
                                           pa.array([list(kept.values())], pa.list_(pa.int64()))], names=["words", "n"])

    def count(batches):
        summary = FrequentWords(size)
        for batch in batches:
            for value in batch.column(0):
                summary.add(words_of(value.as_py() or ""))
        yield send(summary)

    def merge(batches):
        summary = FrequentWords(size)
        for batch in batches:
            for words, n in zip(batch.column(0), batch.column(1)):
                summary.add(dict(zip(words.as_py(), n.as_py())))
        yield send(summary)

    total = FrequentWords(size)
    for row in documents.select(text).mapInArrow(count, schema).repartition(_MERGERS).mapInArrow(merge, schema).collect():
        total.add(dict(zip(row["words"], row["n"])))
    total.shrink()
    return sorted(total.counts)


class LengthTable:
    """Token numbers of words in an open hash table of flat arrays.

    A slot has the number of an entry, or -1.  An entry has the word's hash, its bytes in one long string, and
    how many tokens it has.  A word is found only if its bytes are equal, so hashes that collide do no harm.
    """

    def __init__(self, words: list[str], lengths: list[int]):
        raw = [w.encode() for w in words]
        self.data = b"".join(raw)
        self.ends = np.cumsum([0, *map(len, raw)]).astype(np.int32)
        self.lengths = np.array(lengths, np.uint16)
        self.hashes = self._hash(raw)
        bits = max(1, (2 * len(words)).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.slots = np.full(1 << bits, -1, np.int32)
        waiting, step = np.arange(len(words)), np.uint64(0)
        while len(waiting):
            slot = self.hashes[waiting] + step & self.mask
            free = self.slots[slot] < 0
            self.slots[slot[free]] = waiting[free]
            waiting = waiting[self.slots[slot] != waiting]
            step += np.uint64(1)

    @staticmethod
    def _hash(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def look_up(self, words: list[str]) -> np.ndarray:
        """Token number of each word, -1 for words that the table does not hold."""
        raw = [w.encode() for w in words]
        hashes = self._hash(raw)
        found = np.full(len(words), -1, np.int64)
        asked, step = np.arange(len(words)), np.uint64(0)
        while len(asked):
            entry = self.slots[hashes[asked] + step & self.mask]
            asked, entry = asked[entry >= 0], entry[entry >= 0]
            alike = self.hashes[entry] == hashes[asked]
            same = np.zeros(len(asked), bool)
            same[alike] = [self.data[self.ends[e]:self.ends[e + 1]] == raw[a]
                           for e, a in zip(entry[alike].tolist(), asked[alike].tolist())]
            found[asked[same]] = self.lengths[entry[same]]
            asked = asked[~same]
            step += np.uint64(1)
        return found


class TokenCounter:
    """Counts the tokens of texts: known words from memory, frequent ones from the table, others by merging."""

    def __init__(self, table: LengthTable, merges: Merges):
        self.table, self.merges, self.special = table, merges, merges.special
        names = sorted(self.special, key=len, reverse=True)
        self.split = re.compile("(" + "|".join(map(re.escape, names)) + ")").split if names else None
        self.known: dict[str, int] = {}

    def words(self, text: str) -> list[str]:
        """Words of a text; names of special tokens are words of their own."""
        if not any(name in text for name in self.special):
            return words_of(text)
        return [w for part in self.split(text) for w in ([part] if part in self.special else words_of(part))]

    def count(self, texts: list[str]) -> list[int]:
        split = [self.words(t) for t in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > _REMEMBERED:
            self.known.clear()
            new = list(set().union(*split))
        lengths = self.table.look_up(new)
        unseen = np.flatnonzero(lengths < 0)
        lengths[unseen] = self.merges.merge_flat([new[i].encode() for i in unseen])[1]
        self.known.update(zip(new, lengths.tolist()))
        self.known.update(dict.fromkeys(self.special, 1))
        known = self.known.__getitem__
        return [sum(map(known, words)) for words in split]


def count_tokens(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 table_words: int = TABLE_WORDS) -> DataFrame:
    """``(key, n_bytes, n_tokens)`` per row: size in UTF-8 and number of tokens of the whole text.

    ``tokenizer`` is the path of a byte-level tokenizer file; only the driver reads it.  Names of special
    tokens in a text count as those tokens; no begin or end tokens are added.  A null or empty text has
    no tokens.  Rows with equal or null keys each get their own row.
    """
    merges = Merges(tokenizer)
    merges.split_special = None  # tasks compile their own
    common = [w for w in frequent_words(documents, text, table_words) if w not in merges.special]
    table = LengthTable(common, merges.merge_flat([w.encode() for w in common])[1].tolist())
    shared = documents.sparkSession.sparkContext.broadcast((table, merges))

    def make():
        counter = TokenCounter(*shared.value)
        return lambda keys, texts: {"k": keys, "n_bytes": [len(t.encode()) for t in texts],
                                    "n_tokens": counter.count(texts)}

    kind = documents.select(key).schema[0].dataType.simpleString()
    return map_texts(documents, key, text, f"k {kind}, n_bytes long, n_tokens long", make).withColumnRenamed("k", key)
