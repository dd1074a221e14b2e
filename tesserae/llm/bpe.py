"""Byte-pair encoding with a minimal acyclic transducer for frequent words.

The frequent words of the corpus are encoded once and compiled into an automaton whose common
endings are shared.  Each of its words has a number, found by adding up counts along its path, and
the number leads to the word's token ids.  Tasks map the automaton from a file.  Words it does not
hold are merged by the tokenizer's rules, so every text gets exactly the tokenizer's ids.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.llm.tables import map_texts

_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ſ]+| ?[0-9]+"
                    r"| ?[^\sA-Za-z0-9À-ÖØ-öø-ſ]+|\s+(?!\S)|\s+")
#: Characters for which the plain pattern splits as the full one does.
_SIMPLE = re.compile(r"[\t\n\r -~¡-©«-±´¶-¸»¿-ſ]*")
_MEMO = 150_000
_NONE = 1 << 60
_TOGETHER = 16384


def words_of(text: str) -> list[str]:
    """The pieces between which byte-pair merges never reach."""
    return (_PLAIN if _SIMPLE.fullmatch(text) else _SPLIT).findall(text)


def _byte_letters() -> dict[str, int]:
    """The printable stand-ins that vocabulary files use for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merges:
    """The vocabulary and merge rules of a byte-level tokenizer file."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            read = json.load(f)
        letters = _byte_letters()
        as_bytes = {token: bytes(map(letters.__getitem__, token)) for token in read["model"]["vocab"]}
        self.bytes_of = {i: as_bytes[token] for token, i in read["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in read.get("added_tokens", [])}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        ids = {b: i for i, b in self.bytes_of.items() if i not in self.special.values()}
        self.first = np.array([ids[bytes([b])] for b in range(256)])
        rules = {}
        for rank, pair in enumerate(read["model"]["merges"]):
            a, b = (as_bytes[x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            rules[ids[a] << 20 | ids[b]] = rank << 20 | ids[a + b]
        #: Pairs of neighbouring tokens in ascending order, and the rank of each pair with the token it gives.
        self.pairs = np.array(sorted(rules))
        self.ranks = np.array([rules[p] for p in self.pairs.tolist()])
        one, two = np.divmod(np.arange(1 << 16), 256)
        #: The rule for every two bytes that follow each other.
        self.byte_pairs = self._rules(self.first[one], self.first[two])
        names = sorted(self.special, key=len, reverse=True)
        self.split_special = re.compile("(" + "|".join(map(re.escape, names)) + ")").split if names else None

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NONE)

    def merge_flat(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row and their number per word.

        Of each word, the pair with the lowest rank is merged until no rule applies.  All words advance together, one rank per word and step.  Equal pairs of a word are merged in
        one step, from the left: what they give can only be merged by later rules.
        """
        if len(words) > _TOGETHER:  # few enough for their arrays to stay in the processor's cache
            parts = [self.merge_flat(words[at:at + _TOGETHER]) for at in range(0, len(words), _TOGETHER)]
            return tuple(map(np.concatenate, zip(*parts)))
        if not any(words):
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        ids = self.first[data]
        word = np.repeat(np.arange(len(words)), sizes)
        found = np.full(len(ids), _NONE)  # the rule for a token and the next one
        found[:-1] = np.where(word[:-1] == word[1:], self.byte_pairs[data[:-1] << 8 | data[1:]], _NONE)
        finished = []
        while len(ids):
            start = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(found, start), np.diff(start, append=len(ids)))
            going = best < _NONE
            finished.append((word[~going], ids[~going]))
            word, ids, found, best = word[going], ids[going], found[going], best[going]
            at = np.flatnonzero(found == best)
            if not len(at):
                break
            # of pairs that overlap, as in "aaa", every second one
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            ids[at] = best[at] & 0xFFFFF
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            word, ids, found = word[kept], ids[kept], found[kept]
            at -= np.arange(len(at))
            stale = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(stale + 1, len(ids) - 1)
            rule = self._rules(ids[stale], ids[after])
            found[stale] = np.where((word[stale] == word[after]) & (after > stale), rule, _NONE)
        word, ids = (np.concatenate(c) for c in zip(*finished))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word."""
        ids, sizes = self.merge_flat(words)
        flat, ends = ids.tolist(), np.cumsum(sizes).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


class Lexicon:
    """Minimal acyclic automaton over bytes that numbers its words in byte order.

    Flat arrays, so it can be mapped from a file: the edges of state ``s`` are
    ``first[s]:first[s + 1]``; an edge has its byte, its target, and the number of words that
    branch off before it.  ``start[n]:start[n + 1]`` are the ids of word ``n`` in ``ids``.
    """

    _FIELDS = ("first", "final", "label", "target", "skipped", "start", "ids")

    def __init__(self, arrays: list[np.ndarray]):
        self.arrays = arrays
        for name, array in zip(self._FIELDS, arrays):
            setattr(self, name, array)

    @classmethod
    def build(cls, entries: dict[bytes, list[int]]) -> Lexicon:
        """Compile words and their ids; equal endings become one state."""
        known: dict[tuple, int] = {}
        edges_of: list[tuple] = []
        words_below: list[int] = []

        def settle(node: list) -> int:
            """Give a finished node the number of an equal one, or a new one."""
            form = (node[0], tuple(node[1]))
            if form not in known:
                known[form] = len(edges_of)
                edges_of.append(form)
                words_below.append(node[0] + sum(words_below[t] for _, t in node[1]))
            return known[form]

        words = sorted(w for w in entries if w)
        open_nodes, last = [[0, []]], b""
        for word in [*words, b""]:
            same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            for depth in range(len(last), same, -1):
                done = settle(open_nodes.pop())
                open_nodes[-1][1].append((last[depth - 1], done))
            open_nodes += [[0, []] for _ in word[same:]]
            if word:
                open_nodes[-1][0] = 1
            last = word
        root = settle(open_nodes[0])
        # the root goes first, so that walks begin at state 0
        number = {root: 0} | {s: i + 1 for i, s in enumerate(x for x in range(len(edges_of)) if x != root)}
        first, final, label, target, skipped = [0], [], [], [], []
        for state in sorted(number, key=number.get):
            ends, edges = edges_of[state]
            passed = ends
            for byte, to in edges:
                label.append(byte)
                target.append(number[to])
                skipped.append(passed)
                passed += words_below[to]
            final.append(ends)
            first.append(len(label))
        ids = [entries[w] for w in words]
        start = np.cumsum([0, *map(len, ids)])
        flat = [i for word in ids for i in word]
        return cls([np.array(x, np.int32) for x in (first, final, label, target, skipped, start, flat)])

    def look_up(self, word: bytes) -> list[int] | None:
        """The ids of a word, or None if the lexicon does not hold it."""
        state = number = 0
        first, label = self.first, self.label
        for byte in word:
            for edge in range(first[state], first[state + 1]):
                if label[edge] == byte:
                    break
            else:
                return None
            number += self.skipped[edge]
            state = self.target[edge]
        return self.ids[self.start[number]:self.start[number + 1]].tolist() if self.final[state] else None

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Numbers of words, -1 for those not held: one byte of all words per step through the automaton."""
        if not words:
            return np.zeros(0, np.int64)
        sizes = np.array([len(w) for w in words])
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(words), np.uint8)
        begin = (np.cumsum(sizes) - sizes)[order]
        left = sizes[order]
        state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        code = self._codes()
        for step in range(int(left[0])):
            n = int(np.searchsorted(-left, -step, "left"))  # words longer than this step
            wanted = state[:n] * 256 + data[begin[:n] + step]
            edge = np.minimum(np.searchsorted(code, wanted), max(0, len(code) - 1))
            hit = (code[edge] == wanted) & (state[:n] >= 0) if len(code) else np.zeros(n, bool)
            number[:n] += np.where(hit, self.skipped[edge], 0) if len(code) else 0
            state[:n] = np.where(hit, self.target[edge], -1) if len(code) else -1
        held = (state >= 0) & (self.final[np.maximum(state, 0)] == 1)
        out = np.full(len(words), -1)
        out[order[held]] = number[held]
        return out

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words with these numbers in a row, and how many each word has."""
        start = self.start[numbers].astype(np.int64)
        sizes = self.start[numbers + 1] - start
        at = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.asarray(self.ids[at], np.int64), sizes

    def _codes(self) -> np.ndarray:
        """State and byte of every edge as one ascending number."""
        if not hasattr(self, "_code"):
            owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
            self._code = owner * 256 + self.label
        return self._code

    def to_bytes(self) -> bytes:
        sizes = np.array([len(a) for a in self.arrays], np.int32)
        return b"".join([sizes.tobytes(), *(a.tobytes() for a in self.arrays)])

    @classmethod
    def map_file(cls, content: bytes) -> Lexicon:
        """Put the automaton in an unnamed file of this task and map it; the file ends with the task."""
        with tempfile.TemporaryFile() as file:
            file.write(content)
            file.flush()
            mapped = np.memmap(file, np.int32, "r")
        arrays, at = [], len(cls._FIELDS)
        for size in mapped[:at].tolist():
            arrays.append(mapped[at:at + size])
            at += size
        return cls(arrays)


def frequent_words(documents: DataFrame, text: str = "text", share: float = 1e-6) -> list[str]:
    """Words that occur at least once in every ``1 / share`` characters of the corpus, so at most as many.

    All texts are counted, inside the tasks first.  A word that frequent is as frequent in at least one
    task's texts, and only from such tasks its counts are sent.
    """

    def count(batches):
        totals, size = Counter(), 0
        for batch in batches:
            for t in batch.column(0).to_pylist():
                totals.update(words_of(t or ""))
                size += len(t or "")
        kept = {w: n for w, n in totals.items() if n >= size * share}
        yield pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                         names=["word", "n"])

    size = documents.agg(F.sum(F.length(text))).first()[0] or 0
    counts = documents.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return sorted(r["word"] for r in counts.where(F.col("n") >= size * share).select("word").collect())


class Encoder:
    """Encodes texts with a lexicon for frequent words and merge rules for the others."""

    def __init__(self, merges: Merges, lexicon: Lexicon):
        self.merges, self.lexicon = merges, lexicon
        last = max(merges.bytes_of)
        self.names = [f"{i}," for i in range(last + 1)]
        self.bytes = [merges.bytes_of.get(i, b"") for i in range(last + 1)]
        #: Per word, its ids as decimal numbers with a comma after each, and the bytes they decode to.
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[tuple[str, bytes]]:
        """Per text, its ids as decimal numbers joined by commas, and the bytes they decode to."""
        split = [self._split(t) for t in texts]
        self._learn(set().union(*split))
        ids, decoded = self.ids.__getitem__, self.decoded.__getitem__
        return [("".join(map(ids, words))[:-1], b"".join(map(decoded, words))) for words in split]

    def _learn(self, words: set[str]) -> None:
        if len(self.ids) > _MEMO:
            self.ids.clear()
            self.decoded.clear()
        special = self.merges.special
        new = [w for w in words.difference(self.ids) if w not in special]
        raw = [w.encode() for w in new]
        numbers = self.lexicon.numbers(raw)
        held, unseen = np.flatnonzero(numbers >= 0), np.flatnonzero(numbers < 0)
        self._keep([new[i] for i in held], *self.lexicon.ids_of(numbers[held]))
        self._keep([new[i] for i in unseen], *self.merges.merge_flat([raw[i] for i in unseen]))
        self._keep(list(special), np.array(list(special.values()), np.int64), np.ones(len(special), np.int64))

    def _keep(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember the ids and the decoded bytes of words, cut from those of all words in a row."""
        ends, tokens = np.cumsum(sizes), ids.tolist()
        for memo, table, empty in ((self.ids, self.names, ""), (self.decoded, self.bytes, b"")):
            parts = list(map(table.__getitem__, tokens))
            at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])[ends].tolist()
            joined = empty.join(parts)
            memo.update(zip(words, (joined[a:b] for a, b in zip([0, *at], at))))

    def _split(self, text: str) -> list[str]:
        special = self.merges.special
        if not any(name in text for name in special):
            return words_of(text)
        parts = self.merges.split_special(text)
        return [w for part in parts for w in ([part] if part in special else words_of(part))]


def prepare(documents: DataFrame, tokenizer: str, text: str = "text", share: float = 1e-6) -> Callable[[], Encoder]:
    """Count the frequent words, compile them, and return what makes an encoder inside a task.

    ``tokenizer`` is the path of a byte-level tokenizer file; only the driver reads it.
    """
    merges = Merges(tokenizer)
    common = [w for w in frequent_words(documents, text, share) if w not in merges.special]
    raw = [w.encode() for w in common]
    lexicon = Lexicon.build(dict(zip(raw, merges.merge(raw))))
    shared = documents.sparkSession.sparkContext.broadcast((merges.__dict__ | {"split_special": None}, lexicon.to_bytes()))

    def make() -> Encoder:
        state, content = shared.value
        rules = Merges.__new__(Merges)
        rules.__dict__.update(state)
        names = sorted(rules.special, key=len, reverse=True)
        rules.split_special = re.compile("(" + "|".join(map(re.escape, names)) + ")").split if names else None
        return Encoder(rules, Lexicon.map_file(content))

    return make


def encode(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
           share: float = 1e-6) -> DataFrame:
    """``(key, ids)`` per row: the token ids of the whole text.

    Names of special tokens in a text become those tokens.  A null or empty text has no ids.
    """
    ready = prepare(documents, tokenizer, text, share)

    def make():
        encoder = ready()
        return lambda keys, texts: {
            "k": keys, "ids": [np.fromstring(ids, np.int32, sep=",") for ids, _ in encoder.encode(texts)]}

    kind = documents.select(key).schema[0].dataType.simpleString()
    return map_texts(documents, key, text, f"k {kind}, ids array<int>", make).withColumnRenamed("k", key)


def decode(encoded: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(key, text)`` per row: the text of a list of token ids, special tokens included.

    Bytes that are no valid UTF-8 become replacement characters; null lists give null texts.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Merges(tokenizer).bytes_of)

    @F.pandas_udf("string")
    def text(lists):
        return lists.map(lambda x: b"".join(map(shared.value.__getitem__, x)).decode("utf-8", "replace"), na_action="ignore")

    return encoded.select(key, text(F.col(ids)).alias("text"))


def encode_digests(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   share: float = 1e-6) -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)`` per row: digests of the ids and of the text they decode to.

    The ids are hashed as decimal numbers joined by commas, the decoded text as UTF-8.  The digests
    are made where the ids are, so that long id lists are not moved.
    """
    ready = prepare(documents, tokenizer, text, share)

    def make():
        encoder = ready()

        def step(keys, texts):
            found = encoder.encode(texts)
            return {"k": keys, "n_tokens": [ids.count(",") + 1 if ids else 0 for ids, _ in found],
                    "ids_sha256": [hashlib.sha256(ids.encode()).hexdigest() for ids, _ in found],
                    "decoded_sha256": [hashlib.sha256(decoded).hexdigest() for _, decoded in found]}
        return step

    kind = documents.select(key).schema[0].dataType.simpleString()
    schema = f"k {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(documents, key, text, schema, make).withColumnRenamed("k", key)
