"""Token counts: the same as the tokenizers library, whatever the table holds."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tesserae.llm import bpe, token_counts

ODD = ["", None, "<|endoftext|>a <|endoftext|>", "ſtraße ½ ² 一二 x²  a \n \t b", "\x1c\x1d a\x85b", "a" * 3000, "the the the " * 500,
       "  lead\n\n\n  trail   ", "don't I'll 'S 's", "🙂🙂 👨‍👩‍👧 é", "日本語 テスト 123٣ Ⅷ"]


@pytest.mark.parametrize("table_words", [1, 3, 1000])
def test_counts_equal_the_library(docs, tokenizer, table_words):
    library = Tokenizer.from_file(tokenizer)
    rows = docs(list(enumerate(ODD)) + [(1, None), (None, "a b")])
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in
                 token_counts.count_tokens(rows, tokenizer, table_words=table_words).collect())
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD)]
    assert got == sorted([*want, (1, 0, 0), (0, 3, 2)])
    assert token_counts.count_tokens(docs([]), tokenizer).count() == 0


def test_frequent_words_are_found_however_they_are_spread(docs):
    rows = docs([(i, f"common word{i} rare{i} once{i}") for i in range(300)]).repartition(7)
    found = token_counts.frequent_words(rows, size=10)
    assert "common" in found and len(found) <= 10


def test_table_keeps_words_with_equal_hashes_apart(monkeypatch):
    monkeypatch.setattr(token_counts.LengthTable, "_hash", staticmethod(lambda words: np.full(len(words), 5, np.uint64)))
    table = token_counts.LengthTable(["a", "b", "é"], [1, 2, 3])
    assert table.look_up(["é", "c", "a", "", "b"]).tolist() == [3, -1, 1, -1, 2]


def test_worker_forgets_words_when_it_knows_too_many(monkeypatch, tokenizer):
    monkeypatch.setattr(token_counts, "_REMEMBERED", 5)
    counter = token_counts.TokenCounter(token_counts.LengthTable([], []), bpe.Merges(tokenizer))
    library = Tokenizer.from_file(tokenizer)
    for text in ["a b c d", "e f a b", "one two three four five six seven", "a"]:
        assert counter.count([text]) == [len(library.encode(text).ids)]
