"""Byte-pair encoding: the same ids as the tokenizers library, exact round trips, and the automaton."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tesserae.llm import bpe

ODD = ["", None, "<|endoftext|>a <|endoftext|>", "ſtraße ½ ² 一二 x²  a \n \t b", "\x1c\x1d a\x85b", "a" * 3000,
       "  lead\n\n\n  trail   ", "don't I'll 'S 's", "🙂🙂 👨‍👩‍👧 é", "日本語 テスト 123٣ Ⅷ"]


def test_ids_and_round_trip(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = docs(list(enumerate(ODD)) + [(1, None)])
    out = bpe.encode(rows, tokenizer, share=0.01)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD)}
    assert out.count() == len(ODD) + 1 and {r["doc_id"]: r["ids"] for r in out.collect()} == want
    assert {r["doc_id"]: r["text"] for r in bpe.decode(out, tokenizer).collect()} == {i: t or "" for i, t in enumerate(ODD)}
    for r in bpe.encode_digests(rows, tokenizer, share=0.01).collect():
        ids = want[r["doc_id"]]
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((ODD[r["doc_id"]] or "").encode()).hexdigest()
    assert bpe.encode(docs([]), tokenizer).count() == 0


def test_any_text(tokenizer):
    library, merges = Tokenizer.from_file(tokenizer), bpe.Merges(tokenizer)
    encoder = bpe.Encoder(merges, bpe.Lexicon.build({b" the": merges.merge([b" the"])[0]}))

    @settings(max_examples=300, deadline=None)
    @given(st.text(max_size=40))
    def check(text):
        ids, decoded = encoder.encode([text])[0]
        assert ids == ",".join(map(str, library.encode(text, add_special_tokens=False).ids)) and decoded == text.encode()

    check()


def test_automaton_shares_endings_and_survives_its_file():
    words = {w.encode(): [i, i] for i, w in enumerate(["walking", "talking", "walk", "talk", "a", "é"])}
    lexicon = bpe.Lexicon.map_file(bpe.Lexicon.build(words).to_bytes())
    assert isinstance(lexicon.ids, np.memmap)
    assert len(lexicon.final) == 9  # one path for "alk(ing)", its start, and the two bytes of é
    asked = [*words, b"", b"walks", b"wal", b"b"]
    assert [lexicon.look_up(w) for w in asked] == [words.get(w) for w in asked]
    assert lexicon.numbers(asked).tolist() == [sorted(words).index(w) if w in words else -1 for w in asked]
    ids, sizes = lexicon.ids_of(lexicon.numbers([b"walk", b"a"]))
    assert ids.tolist() == [2, 2, 4, 4] and sizes.tolist() == [2, 2]
    empty = bpe.Lexicon.map_file(bpe.Lexicon.build({}).to_bytes())
    assert empty.numbers([b"x"]).tolist() == [-1]
