"""Secret scan on made-up credentials."""

import random
import string

from tesserae.llm import secrets


def _spans(frame):
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in frame.collect()}


def _prose(n, seed=1):
    rng = random.Random(seed)
    parts = ["inter", "nation", "al", "config", "ura", "tion", "hand", "ler", "user", "service", "max", "count"]
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(80)) for _ in range(n)]


def test_patterns_follow_their_definition(docs):
    rows = [(1, 'é Password = "abc123" x'), (2, "token:abc token:token:abcdef"), (3, "AKIA" + "Q" * 15 + " AKIA" + "B2" * 8),
            (4, "deadbeef" * 3), (5, "ſecret=abcdefgh"), (6, None), (7, ""), (7, "")]
    found = _spans(secrets.find_secrets(docs(rows + [(100 + i, t) for i, t in enumerate(_prose(20))])))
    assert found[1] == [("assign", 2, 20)]
    assert found[2] == []  # the first match of each takes the second word with it and is too short
    assert found[3] == [("access", 20, 40)]
    assert found[4] == [("hex", 0, 24)]
    assert [k for k, _, _ in found[5]] == []
    assert found[6] == found[7] == []


def test_model_tells_random_strings_from_identifiers(docs):
    model = secrets.train(docs(list(enumerate(_prose(200)))))
    rng = random.Random(3)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(100)]
    names = ["".join(w) for t in _prose(60, seed=9) for w in t.split() if len(w) >= 16]
    assert sum(model.score(k) > model.threshold for k in keys) >= 98
    assert sum(model.score(n) > model.threshold for n in names) == 0
    for name in ("userServiceHandlerMaxCount", "max_user_count_international", "/config/handler/service", "SERVICE_MAX_COUNT"):
        assert model.score(name) < model.threshold
    found = secrets.all_spans(f"see {keys[0]} there", model)
    assert found == [(4, 3, 36)]


def test_spans_equal_a_comparison_of_all_pairs(docs):
    model = secrets.train(docs([]))
    rng = random.Random(8)
    pieces = ["deadbeef" * 3, "AKIA" + "B2" * 8, "password=" + "x" * 9, "token: ", " ", "\n", "Zq7" * 9, "word", '"', "="]
    for _ in range(300):
        text = "".join(rng.choices(pieces, k=20))
        base = secrets.pattern_spans(text)
        want = [(m.start(), 3, m.end()) for m in secrets._CANDIDATE.finditer(text)
                if not any(s < m.end() and m.start() < e for s, _, e in base) and model.score(m[0]) > model.threshold]
        assert model.spans(text, base) == want


def test_redaction_keeps_rows_columns_and_other_text(docs):
    rows = docs([(1, "a password=hunter22 b"), (2, None), (3, "plain")]).withColumnRenamed("lang", "spans")
    out = secrets.redact(rows)
    assert out.columns == rows.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: "a [secret] b", 2: None, 3: "plain"}


def test_empty_table(docs):
    assert secrets.find_secrets(docs([])).count() == 0
