"""The filter audit against SQL over single documents, and the byte transducer against plain string functions."""

import re

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tesserae.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text))]


def counted(texts):
    raw = [t.encode() for t in texts]
    found = filter_audit.text_counts(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(r) for r in raw]))
    return [list(row) for row in zip(*(found[n].tolist() for n in ("words", "distinct", "capitals", "code_points", "symbols")))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab AZ\t\x0b\x1c#|é\x85 日🙂"), max_size=40), min_size=1, max_size=5))
def test_counts_of_any_texts(texts):
    assert counted(texts) == [plain(t) for t in texts]


def test_long_texts_and_words():
    texts = ["", "x" * 700_000 + " " + "x" * 700_000 + " " + "x" * 699_999 + "y", "é " * 400_000 + "A", " ", "a b\n" * 5]
    assert counted(texts) == [plain(t) for t in texts]


def test_words_with_equal_hashes_stay_apart():
    class Same:
        def of(self, data, start, end):
            return np.zeros(len(start), np.uint64)

    data = np.frombuffer(b"ab cd ab ef cd", np.uint8)
    assert filter_audit.text_counts(data, np.array([14]), Same())["distinct"].tolist() == [3]


def both(spark, documents, labels):
    got = filter_audit.audit(documents, labels)
    with duckdb.connect() as db:
        db.register("documents", documents.toArrow())
        db.register("labels", labels.toArrow())
        want = db.execute(filter_audit.AUDIT_SQL)
        names = [c[0] for c in want.description]
        return sorted(map(tuple, got.select(names).collect())), sorted(want.fetchall())


def test_audit_equals_sql(spark, docs):
    varied = " ".join(f"w{i}" for i in range(250))
    rows = docs([(1, varied, "a"), (2, varied, "a"), (3, varied, None), (4, "", "a"), (5, None, "a"), (6, "A B # #", ""),
                 (7, "x " * 300, "b"), (8, varied + " X" * 40, "b"), (9, varied + " |", "b"), (9, varied, "b")])
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (2, 1, 1), (5, None, 1), (6, 0, None), (99, 1, 1)], LABELS)
    got, want = both(spark, rows, labels)
    assert got == want and len(got) == 3 * 600


def test_audit_of_the_odd_tables(spark, odd_dir):
    got, want = both(spark, *(spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "labels")))
    assert got == want


def test_no_rows_and_no_ids(spark, docs):
    none = spark.createDataFrame([], LABELS)
    assert filter_audit.audit(docs([]), none).count() == 0
    twins = filter_audit.failed_filters(docs([(None, "a"), (None, "a"), (3, "a")])).collect()
    assert [r["failed"] for r in twins] == [1, 1, 1]
