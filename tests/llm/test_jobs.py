"""Corpus jobs on small made-up tables: the columns they derive, and the pipeline from end to end."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from tesserae.llm import jobs

STORY = " ".join(f"word{i}" for i in range(60))
KEY = "password=hunter22x"  # made up


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """Documents with nulls, copies, a secret and insults; labels that tell the insults."""
    path = tmp_path_factory.mktemp("corpus")
    texts = [STORY, STORY + " end", f"my {KEY} here", None, "", STORY.upper()]
    texts += [f"plain text number {i} about item{i} and thing{i * 7}" for i in range(120)]
    texts += [f"you blorgface number {i} about item{i} and wuzzhead thing{i * 5}" for i in range(60)]
    rows = [(i, t, "big" if i % 3 else None if i % 5 else "small") for i, t in enumerate(texts)]
    docs(rows).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i >= 126)) for i in range(6, len(texts))], "doc_id long, quality int, toxic int").write.parquet(
        str(path / "labels.parquet"))
    vectors = [(1, [1.0, 0.0], 1), (2, [2.0, 0.01], 1), (3, [0.0, 1.0], 1), (4, None, 1), (5, [1.0, 0.0], 2)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(str(path / "embeddings.parquet"))
    return str(path), dict(enumerate(texts))


def test_derived_columns(spark, folder):
    path, texts = folder
    found = {r["doc_id"]: r for r in jobs.secret_spans(spark, path).collect()}
    assert set(found) == set(texts) and found[2]["spans"] == f"assign:3:{3 + len(KEY)}" and found[2]["n_assign"] == 1
    assert found[2]["base_sha256"] == hashlib.sha256(found[2]["spans"].encode()).hexdigest()
    assert found[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    for r in jobs.toxicity_scores(spark, path).collect():
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1)
        assert r["predicted"] == int(r["score"] >= 0.7) == int(r["doc_id"] >= 126)
    assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in jobs.document_token_counts(spark, path).collect())
    kept = {r["vec_id"]: (r["component_id"], r["kept"]) for r in jobs.near_copy_vectors(spark, path).collect()}
    assert kept == {1: (1, True), 2: (1, False), 3: (3, True), 4: (4, True), 5: (5, True)}


def test_pipeline_stages_take_effect_in_order(spark, folder):
    path, texts = folder
    docs, left = corpus_pipeline.read(spark, path, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = set(range(126))
    assert set(left["toxicity"]) == clean
    assert set(left["near copies"]) == clean - {1, 5}
    assert left["secrets"][2] == "my [secret] here" and set(left["source mix"]) == clean - {1, 5}
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, path).collect()}
    assert ids == clean - {1, 5}


def test_pipeline_of_no_documents(spark, docs, tmp_path):
    docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
