"""Source mixing: bounds of the exponent, whole passes and proportions of the blocks."""

import math

from pyspark.sql import functions as F

from tesserae.llm import mixing


def _corpus(docs):
    return docs([(i, "w " * 10, "big" if i < 300 else "mid" if i < 400 else None) for i in range(440)])


def test_exponent_meets_each_bound(spark):
    shares = spark.createDataFrame([("a", 0.7), ("b", 0.2), ("c", 0.1)], "source string, share double")
    by_entropy = mixing.find_exponent(shares, entropy=0.9)
    assert math.isclose(mixing._sums(shares, by_entropy)[0], 0.9 * math.log(3), rel_tol=1e-6)
    by_repeats = mixing.find_exponent(shares, repeats=2.0)
    assert math.isclose(7 ** (1 - by_repeats), 2.0, rel_tol=1e-6)
    assert mixing.find_exponent(shares) == 0.0


def test_every_document_is_read_and_small_sources_repeat(docs):
    out = mixing.mixing_schedule(_corpus(docs), entropy=None, repeats=2.0, block_tokens=500).toPandas()
    assert set(out["doc_id"]) == set(range(440))
    assert not out.duplicated(["doc_id", "turn"]).any() and not out.duplicated(["block", "place"]).any()
    per_source = out.groupby("source", dropna=False)["doc_id"].count()
    assert per_source["big"] == 300
    small = out[out["source"].isna()]
    assert 75 <= len(small) <= 80
    got = out.groupby("source", dropna=False)["n_tokens"].sum() / out["n_tokens"].sum()
    want = out.groupby("source", dropna=False)["weight"].first()
    assert (abs(got - want) < 0.02).all()
    # each full block has the sources at their weights, up to a document per source
    full = out[out["block"] < out["block"].max()]
    for _, block in full.groupby("block"):
        assert abs(block.loc[block["source"] == "big", "n_tokens"].sum() - 500 * want["big"]) <= 10


def test_mix_repeats_rows_as_scheduled(docs):
    corpus = _corpus(docs).withColumn("_full", F.lit(1)).withColumn("_s", F.lit("x"))
    mixed = mixing.mix(corpus, entropy=None, repeats=2.0)
    assert mixed.columns == corpus.columns
    schedule = mixing.mixing_schedule(corpus, entropy=None, repeats=2.0)

    def count(df):
        return {r["doc_id"]: r["count"] for r in df.groupBy("doc_id").count().collect()}

    assert count(mixed) == count(schedule)


def test_odd_rows(docs):
    assert mixing.mixing_schedule(docs([])).count() == 0
    assert mixing.mix(docs([])).count() == 0
    odd = docs([(1, None, "a"), (2, "", "a"), (2, "", "a"), (None, "x y", None)])
    assert mixing.mixing_schedule(odd).count() >= 4
    assert mixing.mix(odd).distinct().count() == 3
