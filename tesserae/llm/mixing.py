"""Mixing sources to target weights by temperature, with DataFrame functions only.

Every source's share of all tokens is raised to an exponent between 0 (all sources alike) and 1
(shares as they are) and normalised.  The exponent is found by bisection.  The weights are then
realised as a schedule: each source's documents are permuted anew for every pass over it, and the
passes are dealt out to blocks that all hold the sources in the same proportions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesserae.llm.tables import cut_lineage, free_name

_SLICES = 4096


def token_count(text: Column | str) -> Column:
    """Words of a text; a text without any counts as one, so that it has a place in the schedule."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def _sums(shares: DataFrame, exponent: float) -> tuple[float, float]:
    """Entropy of the weights at an exponent, and the most passes over any source."""
    power = F.pow("share", F.lit(exponent))
    z, inner, most, least = shares.agg(
        F.sum(power), F.sum(power * F.log("share")), F.max("share"), F.min("share")).first()
    return math.log(z) - exponent * inner / z, (most / least) ** (1 - exponent)


def find_exponent(shares: DataFrame, entropy: float | None = None, repeats: float | None = None,
                  steps: int = 30) -> float:
    """The smallest exponent in [0, 1] whose weights keep to the bounds.

    ``entropy`` is the most even mix wanted, as a share of the entropy of equal weights;
    ``repeats`` the most passes over the smallest source while the largest is read once.  Entropy
    and passes both fall as the exponent rises, so bisection finds where both bounds hold.
    """
    sources = shares.count()
    if sources < 2:
        return 1.0

    def fits(exponent: float) -> bool:
        h, passes = _sums(shares, exponent)
        return (entropy is None or h <= entropy * math.log(sources) + 1e-12) and (
            repeats is None or passes <= repeats + 1e-12)

    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def _order(key: str, turn: Column, seed: int) -> Column:
    """Place of a document in the permutation of a pass: a hash, from 0 up to 2**32."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), turn, F.col(key)), 32)


def plan_sources(sized: DataFrame, entropy: float | None, repeats: float | None, seed: int) -> DataFrame:
    """One row per source: ``source, tokens, share, weight, passes, full, cut, cut_slice``.

    The budget is the smallest that reads every source at least once.  ``full`` passes are
    complete; the last, partial one takes the slices of its permutation before ``cut_slice``.
    """
    totals = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    everything = totals.agg(F.sum("tokens")).first()[0] or 1
    shares = cut_lineage(totals.withColumn("share", F.col("tokens") / F.lit(everything)))
    exponent = find_exponent(shares, entropy, repeats)
    z, most = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    planned = shares.select(
        "source", "tokens", "share", (F.pow("share", F.lit(exponent)) / F.lit(z or 1.0)).alias("weight"),
        F.pow(F.lit(most or 1.0) / F.col("share"), F.lit(1 - exponent)).alias("passes"),
    ).withColumn("full", F.floor(F.col("passes") + 1e-9).cast("int"))

    # tokens of each slice of the partial pass's permutation, cumulated over at most _SLICES slices
    last = sized.join(planned.select(F.col("source").alias("s"), "full"), F.col("source").eqNullSafe(F.col("s")))
    slices = last.groupBy("source", _slice(_order("id", F.col("full"), seed)).alias("slice")).agg(
        F.sum("n_tokens").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("source").orderBy("slice"))
    spent = slices.withColumn("so_far", so_far).select(F.col("source").alias("s"), "slice", "so_far")
    wanted = (F.col("passes") - F.col("full")) * F.col("tokens")
    cut = planned.join(spent, F.col("source").eqNullSafe(F.col("s")), "left").groupBy("source").agg(
        F.count(F.when(F.col("so_far") <= wanted, 1)).alias("_n"),
        F.max(F.when(F.col("so_far") <= wanted, F.col("slice") + 1)).alias("cut_slice"))
    cut = cut.select(F.col("source").alias("s"), F.coalesce("cut_slice", F.lit(0)).alias("cut_slice"))
    return cut_lineage(planned.join(cut, F.col("source").eqNullSafe(F.col("s"))).drop("s"))


def _slice(order: Column) -> Column:
    return F.shiftright(order, 32 - int(math.log2(_SLICES))).cast("int")


def _turns(key: str, seed: int) -> Column:
    """Numbers of the passes that take a document."""
    extra = _slice(_order(key, F.col("full"), seed)) < F.col("cut_slice")
    return F.sequence(F.lit(0), F.col("full") - 1 + extra.cast("int"))


def sized_documents(documents: DataFrame, key: str, text: str, source: str) -> DataFrame:
    return cut_lineage(documents.select(
        F.col(key).alias("id"), F.col(source).alias("source"), token_count(F.col(text)).alias("n_tokens")))


def mixing_schedule(documents: DataFrame, entropy: float | None = 0.95, repeats: float | None = 2.0,
                    block_tokens: int = 1_000_000, seed: int = 0, key: str = "doc_id", text: str = "text",
                    source: str = "source") -> DataFrame:
    """``(key, source, turn, block, place, n_tokens, weight)``: the order in which to read the corpus.

    Every document is read at least once, those of small sources up to ``repeats`` times
    (``turn`` counts the passes over its source).  A block holds about ``block_tokens`` tokens with
    each source at its ``weight``; ``place`` orders the documents in it.  Documents without a
    source are a source of their own, null and empty texts count as one token, repeated rows
    are read as often as they occur, and an empty table gives an empty schedule.
    """
    sized = sized_documents(documents, key, text, source)
    plan = plan_sources(sized, entropy, repeats, seed).withColumnRenamed("source", "s")
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    turns = placed.withColumn("turn", F.explode(_turns("id", seed)))
    turns = turns.withColumn("order", _order("id", F.col("turn"), seed)).withColumn("slice", _slice(F.col("order")))
    turns = cut_lineage(turns.select("id", "source", "turn", "slice", "order", "n_tokens", "tokens", "weight"))

    # where a document starts in its source's stream: tokens of earlier slices, then of earlier rows
    parts = turns.groupBy("source", "turn", "slice").agg(F.sum("n_tokens").alias("n"))
    before = Window.partitionBy("source", "turn").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("s"), F.col("turn").alias("t"), F.col("slice").alias("c"),
                         F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("turn") == F.col("t")) & (F.col("slice") == F.col("c"))
    inside = Window.partitionBy("source", "turn", "slice").orderBy("order", "id").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.col("turn") * F.col("tokens") + F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    laid = turns.join(parts, same).withColumn(
        "block", F.floor(start / (F.col("weight") * F.lit(block_tokens))).cast("long"))
    place = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "block", "order"), "id", "turn"))
    return laid.select(F.col("id").alias(key), "source", "turn", "block", place.alias("place"), "n_tokens", "weight")


def mix(documents: DataFrame, entropy: float | None = 0.95, repeats: float | None = 2.0, seed: int = 0,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``documents`` with every row as often as its mixing schedule reads it; columns are unchanged.

    The copies are made where the rows are: only the plan of the sources is joined, texts are
    not moved.
    """
    plan = plan_sources(sized_documents(documents, key, text, source), entropy, repeats, seed)
    plan = plan.select(F.col("source").alias(free_name(documents, "_s")), "full", "cut_slice")
    s, full, cut, turn = (free_name(documents, c) for c in ("_s", "_full", "_cut", "_turn"))
    plan = plan.toDF(s, full, cut)
    extra = _slice(_order(key, F.col(full), seed)) < F.col(cut)
    turns = F.sequence(F.lit(0), F.col(full) - 1 + extra.cast("int"))
    return (documents.join(plan, documents[source].eqNullSafe(plan[s]))
            .withColumn(turn, F.explode(turns)).select(*[documents[c] for c in documents.columns]))
