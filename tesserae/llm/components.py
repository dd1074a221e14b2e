"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.llm.tables import cut_lineage, release


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` of every node of ``edges``; a component is named by its smallest node.

    Each round points every node's larger neighbours, then its smaller ones, to the smallest
    node it knows (large star, small star), which needs about log(n)^2 rounds for any graph
    shape.  Minima are aggregated before the shuffle and looked up by a join that adaptive
    execution can split, so a hub with a third of all edges does not land in one task.
    Rounds are written to the checkpoint folder.  Null ends and self-loops: the loop's node is
    kept as its own component, edges with a null end are ignored.

    Raises ``RuntimeError`` if the stars are not stable after ``max_rounds``.
    """
    given = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    given = cut_lineage(given.distinct())
    stars = given.where("u <> v")
    mark = None
    for _ in range(max_rounds):
        new = cut_lineage(_small_star(_large_star(stars)))
        seen = tuple(new.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if stars is not given:
            release(stars)
        stars = new
        if seen == mark:
            break
        mark = seen
    else:
        raise RuntimeError(f"components not stable after {max_rounds} rounds")
    # u is the larger end: every node but the smallest of its component points to that one
    inner = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    alone = given.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    alone = alone.join(inner.select("node").union(roots.select("node")), "node", "left_anti")
    return inner.unionByName(roots).unionByName(alone)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u <> v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
