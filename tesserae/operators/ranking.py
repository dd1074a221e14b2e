"""Distributed dense indexing: consecutive codes within groups without a single-task window.

``row_number()`` over ``Window.partitionBy(group)`` puts a whole group in one task.
Here rows are range-partitioned on ``(group, order)``, numbered inside each range
partition, and shifted by the row counts of the earlier partitions of the same
group (a table of partitions x groups, tiny next to the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesserae.operators.joins import bounded_broadcast
from tesserae.session import cut_lineage


def index_within_groups(df: DataFrame, group_cols: list[str], order_col: str, out_col: str = "code",
                        partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 0, 1, ... in ascending ``order_col`` within each group.

    ``order_col`` must be unique within a group (callers pass distinct rows).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(max(1, partitions), *group_cols, order_col)
        .withColumn("_pid", F.spark_partition_id())
    )
    local_w = Window.partitionBy("_pid", *group_cols).orderBy(order_col)
    # Written once: the bounds of a range partitioning are sampled anew in every job, so the
    # counts and the codes must come from the same rows in the same partitions.
    local = cut_lineage(ranged.withColumn("_local", F.row_number().over(local_w)))
    counts = local.groupBy("_pid", *group_cols).agg(F.max("_local").alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    return (
        local.join(bounded_broadcast(offsets), ["_pid", *group_cols])
        .withColumn(out_col, (F.col("_offset") + F.col("_local") - 1).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )
