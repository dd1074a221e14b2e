"""Parquet table scans with explicit schemas.

Every scan names its schema so a drifted file fails loudly instead of silently
changing types, and so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables (``alignments``, ``gem_spots``, ...) from ``data_dir``."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


def alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alignments")


def annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotation")


def reference_seqs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reference_seqs")


def gene_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gene_panel")


def sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sections")


def tissue_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tissue_mask")


def gem_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gem_spots")


def bam_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bam_chunks")
