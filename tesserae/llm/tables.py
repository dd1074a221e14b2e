"""Small helpers the corpus operators share: scans, written steps and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tesserae.session import cut_lineage, release
from tesserae.sources.tables import table_path

__all__ = ["cut_lineage", "release", "read", "broadcast_if_small", "map_texts", "free_name"]

# Rows of a narrow lookup (an id and a few numbers) that may go to every executor:
# about 50 bytes each in a hash relation, so at most some 50 MB.
BROADCAST_ROWS = 1_000_000

#: Text that an operator works on at once, about; a longer text is still handled whole.
_TEXT_BYTES = 2_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def broadcast_if_small(written: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a written table if its counted rows fit the bound; else leave the join to the planner."""
    return F.broadcast(written) if written.limit(max_rows + 1).count() <= max_rows else written


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores in front until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def map_texts(df: DataFrame, key: str, text: str, schema: str,
              make: Callable[[], Callable[[list, list], dict[str, Iterable]]]) -> DataFrame:
    """Run a function over batches of ``(key, text)`` inside the tasks.

    ``make`` is called once per task, so models are built and memos kept per task; what it
    returns gets the keys and the texts (null texts as empty strings) of a batch and gives the
    output columns.  ``schema`` is the DDL of those columns.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = None
        for batch in batches:
            if not batch.num_rows:
                continue
            step = step or make()
            rows = max(1, batch.num_rows * _TEXT_BYTES // max(1, batch.column(1).nbytes))
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                out = step(part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in fields], schema=fields)

    return df.select(F.col(key), F.col(text)).mapInArrow(run, schema)

