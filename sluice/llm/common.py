"""Helpers that several corpus operators share."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import fresh_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns that identify a document row: its id and a hash of its text.  Rows
# that agree in both get the same result from every operator here.
ROW_KEY = ["__row_id", "__row_text"]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later jobs then neither repeat the work nor depend on one executor.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """The ROW_KEY columns; never null, so they join without null handling."""
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias(ROW_KEY[0]),
            F.xxhash64(F.col(text)).alias(ROW_KEY[1])]


def text_bytes(column) -> list[bytes]:
    """The values of an Arrow string column as UTF-8 bytes, null as empty."""
    import pyarrow as pa

    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def slices(batch, column: int, most: int) -> list:
    """``batch`` cut into slices whose texts in ``column`` hold about ``most``
    bytes, so that long texts do not pile up in memory; a longer text is one slice."""
    import numpy as np
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    step = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
