"""Reading of embedding tables and of their vectors inside tasks, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Whole numbers up to this size keep the squared distances of vectors of 64 components within 64 bits.
LARGEST = 1 << 27


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def is_number(x: Column) -> Column:
    """Whether a component is neither null, NaN nor infinite."""
    x = x.cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them numbers."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(vector, is_number)


def on_grid(vector: str, steps: int) -> Column:
    """Each component as the whole number floor(steps * x); null if one is larger than ``LARGEST``."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    return F.when(F.forall(whole, lambda x: F.abs(x) <= LARGEST), whole.cast("array<int>"))


def matrix(column: pa.Array, dtype=None) -> np.ndarray:
    """The vectors of an Arrow column, all of one length, as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype or flat.dtype, copy=False)
