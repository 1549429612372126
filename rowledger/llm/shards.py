"""Many documents side by side in one row of arrays, kept in the shared folder."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import fresh_folder


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to the shared folder, so that a lost executor costs no work before it."""
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_list(parts: list[pa.Array]) -> pa.Array:
    """All values of some arrays as a single list."""
    values = pa.concat_arrays(parts)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def packed(values: np.ndarray, dtype: str) -> pa.Array:
    """All values as a single binary value."""
    return pa.array([values.astype(dtype).tobytes()], pa.binary())


def unpacked(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(column[0].as_buffer(), dtype)
