"""What the vector operators share: which vectors take part, and their matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, *columns: str) -> list[tuple[DataFrame, int]]:
    """vec_id, embedding and ``columns`` of the rows whose vectors can be compared, with their number.

    Only vectors of equal length can, so each length has a table of its own;
    the most common one comes first.  Left out are vectors that are null,
    empty, zero or hold a null or a non-finite component, and rows without a
    vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", *columns).where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    lengths = rows.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").collect()
    return [(rows.where(F.size("embedding") == length), n) for length, n in lengths]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as the rows of a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
