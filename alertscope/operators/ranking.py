"""Distributed ordering helpers.

A rank over a whole table with ``row_number().over(Window.orderBy(...))``
moves every row into one task. :func:`global_rank` instead numbers rows
inside coarse, order-compatible buckets (in parallel) and adds each bucket's
offset, computed from per-bucket counts, which are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, buckets: Sequence[Column], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``buckets`` must be a coarsening of ``order``: sorting by ``buckets``
    then by ``order`` must equal sorting by ``order``. Rows of one bucket are
    numbered together, so choose buckets that split hot keys (for example
    operation and hour rather than operation alone).
    """
    keyed = df.select("*", *[b.alias(f"_b{i}") for i, b in enumerate(buckets)])
    bcols = [f"_b{i}" for i in range(len(buckets))]
    counts = keyed.groupBy(*bcols).count()
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("count").over(Window.orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("count")
    local = F.row_number().over(Window.partitionBy(*bcols).orderBy(*order))
    ranked = keyed.withColumn("_local", local).join(offsets, on=bcols, how="inner")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_offset", "_local", *bcols)


def code_point(col: str | Column) -> Column:
    """Sort key that orders strings by code point (UTF-8 byte order)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("binary")
