"""New ids for dimension rows, assigned in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_new_ids(
    candidates: DataFrame,
    start_after: Column,
    order: Sequence[str],
    buckets: int = 64,
) -> DataFrame:
    """Adds a dense ``id`` to each candidate row, starting right after ``start_after``.

    Rows are hashed into ``buckets`` groups by their ``order`` columns and numbered inside
    each group; a group's offset is the running total of the sizes of the groups before it.
    No task ever holds more than its group, the numbering is deterministic for the same rows,
    and ids are consecutive.  ``start_after`` is a scalar column, such as the greatest
    existing id as a scalar subquery.
    """
    keyed = candidates.withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.coalesce(F.col(c), F.lit("")) for c in order]), F.lit(buckets))
    )
    numbered = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    )
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # The offsets have one row per bucket, at most ``buckets`` rows.
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn("id", (F.coalesce(start_after, F.lit(0)) + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )
