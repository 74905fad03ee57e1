"""Stacking relations: tagged, all, distinct."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame) -> DataFrame:
    """Stacks by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Stacks by column name and removes duplicate rows (NULLs compare equal)."""
    return union_all(*frames).distinct()


def union_tagged(*frames: DataFrame, tag: str = "source") -> DataFrame:
    """Stacks and labels each row with its input's position, ``"1"``, ``"2"``, ..."""
    tagged = [f.withColumn(tag, F.lit(str(i))) for i, f in enumerate(frames, start=1)]
    return union_all(*tagged)
