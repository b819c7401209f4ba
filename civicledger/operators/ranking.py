"""Distributed dense numbering of ordered rows, globally or within groups.

``row_number() over (order by ...)`` without a partition moves every row
into one task, and one with a partition moves each whole group into one
task.  :func:`grouped_row_number` keeps the work distributed for any group
size:

1. ``orderBy(group, order)`` range-partitions and sorts the rows across
   tasks, so each group occupies a contiguous run of sorted partitions;
2. ``monotonically_increasing_id`` encodes (sort partition, index within it);
3. a summary with one row per (group, sort partition) — at most the number
   of groups plus the number of partitions, never the number of rows —
   gives each group's row count in earlier partitions through a small
   window, joined back to every row.

The sorted rows are written to the work folder first and read for both uses:
sorting twice would sample the range limits twice, and rows near a limit could
change their part in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger.session import new_output_dir

_LOW_BITS = (1 << 33) - 1


def grouped_row_number(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group by ``order`` (a total order)."""
    ordered = (
        df.orderBy(*[F.col(g).asc_nulls_last() for g in group], *order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    )
    path = new_output_dir(df.sparkSession, "numbered")
    ordered.write.parquet(path)
    ordered = df.sparkSession.read.schema(ordered.schema).parquet(path)
    runs = ordered.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.col("_part").alias("_gpart"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
    )
    cond = [F.col("_part") == F.col("_gpart")] + [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    joined = ordered.join(offsets, cond)
    return joined.select(
        *df.columns,
        (F.col("_off") + F.col("_idx") - F.col("_first") + 1).cast("bigint").alias(name),
    )


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be a total order)."""
    return grouped_row_number(df, [], order, name)
