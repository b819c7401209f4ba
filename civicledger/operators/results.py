"""Bounded, public result sets for interactive consumers.

An interactive client (a dashboard panel, an analytical chat) must never
receive an unbounded result.  :func:`bounded_result` keeps at most a row,
cell and byte budget of an ordered result and says whether more follows;
:func:`public_columns` drops internal columns before anything is shown.
Both are plans: the budget is applied by Spark (``limit`` plus a running
byte sum over the first ``max_rows + 1`` rows only), never by pulling the
whole result to the Spark driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names that are never shown to an interactive consumer.
INTERNAL_COLUMN_PATTERN = re.compile(r"(^ingestion_id$|payload|^raw_|secret|token|password|_hash$)")


@dataclass(frozen=True)
class ResultLimits:
    max_rows: int = 100
    max_cells: int = 2_000
    max_bytes: int = 1_048_576


def public_columns(df: DataFrame) -> DataFrame:
    """Drop internal and nested columns and render dates as ISO text; texts stay whole."""
    cols: list[Column] = []
    for field in df.schema.fields:
        if INTERNAL_COLUMN_PATTERN.search(field.name):
            continue
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def bounded_result(
    df: DataFrame, order: list[Column], limits: ResultLimits = ResultLimits(), start: int = 0
) -> DataFrame:
    """The rows of ``df`` by ``order`` after the first ``start``, within the row, cell and byte budgets.

    Adds ``truncated``: true on every row when more rows follow; the next page
    starts after all rows received so far.  A page has one row at least, even
    if that row alone exceeds a budget.  Only ``max_rows + 1`` rows ever reach
    the numbering window.
    """
    width = max(len(df.columns), 1)
    row_budget = max(1, min(limits.max_rows, limits.max_cells // width))
    head = df.orderBy(*order).offset(start).limit(row_budget + 1)
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = head.select(
        "*",
        F.row_number().over(Window.orderBy(*order)).alias("_n"),
        F.sum(F.octet_length(text)).over(w).alias("_bytes"),
    )
    keep = (F.col("_n") == 1) | ((F.col("_n") <= row_budget) & (F.col("_bytes") <= limits.max_bytes))
    cut = F.max((~keep).cast("int")).over(Window.partitionBy(F.lit(1))) == 1
    return numbered.withColumn("truncated", cut).filter(keep).drop("_n", "_bytes")
