"""Joins that stay balanced when one key holds a large share of the rows.

A project can own a large share of all child records (a statewide programme
with a tenth or more of every commitment).  In a plain shuffle join all of
that key's rows meet in one task.  :func:`salted_join` spreads them: each
large-side row gets a salt in ``0..salts-1`` from a hash of a column that is
unique per row (deterministic, so a retried task sees the same salt), and the
small side — one row per key — is repeated once per salt.  The small side
grows by the salt factor only, never with the data.

The repeated side is always shuffled.  Spark estimates its size without the
repetition, so it would broadcast, through the driver's memory, a table many
times as large as its limit for broadcasts.  Other tables with a row or more
per project need the same where they are joined: see :func:`shuffled`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that shuffles both, for tables that grow with the landed records.

    Spark judges a written table by its compressed files.  In the driver's memory its rows take many times that, and
    jobs that run at once each hold a copy.
    """
    return df.hint("merge")


def salted_join(
    large: DataFrame, small: DataFrame, on: list[str], spread_by: str, salts: int = DEFAULT_SALTS, how: str = "inner"
) -> DataFrame:
    """Equi-join on ``on`` with the large side's hot keys split over ``salts`` tasks."""
    if how not in ("inner", "left"):
        raise ValueError("salted joins keep every large-side row once: use inner or left")
    salted_large = large.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))))
    return salted_large.join(shuffled(salted_small), [*on, "_salt"], how).drop("_salt")
