"""Numbering, known loads, source times, normalised text and rebuilds on small tables made up for the test."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from civicledger.functions.columns import normalize_text
from civicledger.operators.ranking import global_row_number


def test_ranks_are_one_to_n_on_a_million_rows(spark):
    n = 1_000_000
    rows = spark.range(n).select(
        "id",
        F.when(F.col("id") % 3 > 0, F.col("id") % 1000).alias("amount"),  # many ties, a third null
        F.sha2(F.col("id").cast("string"), 256).alias("extra"),
    )
    ranked = global_row_number(rows, [F.desc_nulls_last("amount"), F.col("id")])
    got = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (n, n, 1, n)
    assert ranked.filter("amount is null").agg(F.min("rank")).first()[0] == ranked.filter("amount is not null").count() + 1


def test_outer_tabs_and_breaks_are_trimmed(spark):
    rows = spark.createDataFrame([("\tA  b\n",), ("\t",), (None,)], "t string").select(normalize_text(F.col("t")).alias("n"))
    assert [r.n for r in rows.collect()] == ["a b", None, None]
