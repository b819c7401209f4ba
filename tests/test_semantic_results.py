"""The grain guard of the metric layer and bounded result sets."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from civicledger.operators.results import ResultLimits, bounded_result, public_columns
from civicledger.operators.semantic import GrainError, Relation


def relations(spark):
    projects = spark.createDataFrame(
        [("p1", "Org", decimal.Decimal(100)), ("p2", "Org", decimal.Decimal(50))],
        "project_id string, organization_name string, planned_investment_amount decimal(38,6)",
    )
    contracts = spark.createDataFrame(
        [("p1", "c1", decimal.Decimal(10)), ("p1", "c2", decimal.Decimal(20)), ("p2", "c3", decimal.Decimal(5))],
        "project_id string, contract_source_id string, global_value decimal(38,6)",
    )
    market = Relation("market", projects, ("project_id",), frozenset({"planned_investment_amount"}), keys=frozenset({"project_id"}))
    child = Relation("contracts", contracts, ("contract_source_id",), frozenset({"global_value"}), keys=frozenset({"project_id", "contract_source_id"}))
    return market, child


def test_parent_measure_after_fan_out_is_refused(spark):
    market, contracts = relations(spark)
    joined = market.join(contracts, ["project_id"])
    with pytest.raises(GrainError):
        joined.sum("planned_investment_amount")
    with pytest.raises(GrainError):
        market.count_distinct("organization_name")


def test_parent_measure_joined_to_its_children_is_refused(spark):
    market, contracts = relations(spark)
    joined = contracts.join(market, ["project_id"])
    with pytest.raises(GrainError):
        joined.sum("planned_investment_amount")
    assert joined.df.agg(joined.sum("global_value")).first()[0] == 35


def test_preaggregated_child_keeps_parent_measures(spark):
    market, contracts = relations(spark)
    per_project = contracts.aggregate(["project_id"], F.max("global_value").alias("max_contract"))
    joined = market.join(per_project, ["project_id"], "left")
    row = joined.df.groupBy("organization_name").agg(joined.sum("planned_investment_amount"), F.max("max_contract")).first()
    assert row["planned_investment_amount"] == 150 and row["max(max_contract)"] == 20


def test_bounded_result_rows_cells_and_bytes(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, t string")
    rows = bounded_result(df, [F.col("n")], ResultLimits(max_rows=1)).collect()
    assert [(r["n"], r["truncated"]) for r in rows] == [(1, True)]
    rows = bounded_result(df, [F.col("n")], ResultLimits(max_cells=2)).collect()
    assert [(r["n"], r["truncated"]) for r in rows] == [(1, True)]
    rows = bounded_result(df, [F.col("n")], ResultLimits(max_bytes=4)).collect()
    assert [(r["n"], r["truncated"]) for r in rows] == [(1, True)]  # too long for the budget, but never lost
    rows = bounded_result(df, [F.col("n")]).collect()
    assert [(r["n"], r["truncated"]) for r in rows] == [(1, False), (2, False)]


def test_public_columns_hide_internal_ones(spark):
    df = spark.createDataFrame([("run", "x", "h", [1])], "ingestion_id string, name string, source_record_hash string, ids array<int>")
    assert public_columns(df).columns == ["name"]


def test_pages_reach_every_row_with_whole_texts(spark):
    rows = [(i, "long text " * (i * 40)) for i in range(23)]
    df = public_columns(spark.createDataFrame(rows, "n int, t string"))
    got, more = [], True
    while more:
        page = bounded_result(df, [F.col("n")], ResultLimits(max_rows=7, max_bytes=20_000), start=len(got)).collect()
        got += [(r["n"], r["t"]) for r in page]
        more = page[0]["truncated"]
    assert got == rows
