"""Fan-out-safe metrics and the distributed ranking against brute force."""

from __future__ import annotations

import decimal
import random
import re

import pytest
from pyspark.sql import functions as F

from civicledger.operators import metrics
from civicledger.operators.ranking import global_row_number
from civicledger.plans import jobs


def test_global_row_number_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(f"p{i:04d}", None if i % 9 == 0 else decimal.Decimal(rng.randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "project_id string, amount decimal(38,6)").repartition(7)
    ranked = global_row_number(df, [F.col("amount").desc_nulls_last(), F.col("project_id").asc()])
    got = {r["project_id"]: r["rank"] for r in ranked.collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {pid: i + 1 for i, (pid, _) in enumerate(expected)}


LOC = "project_id string, row_type string, municipality_name string"
MARKET = "project_id string, project_name string, organization_name string, source_status string, planned_investment_amount decimal(38,6)"


def test_top_project_nulls_last_and_ties_by_id(spark):
    loc = spark.createDataFrame(
        [("b", "geometry", "X"), ("a", "geometry", "X"), ("c", "geometry", "X"), ("n", "geometry", "Y"), ("a", "pin", None)],
        LOC,
    )
    market = spark.createDataFrame(
        [("a", "A", "o", "s", decimal.Decimal(5)), ("b", "B", "o", "s", decimal.Decimal(5)), ("c", "C", "o", "s", None), ("n", "N", "o", "s", None)],
        MARKET,
    )
    got = {r["municipality_name"]: (r["project_id"], r["planned_investment_amount"]) for r in metrics.top_project_by_municipality(market, loc).collect()}
    assert got == {"X": ("a", decimal.Decimal(5)), "Y": ("n", None)}


def test_contract_and_commitment_do_not_multiply(spark):
    contracts = spark.createDataFrame(
        [("p", "c1", decimal.Decimal(10)), ("p", "c2", decimal.Decimal(30))], "project_id string, contract_source_id string, global_value decimal(38,6)"
    )
    commitments = spark.createDataFrame(
        [("p", decimal.Decimal(1)), ("p", decimal.Decimal(2)), ("p", decimal.Decimal(3))], "project_id string, committed decimal(38,6)"
    )
    row = metrics.contract_and_commitment_per_project(contracts, commitments).first()
    assert row["max_contract_value"] == 30 and row["committed_total"] == 6


def test_active_over_80_counts_distinct_projects(spark):
    loc = spark.createDataFrame([("a", "geometry", "X"), ("a", "geometry", "X"), ("b", "geometry", "X"), ("c", "geometry", "Z")], LOC)
    market = spark.createDataFrame(
        [("a", "A", "o", "Em execução", None), ("b", "B", "o", "Concluída", None), ("c", "C", "o", "Em execução", None)], MARKET
    )
    execs = spark.createDataFrame(
        [("a", decimal.Decimal(90)), ("a", decimal.Decimal(95)), ("b", decimal.Decimal(99)), ("c", decimal.Decimal(80))],
        "project_id string, percentage decimal(38,6)",
    )
    got = {r["municipality_name"]: r["project_count"] for r in metrics.active_over_80_by_municipality(market, loc, execs).collect()}
    assert got == {"X": 1, "Z": 0}


def test_grouped_row_number_matches_sorting(spark):
    from civicledger.operators.ranking import grouped_row_number

    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None, "c"]), f"v{rng.randint(0, 10_000):05d}-{i}") for i in range(700)]
    df = spark.createDataFrame(rows, "g string, v string").repartition(5)
    got = {(r["g"], r["v"]): r["pos"] for r in grouped_row_number(df, ["g"], [F.col("v").asc()], "pos").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g)):
            expected[(g, v)] = i + 1
    assert got == expected


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from civicledger.operators.skew import salted_join

    large = spark.createDataFrame(
        [("run", "hot" if i % 3 else f"p{i}", f"h{i}", i) for i in range(300)] + [("run", None, "hnull", -1)],
        "ingestion_id string, project_id string, source_record_hash string, v int",
    )
    small = spark.createDataFrame([("run", "hot", "K1"), ("run", "p0", "K2"), ("run", "p3", "K3")], "ingestion_id string, project_id string, k string")
    cols = ["ingestion_id", "project_id", "source_record_hash", "v", "k"]
    plain = sorted(tuple(r) for r in large.join(small, ["ingestion_id", "project_id"]).select(*cols).collect())
    salted = sorted(tuple(r) for r in salted_join(large, small, ["ingestion_id", "project_id"], "source_record_hash", 7).select(*cols).collect())
    assert salted == plain and len(plain) == 202


def test_salted_join_does_not_broadcast_the_repeated_side(spark):
    from civicledger.operators.skew import salted_join

    small = spark.range(100).withColumnRenamed("id", "project_id")
    large = spark.range(1000).selectExpr("id % 100 as project_id", "cast(id as string) as source_record_hash")
    joined = salted_join(large, small, ["project_id"], "source_record_hash")
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 1000


def test_items_of_projects_are_shuffled_to_their_snapshots(spark):
    from civicledger.operators import gold

    pins = spark.sql("select 'r' ingestion_id, 'p' project_id, 1 position, 'pin' pin_name, 1.0 latitude, 2.0 longitude")
    spine = spark.sql("select 'r' ingestion_id, 'p' project_id, 'k' project_snapshot_key")
    for joined in (gold.bridge_project_pin(pins, spine), gold.in_scope_items(pins, spine)):
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 1


@pytest.mark.parametrize(
    "query",
    [
        "active_over_80_by_municipality",
        "dq_snapshot_relationships",
        "project_commitment_current",
        "project_carryover_totals_current",
        "resource_changes",
        "top_project_by_municipality",
        "unreadable_values",
        "child_counts_by_organization",
        "contract_and_commitment_per_project",
        "dq_silver_gold_reconcile",
        "filtered_kpis",
        "filtered_status_counts",
        "project_participant_current",
        "contract_count_current",
        "dq_view_grain",
        "project_commitment_totals_current",
        "project_coverage_current",
        "project_location_rows",
        "project_participants",
        "project_ppa_current",
        "projects_by_registration_year",
        "registration_period_projects",
    ],
)
def test_nothing_is_broadcast_by_project_or_record(spark, sf001, query):
    plan = getattr(jobs, query)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"BroadcastHashJoin \[[^\]]*(?:project_id|record_hash)[^\]]*\]", plan) == []
