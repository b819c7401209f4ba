"""Detail sections, the metric catalog and small helpers over the landed test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicledger.operators import dashboard as dash
from civicledger.operators import quality
from civicledger.operators.dashboard import DashboardFilters
from civicledger.operators.semantic import GrainError, catalog
from civicledger.plans.shared import shared_warehouse


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return shared_warehouse(spark, sf001)


def test_detail_sections_hold_only_one_project(wh):
    pid = wh.market_overview_current.orderBy("project_id").first()["project_id"]
    sections = dash.project_detail_sections(wh, pid)
    assert set(sections) == set(dash.DETAIL_SECTIONS)
    for name, df in sections.items():
        ids = {r["project_id"] for r in df.select("project_id").distinct().collect()}
        assert ids <= {pid}, name
    assert sections["header"].count() == 1
    assert sections["coverage"].count() == 5


def test_catalog_guards_repeated_investment(wh):
    rel = catalog(wh)
    with pytest.raises(GrainError):
        rel["locations"].sum("planned_investment_amount")
    per_place = rel["locations"].aggregate(["municipality_name"], rel["locations"].count_distinct("project_id"))
    total = per_place.df.agg(F.sum("project_id_count")).first()[0]
    assert total >= rel["market"].df.join(rel["locations"].df.filter("row_type = 'geometry'"), "project_id", "left_semi").count()


def test_joined_unique_values_first_seen(spark):
    df = spark.createDataFrame([("p", 2, "b"), ("p", 1, " a "), ("p", 3, "b"), ("p", 4, None), ("q", 1, "  ")], "project_id string, o int, v string")
    got = {r["project_id"]: r["v"] for r in dash.joined_unique_values(df, ["project_id"], "v", ["o"]).collect()}
    assert got == {"p": "a, b"}


def test_search_and_text_municipality_filter(wh):
    market = wh.market_overview_current
    name = market.filter(F.col("project_name").isNotNull()).orderBy("project_id").first()["project_name"]
    assert dash.search_projects(market, f"%{name.upper()}%").count() >= 1
    town = market.filter(F.col("municipality_names").isNotNull()).orderBy("project_id").first()["municipality_names"].split(" | ")[0]
    by_text = dash.filter_by_municipality_text(market, frozenset({town})).select("project_id")
    by_rows = dash.filter_projects(market, wh.project_location_current, wh.current_ingestion, DashboardFilters(municipality=frozenset({town})))
    assert {r[0] for r in by_text.collect()} == {r[0] for r in by_rows.collect()}


def test_generic_checks(wh):
    assert quality.dq_not_null(wh.fct_project_snapshot, "fct_project_snapshot", ["project_id", "ingestion_id"]).count() == 0
    assert quality.dq_relationships(wh.fct_contract, wh.fct_project_snapshot, ["ingestion_id", "project_id"], "contract_project").count() == 0
    orphans = quality.dq_relationships(wh.stg_contract, wh.fct_project_snapshot, ["ingestion_id", "project_id"], "stg_contract_project")
    assert orphans.count() > 0  # out-of-scope contracts have no spine row
