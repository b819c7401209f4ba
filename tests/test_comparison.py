"""Money of works side by side: totals against plain Python, and no amount counted twice."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from civicledger.operators import comparison
from civicledger.plans import jobs

MONEY = "decimal(38,6)"


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_many_contracts_commitments_and_places_count_once(spark):
    market = spark.createDataFrame(
        [("p1", "org", "open", 2024, Decimal(100)), ("p2", "org", None, 2024, Decimal(7)), ("p3", None, "open", None, None)],
        f"project_id string, organization_name string, source_status string, registration_year int, planned_investment_amount {MONEY}",
    )
    contracts = spark.createDataFrame(
        [("p1", Decimal(10)), ("p1", Decimal(20)), ("p2", None), ("gone", Decimal(9))], f"project_id string, global_value {MONEY}"
    )
    commitments = spark.createDataFrame(
        [("p1", Decimal(5), None, Decimal(1))], f"project_id string, committed {MONEY}, settled {MONEY}, paid {MONEY}"
    )
    locations = spark.createDataFrame(
        [("p1", "A", "geometry"), ("p1", "A", "geometry"), ("p1", "B", "geometry"), ("p2", None, "geometry"), ("p3", "C", "pin")],
        "project_id string, municipality_name string, row_type string",
    )
    rows = comparison.financial_comparison(market, contracts, commitments, locations).collect()
    assert {(r.dimension, r.value): tuple(r)[2:] for r in rows} == {
        ("organization", "org"): (2, 107, 30, 5, None, 1),
        ("organization", None): (1, None, None, None, None, None),
        ("status", "open"): (2, 100, 30, 5, None, 1),
        ("status", None): (1, 7, None, None, None, None),
        ("registration_year", "2024"): (2, 107, 30, 5, None, 1),
        ("registration_year", None): (1, None, None, None, None, None),
        ("municipality", "A"): (1, 100, 30, 5, None, 1),
        ("municipality", "B"): (1, 100, 30, 5, None, 1),
        ("municipality", None): (2, 7, None, None, None, None),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_single_valued_grouping_has_the_same_totals(spark, data_root, folder):
    rows = jobs.financial_comparison(spark, f"{data_root}/{folder}").collect()
    by = {name: [r for r in rows if r.dimension == name] for name in ("organization", "status", "registration_year")}
    sums = {name: [total(r[m] for r in found) for m in ("project_count", *comparison.MEASURES)] for name, found in by.items()}
    assert sums["organization"] == sums["status"] == sums["registration_year"]
    market = jobs.market_overview_current(spark, f"{data_root}/{folder}").collect()
    assert sums["status"][:2] == [len(market), total(r.planned_investment_amount for r in market)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_national_totals_equal_plain_sums(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    current = jobs.current_ingestion(spark, sf_dir).first().ingestion_id

    def rows(name):
        return [r for r in getattr(jobs, name)(spark, sf_dir).collect() if r.ingestion_id == current]

    money, places = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    for r in rows("project_investment_items"):
        money[r.project_id]["planned"].append(r.amount)
    for r in rows("stg_contract"):
        money[r.project_id]["contracted"].append(r.global_value)
    for r in rows("stg_commitment"):
        for name in ("committed", "settled", "paid"):
            money[r.project_id][name].append(r[name])
    for r in rows("stg_geometry"):
        places[r.project_id].add(r.ibge_code)
    groups = defaultdict(list)
    for r in rows("stg_project"):
        path = (r.uf_principal, r.nature_intervention, r.species_intervention)
        for size, level in enumerate(("country", "uf", "nature", "species")):
            groups[level, *path[:size], *[None] * (3 - size)].append(r.project_id)
    expected = {}
    for key, projects in groups.items():
        assert None not in projects or folder == "odd"
        codes = set().union(*[places[p] for p in projects if p is not None]) - {None}
        sums = [total(v for p in projects for v in money[p][m]) for m in comparison.MEASURES]
        expected[key] = (len(projects), len(codes), *sums)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.national_comparison(spark, sf_dir).collect()}
    assert got == expected
