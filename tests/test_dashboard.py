"""Dashboard filters and labels on small frames built by the test."""

from __future__ import annotations

import datetime
import decimal

from civicledger.operators import dashboard as dash
from civicledger.operators.dashboard import DashboardFilters

MARKET = (
    "project_id string, project_name string, organization_name string, source_status string, axis_name string, "
    "type_name string, subtype_name string, registration_date date, registration_year int, "
    "planned_investment_amount decimal(38,6), municipality_names string, ibge_codes string, ingestion_id string"
)
LOCATIONS = (
    "project_id string, row_type string, geometry_id bigint, municipality_name string, ibge_code bigint, uf string, "
    "pin_name string, latitude decimal(38,6), longitude decimal(38,6), planned_investment_amount decimal(38,6), "
    "ingestion_id string"
)
CURRENT = "ingestion_id string, source_updated_at timestamp, ingested_at timestamp"


def market(spark, rows):
    full = [
        (r["id"], r.get("name"), r.get("org"), r.get("status"), None, None, None, r.get("date"),
         r.get("year"), r.get("amount"), None, None, "run")
        for r in rows
    ]
    return spark.createDataFrame(full, MARKET)


def current(spark, day):
    ts = datetime.datetime(day.year, day.month, day.day, 12, 0)
    return spark.createDataFrame([("run", ts, ts)], CURRENT)


def ids(df):
    return sorted(r["project_id"] for r in df.collect())


def test_both_ends_of_each_period(spark):
    """The first day of a period belongs to it and the day before does not; a missing date never does."""
    first_days = {
        "last_1": datetime.date(2025, 10, 15),
        "last_3": datetime.date(2025, 8, 15),
        "last_6": datetime.date(2025, 5, 15),
        "current_year": datetime.date(2025, 1, 1),
        "last_12": datetime.date(2024, 11, 15),
    }
    dates = {}
    for period, day in first_days.items():
        dates[f"first day of {period}"] = day
        dates[f"before {period}"] = day - datetime.timedelta(days=1)
    m = market(spark, [{"id": name, "date": day} for name, day in dates.items()] + [{"id": "no date"}])
    cur, loc = current(spark, datetime.date(2025, 11, 15)), spark.createDataFrame([], LOCATIONS)
    for period, first in first_days.items():
        got = ids(dash.filter_projects(m, loc, cur, DashboardFilters(period=period)))
        assert got == sorted(name for name, day in dates.items() if day >= first)


def test_end_of_month_clamp(spark):
    m = market(spark, [{"id": "edge", "date": datetime.date(2026, 2, 28)}, {"id": "out", "date": datetime.date(2026, 2, 27)}])
    rows = dash.registration_period_projects(m, current(spark, datetime.date(2026, 8, 31))).collect()
    assert sorted((r["period"], r["project_id"]) for r in rows if r["period"] == "last_6_months") == [("last_6_months", "edge")]


def test_pins_kept_under_municipality_filter(spark):
    m = market(spark, [{"id": "p-1"}, {"id": "p-2"}])
    loc = spark.createDataFrame(
        [
            ("p-1", "geometry", 1, "Fortaleza", 2304400, "CE", None, None, None, None, "run"),
            ("p-1", "pin", None, None, None, None, "P1", decimal.Decimal("-3.7"), decimal.Decimal("-38.5"), None, "run"),
            ("p-2", "geometry", 2, "Sobral", 2312908, "CE", None, None, None, None, "run"),
        ],
        LOCATIONS,
    )
    f = DashboardFilters(municipality=frozenset({"Fortaleza"}))
    assert ids(dash.filter_projects(m, loc, current(spark, datetime.date(2026, 8, 21)), f)) == ["p-1"]
    kpi = dash.filtered_kpis(m, loc, current(spark, datetime.date(2026, 8, 21)), f).first()
    assert kpi["project_count"] == 1 and kpi["municipality_count"] == 1


def test_missing_values_are_selectable_labels(spark):
    m = market(spark, [{"id": "p-1", "org": None}, {"id": "p-2", "org": "  Org A "}])
    loc = spark.createDataFrame([], LOCATIONS)
    cur = current(spark, datetime.date(2026, 8, 21))
    assert ids(dash.filter_projects(m, loc, cur, DashboardFilters(organization=frozenset({"Não informado"})))) == ["p-1"]
    assert ids(dash.filter_projects(m, loc, cur, DashboardFilters(organization=frozenset({"Org A"})))) == ["p-2"]


def test_investment_band_bounds(spark):
    amounts = [None, -5, 0, 1_000_000, 1_000_000.01, 10_000_000, 50_000_000, 200_000_000, 200_000_001]
    m = market(spark, [{"id": f"p{i}", "amount": None if a is None else decimal.Decimal(str(a))} for i, a in enumerate(amounts)])
    bands = {r["project_id"]: r["band"] for r in dash.investment_bands(m).collect()}
    assert [bands[f"p{i}"] for i in range(len(amounts))] == [
        "Não informado",
        "Até R$ 1 mi",
        "Até R$ 1 mi",
        "Até R$ 1 mi",
        "R$ 1 mi a R$ 10 mi",
        "R$ 1 mi a R$ 10 mi",
        "R$ 10 mi a R$ 50 mi",
        "R$ 50 mi a R$ 200 mi",
        "Acima de R$ 200 mi",
    ]


def test_filter_options_order(spark):
    m = market(spark, [{"id": "a", "org": "beta"}, {"id": "b", "org": "Alpha"}, {"id": "c", "org": None}, {"id": "d", "org": "alpha"}])
    loc = spark.createDataFrame([], LOCATIONS)
    rows = dash.filter_options(m, loc).filter("filter_name = 'organization_name'").orderBy("position").collect()
    assert [r["option"] for r in rows] == ["Alpha", "alpha", "beta", "Não informado"]


def test_location_label_fallbacks(spark):
    m = market(spark, [{"id": "geo"}, {"id": "pin"}, {"id": "none"}])
    loc = spark.createDataFrame(
        [
            ("geo", "geometry", 2, "Sobral", 1, "CE", None, None, None, None, "run"),
            ("geo", "geometry", 1, "Crato", 2, None, None, None, None, None, "run"),
            ("geo", "geometry", 3, "Sobral", 1, "CE", None, None, None, None, "run"),
            ("pin", "pin", None, None, None, None, "P9", None, None, None, "run"),
        ],
        LOCATIONS,
    )
    got = {r["project_id"]: r["location_label"] for r in dash.project_location_label(m, loc).collect()}
    assert got == {
        "geo": "Crato, Sobral — CE",
        "pin": "Ponto de referência informado pela fonte",
        "none": "Não informado pela fonte",
    }
