"""Structure of landed records and unreadable values, against small rows and plain Python."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest

from civicledger.operators import profiling
from civicledger.operators.organizations import organization_profile
from civicledger.functions import organization_key
from civicledger.plans.warehouse import Warehouse
from pyspark.sql import functions as F


def test_paths_and_types_of_payloads(spark):
    payloads = ['{"a":[{"b":" "},{"b":"x"},[1.0,null]],"A":true}', '{"a":1,"a":""}', "[]", '{"n":NaN}', "{", None, '{"a":[{"b":""}]}']
    raw = spark.createDataFrame([("load", p) for p in payloads], "ingestion_id string, payload string")
    rows = {tuple(r)[2:4]: tuple(r)[4:] for r in profiling.source_profile({"t": raw}).collect()}
    assert rows == {
        ("$", "object"): (3, 3, 0),
        ("$", "array"): (1, 1, 0),
        ("$", "invalid"): (3, 3, 0),
        ("$.A", "boolean"): (1, 1, 0),
        ("$.a", "array"): (2, 2, 0),
        ("$.a", "string"): (1, 1, 1),
        ("$.a[]", "object"): (2, 3, 0),
        ("$.a[]", "array"): (1, 1, 0),
        ("$.a[].b", "string"): (2, 3, 2),
        ("$.a[][]", "number"): (1, 1, 0),
        ("$.a[][]", "null"): (1, 1, 0),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_landed_record_has_one_top_value(spark, data_root, folder):
    warehouse = Warehouse.open(spark, f"{data_root}/{folder}")
    tops = warehouse.source_profile.filter("path = '$'").groupBy("table_name").agg(F.sum("record_count").alias("n"))
    for row in tops.collect():
        assert row.n == warehouse.raw[row.table_name].count()


def test_texts_that_typing_lost_keep_their_spelling(spark):
    # Made-up records; the second is served twice and stands for two rows of the cleaned table.
    payloads = {
        "h1": {"pago": "1.234,56", "liquidado": " ", "aliquidar": None, "data_emissao": " 2024-02-31", "valor_empenho": 5},
        "h2": {"pago": ["x", {"b": 1, "a": True}], "liquidado": False, "valor_empenho": "7"},
    }
    texts = [("l", h, json.dumps(p, separators=(",", ":"), sort_keys=True)) for h, p in payloads.items()]
    texts += [texts[1], ("l", "h3", '{"pago":1.50e3}')]
    raw = spark.createDataFrame(texts, "ingestion_id string, record_hash string, payload string")
    money = ", ".join(f"{c} decimal(38,6)" for c in ("committed", "to_settle", "settled", "paid"))
    rows = [("l", "h1", None, Decimal(5)), ("l", "h2", None, Decimal(7)), ("l", "h2", None, Decimal(7)), ("l", "h3", None, None)]
    cleaned = spark.createDataFrame([(*r, None, None, None) for r in rows], f"ingestion_id string, source_record_hash string, emission_date date, {money}")
    found = profiling.unreadable_values({"stg_commitment": cleaned}, raw).collect()
    assert {(r.column_name, r.source_text): r.value_count for r in found} == {
        ("paid", "1.234,56"): 1,
        ("emission_date", " 2024-02-31"): 1,
        ("paid", '["x",{"a":true,"b":1}]'): 2,
        ("settled", "false"): 2,
        ("paid", "1.50e3"): 1,
    }


def test_unreadable_coordinates_equal_a_plain_count(spark, data_root):
    warehouse = Warehouse.open(spark, f"{data_root}/odd")
    payloads = {(r.ingestion_id, r.record_hash): json.loads(r.payload) for r in warehouse.raw["raw_project"].collect()}
    expected = Counter()
    for pin in warehouse.project_pins.collect():
        source = payloads[pin.ingestion_id, pin.source_record_hash]["pins"][pin.position - 1]
        for name in ("latitude", "longitude"):
            text = source.get(name) if isinstance(source, dict) else None
            if pin[name] is None and isinstance(text, str) and text.strip(" "):
                expected[name, pin.ingestion_id, text] += 1
    found = profiling.unreadable_values({"project_pins": warehouse.project_pins}, warehouse.raw["raw_project"])
    texts = {(r.column_name, r.ingestion_id, r.source_text): r.value_count for r in found.collect()}
    assert expected and expected.items() <= texts.items()


def test_organisations_unite_over_roles_and_names(spark):
    # Made-up organisations: "Alfa" has one tax id, "Beta" has two, so a bare "Beta" stays on its own.
    people = [
        ("p1", "responsible", "Alfa", "12.345.678/0001-90"),
        ("p2", "responsible", " ALFA ", None),
        ("p2", "executor", "Beta", "11111111111111"),
        ("p3", "executor", "Beta", "22222222222222"),
        ("p3", "transferor", "beta", None),
        ("p4", "recipient", None, "123"),
    ]
    key = organization_key(F.col("organization_cnpj"), F.col("organization_name"))
    columns = "project_id string, role string, organization_name string, organization_cnpj string"
    participants = spark.createDataFrame(people, columns).withColumn("organization_key", key)
    contracts = spark.createDataFrame(
        [("p1", "alfa", None, Decimal(3)), ("p1", "alfa", None, Decimal(4)), ("p9", None, None, Decimal(9)), ("p5", None, "12345678000190", None)],
        "project_id string, supplier_name string, supplier_cnpj string, global_value decimal(38,6)",
    ).withColumn("supplier_key", organization_key(F.col("supplier_cnpj"), F.col("supplier_name")))
    market = spark.createDataFrame([("p1", Decimal(10)), ("p2", Decimal(5)), ("p3", None)], "project_id string, planned_investment_amount decimal(38,6)")
    found = {(r.organization_name, r.organization_cnpj): tuple(r)[3:] for r in organization_profile(participants, contracts, market).collect()}
    assert found == {
        ("alfa", "12345678000190"): (2, 0, 0, 0, 2, 3, 15, 7),
        ("Beta", "11111111111111"): (0, 0, 0, 1, 0, 1, None, None),
        ("Beta", "22222222222222"): (0, 0, 0, 1, 0, 1, None, None),
        ("beta", None): (0, 1, 0, 0, 0, 1, None, None),
        (None, None): (0, 0, 1, 0, 0, 1, None, None),
    }
