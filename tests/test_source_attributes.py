"""Dimensions and current rows with further source attributes, on a few landed records made up for the test."""

import json
from datetime import datetime
from decimal import Decimal
from hashlib import md5

from civicledger.operators import current, gold, staging

RAW = "ingestion_id string, page_number int, record_index int, record_hash string, fetched_at timestamp, payload string"


def landed(spark, *records):
    rows = [(load, 1, i, digest, datetime(2026, 1, 1), json.dumps(payload)) for i, (load, digest, payload) in enumerate(records)]
    return spark.createDataFrame(rows, RAW)


def test_current_rows_take_attributes_of_their_own_record(spark):
    same = {"natureza_despesa": " 44 ", "descricao_empenho": "x" * 50_000, "rpinscrito": "12.5", "rppago": "n/a"}
    raw = landed(spark, ("new", "h1", same), ("new", "h1", same), ("old", "h1", {"rpinscrito": "9"}), ("new", "h2", {}))
    facts = spark.createDataFrame(
        [("new", "h1", "p"), ("new", "h2", "p"), ("new", "h3", "q"), ("old", "h1", "p")],
        "ingestion_id string, source_record_hash string, project_id string",
    )
    load = spark.createDataFrame([("new",)], "ingestion_id string")
    rows = current.rows_with_attributes(facts, raw, staging.commitment_attributes, load)
    got = {r["source_record_hash"]: r for r in rows.collect()}
    assert rows.count() == 3 and set(got) == {"h1", "h2", "h3"}
    assert (got["h1"]["expense_nature"], len(got["h1"]["commitment_description"])) == ("44", 50_000)
    assert (got["h1"]["carried_over"], got["h1"]["carried_paid"]) == (Decimal("12.5"), None)
    totals = {r["project_id"]: r for r in current.project_carryover_totals_current(rows).collect()}
    assert (totals["p"]["carried_over"], totals["q"]["carried_over"]) == (Decimal("12.5"), None)


def test_execution_dates_must_be_whole_dates(spark):
    payload = {"dt_inicial_execucao": "2026-02-03", "dt_final_execucao": " 2026-02-03", "dt_criacao_instrumento": "2026-02-31"}
    first, second = staging.execution_attributes(
        landed(spark, ("a", "h1", payload), ("a", "h2", {"motivos": [{"m": 1}]}))
    ).orderBy("source_record_hash").collect()
    assert str(first["execution_start_date"]) == "2026-02-03"
    assert first["execution_end_date"] is None and first["instrument_creation_date"] is None
    assert (first["reasons"], json.loads(second["reasons"])) == ("[]", [{"m": 1}])


def test_funding_dimension_keeps_the_missing_source(spark):
    sources = spark.createDataFrame([("A",), ("A",), (None,)], "funding_source_name string")
    got = {r["funding_source_name"]: r["funding_source_key"] for r in gold.dim_funding_source(sources).collect()}
    assert got == {"A": md5(b"A").hexdigest(), None: md5("∅".encode()).hexdigest()}


def test_suppliers_with_one_key_are_counted_together(spark):
    contracts = spark.createDataFrame(
        [
            ("new", "k", "Alfa", "1", "c1", "p", Decimal(5)),
            ("new", "k", "alfa", None, "c1", "q", Decimal(5)),
            ("new", "z", None, None, "c2", "p", Decimal(7)),
            ("old", "k", "Zeta", "9", "c3", "r", Decimal(1)),
        ],
        "ingestion_id string, supplier_key string, supplier_name string, supplier_cnpj string, "
        "contract_source_id string, project_id string, global_value decimal(38,6)",
    )
    load = spark.createDataFrame([("new",)], "ingestion_id string")
    (row,) = current.supplier_contracts_current(contracts, load).collect()
    assert tuple(row) == ("k", "alfa", "1", 1, 2, Decimal(10))
