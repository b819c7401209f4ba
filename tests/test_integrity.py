"""Integrity checks find each kind of planted fault and nothing else."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from civicledger.functions.columns import MISSING
from civicledger.operators.quality import DECLARED_KEYS, dq_integrity_suite, dq_unique_keys, modelled_tables
from civicledger.plans import jobs
from civicledger.plans.warehouse import Warehouse


@pytest.fixture
def tables(spark):
    """A small warehouse made up for the test, without faults."""

    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    return {
        "fct_project_snapshot": table("ingestion_id string, project_id string", ("r", "p"), ("s", "p")),
        "fct_execution": table("ingestion_id string, project_id string, percentage int, source_record_count long", ("r", "p", 100, 1)),
        "bridge_area": table("ingestion_id string, project_id string, position int, area_key string", ("r", "p", 1, "k"), ("s", "p", 1, None)),
        "dim_area": table("area_key string, area string", ("k", "Area")),
        "project_coverage_current": table(
            "ingestion_id string, project_id string, section_name string, source_record_count long, display_record_count long, has_data boolean",
            ("r", "p", "contract", 2, 1, True),
        ),
        "project_status_history_current": table("ingestion_id string, project_id string, semantic_key string", ("r", "p", "e")),
    }


FAULTS = {
    "fct_execution": [
        (("r", "gone", 1, 1), "fct_execution.project_id not in fct_project_snapshot"),
        (("r", "p", 101, 1), "fct_execution: percentage between 0 and 100"),
        (("r", "p", None, 0), "fct_execution: source_record_count >= 1"),
    ],
    "bridge_area": [(("r", "p", 2, "unknown"), "bridge_area.area_key not in dim_area")],
    "project_coverage_current": [
        (("r", "p", "study", 1, 2, True), "coverage disagrees with its records"),
        (("r", "p", "study", 1, 1, None), "coverage disagrees with its records"),
    ],
    "project_status_history_current": [(("r", "p", "e"), "repeated status event")],
}


def test_planted_faults_are_found(spark, tables):
    assert dq_integrity_suite(SimpleNamespace(**tables)).count() == 0
    for name, faults in FAULTS.items():
        for row, failure in faults:
            planted = tables[name].union(spark.createDataFrame([row], tables[name].schema))
            found = dq_integrity_suite(SimpleNamespace(**{**tables, name: planted})).collect()
            assert [r.failure_type for r in found] == [failure] and found[0].record_key.startswith("r:")


def test_all_facts_bridges_and_dimensions_are_covered(spark, sf001):
    names = set(modelled_tables(Warehouse.open(spark, sf001)))
    assert {"fct_planned_investment", "bridge_project_pin", "bridge_project_axis_type", "dim_location", "dim_organization"} <= names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_tables_have_only_known_faults(spark, data_root, folder):
    found = {r.failure_type for r in jobs.dq_integrity_suite(spark, f"{data_root}/{folder}").select("failure_type").distinct().collect()}
    # The source itself holds percentages above 100 and pins that lie off the map.
    off_the_map = {f"{table}: {c}" for table in ("dim_pin", "bridge_project_pin") for c in ("latitude between -90 and 90", "longitude between -180 and 180")}
    assert found <= {"fct_physical_execution: percentage between 0 and 100"} | off_the_map


def test_repeated_and_null_keys_are_found_with_one_shuffle_of_each_table(spark):
    def keys(table, *rows):
        columns = DECLARED_KEYS[table]
        return spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in columns))

    tables = {table: keys(table) for table in DECLARED_KEYS}
    tables["stg_contract"] = keys("stg_contract", ("r", "a"), ("r", "a"), ("r", "b"), (None, "c"), ("s", None), ("s", None))
    tables["fct_planned_investment"] = keys("fct_planned_investment", ("r", "p", None), ("r", "q||x", "y"), ("r", "q", "x||y"))
    tables["dim_ppa"] = keys("dim_ppa", (None,), ("k",))
    found = dq_unique_keys(SimpleNamespace(**tables))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("dim_ppa", "not_null", MISSING, 1),
        ("stg_contract", "not_null", f"s||{MISSING}", 2),
        ("stg_contract", "not_null", f"{MISSING}||c", 1),
        ("stg_contract", "unique", "r||a", 2),
        ("stg_contract", "unique", f"s||{MISSING}", 2),
    ]
    plan = found._jdf.queryExecution().analyzed().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == len(DECLARED_KEYS)
