"""Silver, Gold and quality behaviour on the landed test tables and made-up odd records."""

from __future__ import annotations

import datetime
import hashlib
import json
import os

import pytest

from civicledger.operators import staging
from civicledger.plans import jobs
from civicledger.plans.build import build_warehouse

RAW = "ingestion_id string, page_number int, page_size int, record_index int, payload string, record_hash string, fetched_at timestamp"
T0 = datetime.datetime(2026, 5, 3, 3, 0)


def raw_rows(spark, records):
    rows = []
    for i, (run, page, idx, obj, dt) in enumerate(records):
        text = json.dumps(obj, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
        rows.append((run, page, 200, idx, text, hashlib.sha256(text.encode()).hexdigest(), T0 + datetime.timedelta(minutes=dt)))
    return spark.createDataFrame(rows, RAW)


def test_project_dedupe_keeps_latest_and_every_load(spark):
    raw = raw_rows(
        spark,
        [
            ("r1", 1, 1, {"id_projeto_investimento": " p1 ", "desc_nome": "old"}, 0),
            ("r1", 2, 1, {"id_projeto_investimento": "p1", "desc_nome": "new"}, 0),
            ("r2", 1, 1, {"id_projeto_investimento": "p1", "desc_nome": "other load"}, 0),
            ("r1", 1, 2, {"id_projeto_investimento": "  ", "desc_nome": "no id a"}, 0),
            ("r1", 1, 3, {"desc_nome": "no id b", "dt_cadastro": "2026-02-31", "ano_cadastro": "19"}, 0),
        ],
    )
    out = staging.stg_project(staging.project_records(raw)).collect()
    by = sorted(((r["ingestion_id"], r["project_id"], r["project_name"]) for r in out), key=repr)
    assert by == sorted([("r1", None, "no id a"), ("r1", None, "no id b"), ("r1", "p1", "new"), ("r2", "p1", "other load")], key=repr)
    odd = [r for r in out if r["project_name"] == "no id b"][0]
    assert odd["registration_date"] is None and odd["registration_year"] is None


def test_execution_dedupe_counts_sources(spark):
    raw = raw_rows(
        spark,
        [
            ("r1", 1, 1, {"id_projeto_investimento": "p1", "id_execucao_fisica": 7, "percentual_execucao_fisica": 50.5}, 0),
            ("r1", 1, 2, {"id_projeto_investimento": "p1", "id_execucao_fisica": 7, "percentual_execucao_fisica": 60}, 5),
            ("r1", 1, 3, {"id_projeto_investimento": "p1", "id_execucao_fisica": None, "indicativos": None}, 0),
        ],
    )
    out = sorted(staging.stg_physical_execution(raw).collect(), key=lambda r: str(r["execution_id"]))
    assert [(r["execution_id"], r["source_record_count"], r["percentage"]) for r in out] == [
        ("7", 2, 60),
        (None, 1, None),
    ]
    assert out[0]["indicators"] == "[]" and out[1]["indicators"] == "null"


def test_study_specification_variants_merge(spark):
    raw = raw_rows(
        spark,
        [
            ("r1", 1, 1, {"id_projeto_investimento": "p1", "tipo_estudo_viabilidade": "EVTEA", "especificacao_estudo_viabilidade": "Sondagem  Geotécnica"}, 0),
            ("r1", 1, 2, {"id_projeto_investimento": "p1", "tipo_estudo_viabilidade": "EVTEA", "especificacao_estudo_viabilidade": "sondagem geotécnica "}, 1),
        ],
    )
    out = staging.stg_feasibility_study(raw).collect()
    assert len(out) == 1 and out[0]["study_specification"] == "sondagem geotécnica"


@pytest.mark.parametrize(
    "name",
    ["dq_scope", "dq_snapshot_relationships", "dq_staging_keeps_snapshots", "dq_metadata_reconcile", "dq_silver_gold_reconcile", "dq_views_use_current"],
)
def test_quality_checks_pass_on_landed_data(spark, sf001, name):
    assert getattr(jobs, name)(spark, sf001).count() == 0


def test_current_is_latest_reports_incomplete_newer_load(spark, sf001):
    import pandas as pd

    runs = pd.read_parquet(os.path.join(sf001, "ingestion_run.parquet"))
    resources = pd.read_parquet(os.path.join(sf001, "ingestion_resource.parquet"))
    ok = runs[runs.status == "succeeded"].sort_values(
        ["finished_at", "source_updated_at", "ingestion_id"], ascending=False, na_position="first"
    )
    latest = ok.iloc[0]["ingestion_id"] if len(ok) else None
    done = resources[resources.status == "succeeded"].groupby("ingestion_id").resource_name.nunique()
    complete = ok[ok.ingestion_id.map(lambda i: done.get(i, 0) == 8)]
    published = complete.iloc[0]["ingestion_id"] if len(complete) else None
    rows = jobs.dq_current_is_latest(spark, sf001).collect()
    expected = [] if latest == published else [latest if latest is not None else published]
    assert [r["ingestion_id"] for r in rows] == expected


def test_ids_are_told_apart_as_written(spark):
    ids = (7, 7.0, "7", 7, "x")
    executions = [("a", 1, i, {"id_projeto_investimento": "p", "id_execucao_fisica": n}, i) for i, n in enumerate(ids)]
    rows = staging.stg_physical_execution(raw_rows(spark, executions)).collect()
    assert sorted(r.source_record_count for r in rows) == [1, 1, 3]
    events = [("a", 1, i, {"id_projeto_investimento": "p", "id_historico_situacao_investimento": n}, i) for i, n in enumerate(ids)]
    assert staging.stg_status_history(raw_rows(spark, events)).count() == 3


def test_quality_checks_pass_on_odd_data(spark, data_root):
    odd = os.path.join(data_root, "odd")
    for name in ("dq_scope", "dq_snapshot_relationships", "dq_staging_keeps_snapshots", "dq_metadata_reconcile"):
        assert getattr(jobs, name)(spark, odd).count() == 0, name


def test_build_is_repeatable(spark, sf001):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "wh-repeat")
    first = {(r["table_name"], r["ingestion_id"]): r["row_count"] for r in build_warehouse(spark, sf001, out).row_counts.collect()}
    second = build_warehouse(spark, sf001, out)
    again = {(r["table_name"], r["ingestion_id"]): r["row_count"] for r in second.row_counts.collect()}
    assert first == again
    current = jobs.current_ingestion(spark, sf001).first()["ingestion_id"]
    assert first[("stg_project", current)] > 0
    # The current views over the written tables agree with the lazy ones.
    assert second.warehouse.market_overview_current.count() == jobs.market_overview_current(spark, sf001).count()


def test_incremental_build_equals_full_build(spark, sf001):
    from civicledger.plans.build import unbuilt_loads

    from conftest import spark_rows

    base = spark.conf.get("spark.checkpoint.dir")
    full_build = build_warehouse(spark, sf001, os.path.join(base, "wh-full"))
    full = {(r["table_name"], r["ingestion_id"]): r["row_count"] for r in full_build.row_counts.collect()}
    out = os.path.join(base, "wh-incremental")
    loads = unbuilt_loads(spark, sf001, out)
    assert len(loads) == spark.read.parquet(os.path.join(sf001, "ingestion_run.parquet")).count()
    build_warehouse(spark, sf001, out, loads=loads[:3])
    rest = unbuilt_loads(spark, sf001, out)
    assert rest == loads[3:]
    result = build_warehouse(spark, sf001, out, loads=rest)
    got = {(r["table_name"], r["ingestion_id"]): r["row_count"] for r in result.row_counts.collect()}
    assert got == full
    assert unbuilt_loads(spark, sf001, out) == []
    # The current-load views are rebuilt whole, so they match the full build.
    assert spark_rows(result.warehouse.market_overview_current) == spark_rows(full_build.warehouse.market_overview_current)


def test_incremental_build_drops_a_load_that_lost_its_rows(spark, data_root, tmp_path):
    small, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    before = {(r.table_name, r.ingestion_id): r.row_count for r in build_warehouse(spark, small, out).row_counts.collect()}
    load = max(load for table, load in before if table == "stg_contract")
    landed = tmp_path / "landed"
    landed.mkdir()
    for name in os.listdir(small):
        if name != "raw_contract.parquet":
            (landed / name).symlink_to(os.path.join(small, name))
    contracts = spark.read.parquet(os.path.join(small, "raw_contract.parquet"))
    contracts.filter(contracts.ingestion_id != load).write.parquet(str(landed / "raw_contract.parquet"))
    result = build_warehouse(spark, str(landed), out, loads=[load])
    after = {(r.table_name, r.ingestion_id): r.row_count for r in result.row_counts.collect()}
    assert after == {key: n for key, n in before.items() if key not in (("stg_contract", load), ("fct_contract", load))}
    # Checks of the build are stored beside the tables and its current views can be queried by name.
    assert spark.read.parquet(f"{out}/quality_failures").count() == result.quality_failures.count()
    assert spark.table("market_overview_current").count() == result.warehouse.market_overview_current.count()


def test_loads_in_a_new_state_count_as_unbuilt(spark, tmp_path):
    from pyspark.sql import functions as F

    from civicledger.plans.build import _load_states, unbuilt_loads
    from civicledger.sources import RawInputs

    def runs(name, *rows):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, "ingestion_id string, status string, finished_at timestamp").write.parquet(
            f"{folder}/ingestion_run.parquet"
        )
        return folder

    before = runs("before", ("001", "succeeded", T0), ("b", "running", None))
    after = runs("after", ("001", "failed", T0), ("b", "running", None), ("c", "succeeded", T0))
    out = str(tmp_path / "out")
    assert unbuilt_loads(spark, before, out) == ["001", "b"]
    for folder in (before, after, before):
        states = _load_states(RawInputs(spark, folder)).withColumn("built_at", F.current_timestamp())
        states.write.mode("append").parquet(f"{out}/_built_loads")
        assert unbuilt_loads(spark, folder, out) == []
    assert unbuilt_loads(spark, after, out) == ["001"]
