"""The landing job lands pages once, quarantines bad ones, ends running loads and shows nothing half-done."""

from __future__ import annotations

import datetime
import json
import tempfile

import pytest

from civicledger.plans.landing_job import land_load
from civicledger.plans.load_store import CommitConflict, LoadStore
from civicledger.plans.shared import lasting_folder
from civicledger.streaming.inbox import INBOX_SCHEMA

T0 = datetime.datetime(2026, 9, 12, 3, 0, tzinfo=datetime.timezone.utc)
RES = "ingestion_id string, resource_name string, endpoint string, total_pages int, total_items int, pages_received int, items_received int, status string"
RUN = "ingestion_id string, status string, query_scope string"


def body(page, items, total_pages=2, total_items=3, size=2):
    # Envelopes made up for the test.
    return json.dumps({"page_number": page, "page_size": size, "total_pages": total_pages, "total_items": total_items, "data": items})


def test_land_twice_appends_once(spark):
    inbox = spark.createDataFrame(
        [
            ("r", "contrato", 1, 2, T0, body(1, [{"id": 1}, {"id": 2}])),
            ("r", "contrato", 2, 2, T0, body(2, [{"id": 3}])),
            ("r", "empenho", 1, 2, T0, body(1, [{"id": 1}], total_pages=1, total_items=2)),
        ],
        INBOX_SCHEMA,
    )
    resources = spark.createDataFrame(
        [("r", "contrato", "contrato", 2, 3, 0, 0, "running"), ("r", "empenho", "empenho", 1, 2, 0, 0, "running")], RES
    )
    runs = spark.createDataFrame([("r", "running", '{"resources": ["contrato", "empenho"]}')], RUN)
    target = tempfile.mkdtemp(prefix="landing-", dir=spark.conf.get("spark.checkpoint.dir"))
    first = land_load(spark, inbox, resources, runs, target)
    status = {r["resource_name"]: (r["status"], r["pages_received"], r["items_received"]) for r in first.resources.collect()}
    assert status == {"contrato": ("succeeded", 2, 3), "empenho": ("failed", 1, 1)}
    assert [r["publishable"] for r in first.publishable.collect()] == [False]
    land_load(spark, inbox, resources, runs, target)
    assert spark.read.parquet(f"{target}/raw_contract").count() == 3
    assert spark.read.parquet(f"{target}/ingestion_page").count() == 3


LOADS = [
    ("ok", "running", '{"resources": ["contrato", "empenho"]}'),
    ("bad", "running", '{"resources": ["contrato", "geometria", "empenho"]}'),
    ("old", "failed", '{"resources": ["contrato"]}'),
]
RESOURCES = [
    ("ok", "contrato", "", 2, 3, 0, 0, "running"),
    ("ok", "empenho", "", 0, 0, 0, 0, "running"),
    ("bad", "contrato", "", 1, 2, 0, 0, "running"),
    ("bad", "geometria", "", 1, 2, 1, 2, "succeeded"),
    ("old", "contrato", "", 1, 2, 0, 0, "running"),
]
INBOX = [
    ("ok", "contrato", 1, 2, T0, body(1, [{"id": 1}, {"id": 2}])),
    ("ok", "contrato", 2, 2, T0, body(2, [{"id": 3}])),
    ("ok", "empenho", 1, 2, T0, body(1, [], total_pages=0, total_items=0)),
    ("bad", "contrato", 1, 2, T0, body(1, [{"id": 1}, {"id": 2}], total_pages=1, total_items=2)),
    ("bad", "contrato", 1, 2, T0 + datetime.timedelta(1), body(1, [{"id": 9}, {"id": 9}], total_pages=1, total_items=2)),
    ("bad", "contrato", 2, 2, T0, "no JSON"),
]
OUTCOMES = {
    ("ok", "contrato", "succeeded", 2, 3, "succeeded"),
    ("ok", "empenho", "succeeded", 0, 0, "succeeded"),
    ("bad", "contrato", "failed", 1, 2, "failed"),
    ("bad", "geometria", "succeeded", 1, 2, "failed"),
    ("bad", "empenho", None, 0, 0, "failed"),
}


@pytest.fixture
def fetched(spark):
    return (
        spark.createDataFrame(INBOX, INBOX_SCHEMA),
        spark.createDataFrame(RESOURCES, RES),
        spark.createDataFrame(LOADS, RUN),
        tempfile.mkdtemp(prefix="landing-", dir=spark.conf.get("spark.checkpoint.dir")),
    )


def state(landed):
    """Everything that readers of the store see."""
    return {name: sorted(map(tuple, landed.store.table(name).collect()), key=repr) for name in landed.store.schemas}


def test_running_loads_end_and_a_second_run_adds_nothing(spark, fetched):
    landed = land_load(spark, *fetched)
    assert {tuple(r) for r in landed.outcomes().collect()} == OUTCOMES
    assert {(r.ingestion_id, r.error_message) for r in landed.runs.collect()} == {
        ("ok", None),
        ("bad", "incomplete resources: contrato, empenho"),
    }
    assert landed.records("contrato").count() == 5
    assert sorted(r.payload for r in landed.published("contrato").collect()) == ['{"id":1}', '{"id":2}', '{"id":3}']
    assert [(r.body, r.reasons) for r in landed.quarantined.collect()] == [("no JSON", ["not_object"])]
    before = state(landed)
    assert state(land_load(spark, *fetched)) == before
    assert len(landed.store.commits()) == 1


@pytest.mark.parametrize("stopped_at", ["ingestion_page", "ingestion_run", "marker"])
def test_a_stopped_landing_shows_nothing_and_can_run_again(spark, fetched, monkeypatch, stopped_at):
    stage, mark = LoadStore._stage, LoadStore._mark

    def failing_stage(self, name, rows, token):
        if name == stopped_at:
            raise OSError("stopped")
        stage(self, name, rows, token)

    def failing_mark(self, number, token):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(LoadStore, "_stage", failing_stage)
        if stopped_at == "marker":
            patched.setattr(LoadStore, "_mark", failing_mark)
        with pytest.raises(OSError):
            land_load(spark, *fetched)
    store = LoadStore(spark, fetched[3], {"raw_contract": "ingestion_id STRING, payload STRING"})
    assert store.commits() == [] and store.table("raw_contract").count() == 0
    landed = land_load(spark, *fetched)
    assert {tuple(r) for r in landed.outcomes().collect()} == OUTCOMES
    assert landed.all_records().count() == 5


def test_of_two_landings_from_one_state_only_one_is_kept(spark, fetched):
    store = LoadStore(spark, fetched[3], {"t": "ingestion_id STRING, n INT"})
    store.commit({"t": spark.createDataFrame([("a", 1)], "ingestion_id STRING, n INT")}, seen=0)
    with pytest.raises(CommitConflict):
        store.commit({"t": spark.createDataFrame([("a", 2)], "ingestion_id STRING, n INT")}, seen=0)
    assert [r.n for r in store.table("t").collect()] == [1]


def test_an_inbox_keeps_its_folder_until_a_file_changes(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1")
    first = lasting_folder(spark, "test", str(tmp_path))
    (tmp_path / "b.txt").write_text("2")
    assert lasting_folder(spark, "test", str(tmp_path)) == first
    (tmp_path / "a.txt").write_text("changed")
    second = lasting_folder(spark, "test", str(tmp_path))
    assert second != first and lasting_folder(spark, "test", str(tmp_path)) == second


def test_a_repeated_member_name_counts_once(spark, fetched):
    text = '{"page_number": 1, "page_size": 2, "total_pages": 1, "total_items": 1, "data": [{"id": 1, "id": 2}]}'
    inbox = spark.createDataFrame([("ok", "contrato", 1, 2, T0, text)], INBOX_SCHEMA)
    assert [r.payload for r in land_load(spark, inbox, *fetched[1:]).all_records().collect()] == ['{"id":2}']
