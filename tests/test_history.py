"""Comparisons between loads against plain Python loops over made-up histories."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

import pytest

from civicledger.operators import history
from civicledger.plans import jobs

T0 = datetime.datetime(2026, 1, 1)
RUNS = "ingestion_id string, status string, finished_at timestamp, source_updated_at timestamp"
RESOURCES = "ingestion_id string, resource_name string, status string"
PROJECTS = (
    "ingestion_id string, project_id string, project_name string, source_status string, organization_key string, "
    "organization_name string, organization_cnpj string, registration_date date, registration_year int, "
    "feasibility_study_indicator string"
)
INVESTMENTS = "ingestion_id string, project_id string, planned_investment_amount decimal(38,6)"


@pytest.fixture(scope="module")
def loads(spark):
    """Six loads, of which 'l1' failed and 'l4' has no projects resource; ids do not follow time."""
    names = ["l5", "l0", "l1", "l3", "l4", "l2"]
    runs = [(n, "failed" if n == "l1" else "succeeded", T0 + datetime.timedelta(i), None) for i, n in enumerate(names)]
    resources = [(n, "projects", "failed" if n == "l4" else "succeeded") for n in names]
    return history.ordered_loads(spark.createDataFrame(runs, RUNS), spark.createDataFrame(resources, RESOURCES), "projects")


IN_TIME = ["l5", "l0", "l3", "l2"]


@pytest.fixture(scope="module")
def facts(spark):
    """Made-up projects that come, go, return and change, with nulls among their values."""
    pick = random.Random(7)
    values = {}
    for project in [f"p{i}" for i in range(40)]:
        for load in ["l1", *IN_TIME]:
            if pick.random() < 0.75:
                values[project, load] = (pick.choice(["open", "Open", None]), pick.choice(["k", None]), pick.choice([None, Decimal(5)]))
    projects = [(load, p, f"name {s}", s, k, None, None, None, None, None) for (p, load), (s, k, _) in values.items()]
    halves = [(load, p, a and a / 2) for (p, load), (_, _, a) in values.items() for _ in range(2)]
    return values, spark.createDataFrame(projects, PROJECTS), spark.createDataFrame(halves, INVESTMENTS)


def versions_by_loop(values):
    found = set()
    for project in {p for p, _ in values}:
        version, before = 0, None
        spans = []
        for place, load in enumerate(IN_TIME):
            now = values.get((project, load))
            if now is not None and (before is None or now != before):
                spans.append([now, place, place])
            elif now is not None:
                spans[-1][2] = place
            before = now
        for version, (now, first, last) in enumerate(spans, 1):
            end = None if last == len(IN_TIME) - 1 else "change" if (project, IN_TIME[last + 1]) in values else "absence"
            found.add((project, version, *now, IN_TIME[first], IN_TIME[last], end))
    return found


def test_versions_equal_a_plain_loop(loads, facts):
    values, projects, investments = facts
    rows = history.project_history(projects, investments, loads).collect()
    got = [
        (r.project_id, r.version, r.source_status, r.organization_key, r.planned_investment_amount, r.first_ingestion_id,
         r.last_ingestion_id, r.ended_by)
        for r in rows
    ]
    assert len(got) == len(set(got)) and set(got) == versions_by_loop(values)
    finished = {r.ingestion_id: r.finished_at for r in loads.collect()}
    for r in rows:
        after = IN_TIME.index(r.last_ingestion_id) + 1
        assert r.valid_from == finished[r.first_ingestion_id]
        assert r.valid_to == (finished[IN_TIME[after]] if after < len(IN_TIME) else None)


def test_changes_equal_a_plain_comparison_and_swap_with_the_loads(spark, facts):
    values, projects, investments = facts

    def changes(before, after):
        one = [spark.createDataFrame([(load,)], "ingestion_id string") for load in (before, after)]
        return {r.project_id: tuple(r)[1:] for r in history.snapshot_changes(projects, investments, *one).collect()}

    expected = {}
    for project in {p for p, _ in values}:
        old, new = values.get((project, "l3")), values.get((project, "l2"))
        if old == new:
            continue
        fields = []
        if old and new:
            differ = [a != b for a, b in zip(old, new)]
            # The key is not compared; the made-up name follows the status.
            fields = ["planned_investment_amount"] * differ[2] + ["project_name", "source_status"] * differ[0]
            if not fields:
                continue
        change = "changed" if old and new else "added" if new else "removed"
        old, new = old or (None,) * 3, new or (None,) * 3
        expected[project] = (change, fields, old[0], new[0], old[2], new[2])
    assert changes("l3", "l2") == expected
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    assert changes("l2", "l3") == {p: (other[c], f, new, old, b, a) for p, (c, f, old, new, a, b) in expected.items()}


def test_nothing_changed_since_no_load(spark, facts):
    _, projects, investments = facts
    none = spark.createDataFrame([], "ingestion_id string")
    assert history.snapshot_changes(projects, investments, none, spark.createDataFrame([("l2",)], "ingestion_id string")).count() == 0


def test_record_changes_equal_sets(spark, loads):
    pick = random.Random(3)
    content = {load: {i: pick.choice("ab") for i in range(30) if pick.random() < 0.7} for load in ["l1", *IN_TIME]}
    content["l0"] = {}
    rows = [(load, None if i == 7 else i, h) for load, records in content.items() for i, h in records.items()]
    records = spark.createDataFrame(rows, "ingestion_id string, id int, source_record_hash string")
    got = {r.ingestion_id: tuple(r)[1:] for r in history.record_changes(records, [records["id"]], loads).collect()}
    before, previous = None, {}
    for load in IN_TIME:
        now = content[load]
        both = now.keys() & previous.keys()
        changed = sum(now[i] != previous[i] for i in both)
        assert got.pop(load) == (before, len(now) - len(both), len(previous) - len(both), changed, len(both) - changed)
        before, previous = load, now
    assert not got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_of_changes_add_up_to_the_rows_of_each_load(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    rows = {(r.table_name, r.ingestion_id): r for r in jobs.resource_changes(spark, sf_dir).collect()}
    sizes = {(r.table_name, r.ingestion_id): r.row_count for r in jobs.warehouse_build(spark, sf_dir).collect()}
    assert len({name for name, _ in rows}) == 7
    for (name, load), r in rows.items():
        assert r.added + r.changed + r.unchanged == sizes.get((name, load), 0)
        before = sizes.get((name, r.previous_ingestion_id), 0)
        assert r.removed + r.changed + r.unchanged == before
