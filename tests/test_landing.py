"""Page-envelope rules and landing, on envelopes made up for the test."""

from __future__ import annotations

import datetime
import json

import pytest

from civicledger.operators import landing
from civicledger.streaming.inbox import INBOX_SCHEMA

T0 = datetime.datetime(2026, 9, 12, 3, 0, tzinfo=datetime.timezone.utc)


def envelope(page=1, size=2, total_pages=1, total_items=2, data=None, **override):
    body = {"page_number": page, "page_size": size, "total_pages": total_pages, "total_items": total_items}
    body["data"] = data if data is not None else [{"id": i, "v": 0.0} for i in range(total_items)]
    body.update(override)
    return json.dumps(body)


def inbox(spark, rows):
    full = [
        ("run-1", r.get("resource", "projeto-investimento"), r.get("req", 1), r.get("req_size", 2),
         T0 + datetime.timedelta(seconds=r.get("t", 0)), r["body"])
        for r in rows
    ]
    return spark.createDataFrame(full, INBOX_SCHEMA)


def reasons(spark, body, **kw):
    df = landing.audit_page_envelope(inbox(spark, [dict(body=body, **kw)]))
    return sorted(r["reason"] for r in df.collect())


def test_valid_envelope_breaks_nothing(spark):
    assert reasons(spark, envelope()) == []


@pytest.mark.parametrize(
    "body,kw,expected",
    [
        ("[1, 2]", {}, ["not_object"]),
        ("not json", {}, ["not_object"]),
        (envelope(data="x"), {}, ["data_not_list"]),
        (envelope(size=200.0), {}, ["non_integer"]),
        (envelope(total_items=True), {}, ["non_integer"]),
        (envelope(page=2), {}, ["page_mismatch"]),
        (envelope(page=2), {"req": 2}, ["page_beyond_total"]),
        (envelope(size=0), {}, ["page_size_range"]),
        (envelope(total_pages=-1, total_items=0, data=[]), {}, ["negative_total", "pages_inconsistent"]),
        (envelope(total_pages=2, total_items=3, data=[{}, {}, {}]), {}, ["too_many_items"]),
        (envelope(total_pages=3), {}, ["pages_inconsistent"]),
        (envelope(total_pages=0, total_items=0, data=[{"a": 1}]), {}, ["items_without_pages"]),
        (envelope(data=[]), {}, ["empty_page"]),
        (envelope(data=[{"a": 1}, 5]), {}, ["item_not_object"]),
    ],
)
def test_each_rule(spark, body, kw, expected):
    assert reasons(spark, body, **kw) == expected


def test_repeated_delivery_lands_once_from_earliest_valid(spark):
    rows = [
        dict(body=envelope(data=[{"a": 1}, {"a": 2}]), t=10),
        dict(body=envelope(data=[{"a": 9}, {"a": 8}]), t=5),
        dict(body=envelope(size="bad"), t=1),  # invalid, ignored although earliest
    ]
    out = landing.landing_load(inbox(spark, rows)).orderBy("record_index").collect()
    assert [r["payload"] for r in out] == ['{"a":9}', '{"a":8}']
    assert [r["record_index"] for r in out] == [1, 2]
    assert out[0]["fetched_at"] == (T0 + datetime.timedelta(seconds=5)).replace(tzinfo=None)


def test_numbers_as_written_reach_the_hash(spark):
    import hashlib

    body = '{"page_number": 1, "page_size": 2, "total_pages": 1, "total_items": 1, "data": [{"z": 1.50, "a": "é"}]}'
    out = landing.landing_load(inbox(spark, [dict(body=body)])).first()
    assert out["payload"] == '{"a":"é","z":1.50}'
    assert out["record_hash"] == hashlib.sha256(out["payload"].encode()).hexdigest()
