"""Canonical record text: sorted keys, minimal escapes, numbers as written."""

from __future__ import annotations

import hashlib
import os

import pyarrow.parquet as pq

from civicledger.functions.canonical_json import canonical_items, canonical_text


def test_numbers_keep_their_written_form():
    assert canonical_text('{"b": 0.0, "a": 1.50, "c": [1e5, -0]}') == '{"a":1.50,"b":0.0,"c":[1e5,-0]}'


def test_nested_keys_sorted_and_non_ascii_kept():
    text = '{"z": {"é": "ação\\n\\"x\\"", "a": null}, "m": true}'
    assert canonical_text(text) == '{"m":true,"z":{"a":null,"é":"ação\\n\\"x\\""}}'


def test_items_of_an_envelope():
    body = '{"page_number": 1, "data": [{"b": 2, "a": 1}, {"x": "y"}]}'
    assert canonical_items(body) == ['{"a":1,"b":2}', '{"x":"y"}']
    assert canonical_items('{"data": "nope"}') is None
    assert canonical_items("not json") is None


def test_landed_payloads_are_already_canonical(sf001):
    table = pq.read_table(os.path.join(sf001, "raw_commitment.parquet"), columns=["payload", "record_hash"])
    for payload, digest in list(zip(table["payload"].to_pylist(), table["record_hash"].to_pylist()))[:300]:
        assert canonical_text(payload) == payload
        assert hashlib.sha256(payload.encode()).hexdigest() == digest
