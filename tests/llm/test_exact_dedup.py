import hashlib
import re

import pytest
from pyspark.sql import functions as F

from civicledger.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

ROWS = [
    (5, "a b c", "x"),
    (3, "ab\tc", "x"),
    (4, "a b\nc", "y"),
    (9, None, "y"),
    (8, "", "y"),
    (7, "\n", None),
    (2, "caf\u00e9\u00a0x", None),
    (1, "caf\u00e9 x", None),
    (6, "long " * 20_000, None),
    (None, "only one", None),
    (None, "ab c", None),
    (2, "caf\u00e9\u00a0x", None),
]


def expected():
    groups = {}
    for doc_id, text, _ in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", text or ""), []).append((doc_id, text or ""))
    out = []
    for plain, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))
        sha = hashlib.sha256(plain.encode()).hexdigest()
        out += [(i, keep[0], len(members), i == keep[0] and len(t) == len(keep[1]), sha) for i, t in members]
    return sorted(out, key=repr)


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(F.md5(text), 1, 0)])
def test_groups_equal_brute_force_even_when_all_hashes_collide(spark, content_hash):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keep_id string")
    got = sorted((tuple(r) for r in exact_duplicates(docs, content_hash).collect()), key=repr)
    assert got == expected()


def test_one_whole_row_stays_of_each_group(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keep_id string")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) == len({e[4] for e in expected()})
    assert {r.doc_id for r in rows} == {e[1] for e in expected()}


def test_ids_may_be_text(spark):
    docs = spark.createDataFrame([("b", "same"), ("a", "same"), (None, "same"), ("c", "sa me")], "doc_id string, text string")
    assert {r.keep_id for r in exact_duplicates(docs).collect()} == {"c"}
    assert [r.doc_id for r in drop_exact_duplicates(docs.filter("doc_id is null or doc_id <> 'c'")).collect()] == ["a"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0
