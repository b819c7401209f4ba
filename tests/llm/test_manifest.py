import hashlib

import pytest
from pyspark.sql import functions as F

from civicledger.llm.manifest import build_manifest, document_digest, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes, place):
    """The root over ``nodes``, and what lies beside the path from ``place``."""
    beside = []
    while len(nodes) > 1:
        start = place - place % 3
        beside += [n for i, n in enumerate(nodes[start : start + 3], start) if i != place]
        nodes, place = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], place // 3
    return nodes[0], beside


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {
        s: [leaf(r) for r in sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))] for s in sources
    }
    subroots = [climb(trees[s], 0)[0] for s in sources]
    out = []
    for i, s in enumerate(sources):
        root, over = climb(subroots, i)
        for place, own in enumerate(trees[s]):
            out.append((own, subroots[i], root, digest(*climb(trees[s], place)[1], *over)))
    return sorted(out)


def rows_of(sizes):
    ids = iter(range(1, 10_000))
    return [(next(ids) * 7 % 1009, s, "en", 3, f"téxt\n{s} {i}") for s, n in sizes.items() for i in range(n)]


ODD = [
    (5, "b", None, None, None),
    (5, "b", None, None, None),
    (5, "b", None, None, "other text of the same id"),
    (None, "b", "en", 0, ""),
    (2, None, "en", 1, "1:a"),
    (3, "é", "", 1, "long " * 50_000),
]


@pytest.mark.parametrize(
    "rows",
    [rows_of({"b": 1, None: 2, "a": 3, "Z": 4, "é": 10, "\U0001f600": 29}), rows_of({"only": 28}), rows_of({"one": 1}), ODD],
    ids=["many sources", "one source", "one document", "odd rows"],
)
def test_roots_and_proofs_equal_a_plain_loop(spark, rows):
    docs = spark.createDataFrame([(*r, "clashing name") for r in rows], SCHEMA)
    got = verify_documents(build_manifest(docs)).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_documents_fold_to_another_root(spark):
    rows = rows_of({"a": 5, "b": 9})
    docs = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    received = document_digest(text=F.when(F.col("doc_id") > 500, F.translate("text", "\n", "")).otherwise(F.col("text")))
    got = verify_documents(build_manifest(docs, received)).collect()
    assert {r.doc_id for r in got if r.verified} == {r[0] for r in rows if r[0] <= 500}
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)


def test_empty_table(spark):
    manifest = build_manifest(spark.createDataFrame([], SCHEMA))
    assert manifest.root is None
    assert verify_documents(manifest).count() == 0
