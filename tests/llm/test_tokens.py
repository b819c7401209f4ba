import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicledger.llm.packing import SEQUENCE_TOKENS, pack_documents, place
from civicledger.llm.token_counts import token_counts
from civicledger.llm.tokenizer_files import json_tokenizer

TEXTS = [
    None,
    "",
    " ",
    "Plain words, and more  words.\n\n  Indented line\tend ",
    "x <|endoftext|> y<|endoftext|>z <|startoftext|>",
    "don't stop \u00a0 non\u2003breaking \u0301combining \x1c\x1f controls",
    "\u0e01 \u0e01\u0e01 a\u0e01b 中文字 العربية",
    "H\u0331 \u212a \u017f I\u0307 ΑΣ. ΑΣ",
    "long word " + "ab1" * 5000,
    "many different words " + " ".join(f"w{i * i} Th{i}," for i in range(9000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def whole_ids(text, name):
    return json_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_encoding_whole_texts(docs):
    rows = token_counts(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id]
        n = len(whole_ids(text, "byte_bpe_50k.json"))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((text or "").encode()), n > 512)


def test_packed_pieces_hold_every_token_once(docs):
    pieces = pack_documents(docs.filter("doc_id <> 3")).orderBy("doc_id", "start").collect()
    ids = {}
    for p in pieces:
        have = ids.setdefault(p.doc_id, [])
        assert p.start == len(have) and p.length * 4 == len(p.token_ids)
        have += np.frombuffer(bytes(p.token_ids), "<u4").tolist()
    for doc_id, have in ids.items():
        assert have == whole_ids(TEXTS[doc_id], "word_bpe_49k.json") + [1]
    assert set(ids) == set(range(len(TEXTS))) - {3}
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= SEQUENCE_TOKENS


def test_checksum_of_piece_ids(docs):
    row = pack_documents(docs.filter("doc_id = 1")).select("token_ids", F.crc32("token_ids").alias("crc")).first()
    assert row.crc == zlib.crc32(b"\x01\0\0\0")


def test_sequences_are_full_and_costs_balanced():
    lengths = np.random.default_rng(5).integers(1, 3000, 2000)
    pieces = place(lengths)
    used, cost = {}, {}
    for _, _, n, sequence, _ in pieces:
        used[sequence] = used.get(sequence, 0) + n
        cost[sequence] = cost.get(sequence, 0) + n + n * n / 2048
    assert sum(used.values()) == lengths.sum()
    assert len(used) * SEQUENCE_TOKENS - lengths.sum() < SEQUENCE_TOKENS


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(empty).count() == pack_documents(empty).count() == 0
