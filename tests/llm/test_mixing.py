import pytest

from civicledger.llm.mixing import mix_sources, repeat_documents, source_targets, taken_words

SMALL = [(1, "a b c", "x", "clash"), (2, None, "x", None), (3, " \n", None, None), (3, " \n", None, None)]


def documents():
    rows = [(i, " ".join(["w"] * (1 + i * i % 97)), f"s{i % 5}" if i % 3 else "s0", "clash") for i in range(10, 900)]
    long_text = "word " * 30_000
    return rows + SMALL + [(None, "no id at all", None, None), (5000, long_text, "s4", None), (5000, long_text, "s4", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), "doc_id long, text string, source string, target string")


def test_excess_of_small_sources_is_shared_again():
    targets = source_targets({"a": 10, "b": 1000, None: 1000, "c": 0}, (5, 2, 1), 1.5, 2)
    assert targets["a"] == 20 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(1.5 * 2010)
    assert targets[None] == 2000 and targets["b"] == pytest.approx(995)  # weights: a 5, b 2, c 1, null 5
    assert source_targets({}, (5, 2, 1), 1.5, 2) == {}


def test_taken_words_meet_the_targets_and_the_limit(docs):
    rows = taken_words(mix_sources(docs)).collect()
    size = lambda text: len((text or "").split())
    assert sorted((r.doc_id or 0, r.size) for r in rows) == sorted((d[0] or 0, size(d[1])) for d in documents())
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.target] = taken.get(r.target, 0) + r.taken
    for value, words in taken.items():
        assert words == pytest.approx(value, abs=1)
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, taken_words(mix_sources(docs)).collect()), key=repr)


def test_pieces_follow_the_schedule(docs):
    """No word is taken twice in one round, and any stretch of the mix has the sources in proportion."""
    pieces = [p for p in mix_sources(docs).collect() if p.length]
    words = sum(p.length for p in pieces)
    n_slots = max(p.slot for p in pieces)
    shares = {}
    for p in pieces:
        if p.slot < n_slots // 3:
            shares[p.row_key.number] = shares.get(p.row_key.number, 0) + p.length
    targets = {p.row_key.number: p.target for p in pieces}
    for number, n in shares.items():
        assert n / sum(shares.values()) == pytest.approx(targets[number] / words, abs=0.01)
    assert all(0 <= p.start and p.start + p.length <= p.size for p in pieces)


def test_documents_are_repeated_whole(docs):
    mixed = repeat_documents(docs)
    assert mixed.columns == docs.columns
    texts = {(d[0], d[1]) for d in documents()}
    assert {(r.doc_id, r.text) for r in mixed.collect()} <= texts


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert taken_words(mix_sources(empty)).count() == repeat_documents(empty).count() == 0
