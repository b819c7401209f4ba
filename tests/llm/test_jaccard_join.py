import random
import re

import numpy as np
import pytest

from civicledger.llm import jaccard_join
from civicledger.llm.components import connected_components
from civicledger.llm.jaccard_join import (
    PrefixChooser,
    can_be_similar,
    compared,
    least_common,
    parity_bits,
    similar_documents,
    spare,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(width, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute(rows, width, percent):
    """Sizes and components by comparing all pairs."""
    sets = [shingles(text, width) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc_id)
    smallest = {r: min((d for d in ids if d is not None), default=None) for r, ids in groups.items()}
    return sorted(((d, len(s), smallest[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def documents(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(4000)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for family in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 9, 20, 60, 200]))
        if family % 3 == 0:
            base = base + passage
        for _ in range(rng.choice([1, 2, 3, 12])):
            words = [rng.choice(vocabulary) if rng.random() < 0.012 else w for w in base]
            rows.append((rng.randrange(10**6), " ".join(words)))
    rows += [(-5, None), (-6, ""), (-7, " \n"), (None, "only these"), (7, "Only\tthese"), (8, "Only\tthese"), (8, "Only\tthese")]
    rows += [(None, "alone here without an id at all"), (9, "İ É x y"), (10, "İ é x y"), (11, "big " * 30_000)]
    return rows


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, width, percent):
    rows = documents(width)
    docs = spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, node string")
    found = similar_documents(docs, width, percent).select("doc_id", "n_shingles", "component_id")
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    assert got == brute(rows, width, percent)


def family(seed, size, edits, of_copies=0.3, n_words=150, rates=(0.005, 0.02, 0.04)):
    """Copies of one made-up original, a share of them ``of_copies``; ``edits`` are substitute, delete, insert."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(5000)]
    texts = [rng.choices(vocabulary, k=n_words)]
    for _ in range(size):
        base = texts[0] if rng.random() >= of_copies else rng.choice(texts)
        words = []
        rate = rng.choice(rates)
        for word in base:
            edit = rng.choice(edits) if rng.random() < rate else None
            words += [rng.choice(vocabulary)] if edit == "substitute" else [] if edit == "delete" else [word]
            words += [rng.choice(vocabulary)] if edit == "insert" else []
        texts.append(words)
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize("edits", [["substitute"], ["delete"], ["insert"], ["substitute", "delete", "insert"]])
def test_copies_that_grew_apart_equal_brute_force(spark, edits):
    rows = family(len(edits), 250, edits)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    expected = brute(rows, 4, 85)
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect()), key=repr) == expected
    assert 5 < len({component for _, _, component in expected}) < 200


def test_long_copies_that_grew_far_apart_are_not_compared_with_all_others(spark, monkeypatch):
    counts = []

    def counted(pairs, *args):
        counts.append(pairs.count())
        return compared(pairs, *args)

    monkeypatch.setattr(jaccard_join, "compared", counted)
    copies = family(4, 160, ["substitute"], of_copies=0, n_words=1000, rates=(0.005, 0.1))
    found = similar_documents(spark.createDataFrame(copies, "doc_id long, text string"), 5, 80)
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect()), key=repr) == brute(copies, 5, 80)
    assert sum(counts) < 5 * len(copies)


def test_texts_compared_grow_with_a_family_and_not_with_its_square(spark, monkeypatch):
    counts = []

    def counted(pairs, *args):
        counts[-1] += pairs.count()
        return compared(pairs, *args)

    monkeypatch.setattr(jaccard_join, "compared", counted)
    for size in (300, 1200):
        counts.append(0)
        copies = family(9, size, ["substitute"], of_copies=0)
        similar_documents(spark.createDataFrame(copies, "doc_id long, text string"), 4, 85).count()
    assert counts[1] < 5 * counts[0]


def test_similar_sets_share_what_their_prefixes_ask_for():
    rng = np.random.default_rng(3)
    frequent = np.arange(0, 3000, 7)
    for percent in (80, 85):
        chooser = PrefixChooser(frequent, rng.integers(8, 500, len(frequent)), percent)
        for _ in range(400):
            a = rng.choice(3000, rng.integers(1, 120), replace=False)
            b = np.union1d(a[rng.random(len(a)) > 0.08], rng.choice(3000, rng.integers(0, 6), replace=False))
            both = len(np.intersect1d(a, b))
            if not len(b) or 100 * both < percent * (len(a) + len(b) - both):
                continue
            chosen = []
            for s in (np.sort(a), np.sort(b)):
                noted = s[: len(s) - least_common(len(s), percent) + spare(len(s), percent)]
                chosen.append(chooser.choose(noted, len(s)))
            (first, need_a, _), (second, need_b, _) = chosen
            assert len(np.intersect1d(first, second)) >= min(need_a, need_b)


def test_parity_bits_rule_out_no_similar_pair(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(400):
        a = np.unique(rng.integers(-(2**62), 2**62, rng.integers(1, 900)))
        b = np.union1d(a[rng.random(len(a)) > rng.choice([0.05, 0.3])], rng.integers(-(2**62), 2**62, rng.integers(0, 20)))
        if len(b):
            both = len(np.intersect1d(a, b))
            similar = 100 * both >= 85 * (len(a) + len(b) - both)
            rows.append((len(a), parity_bits(a).tolist(), len(b), parity_bits(b).tolist(), similar))
    table = spark.createDataFrame(rows, "n long, x array<long>, m long, y array<long>, similar boolean")
    possible = can_be_similar(*(table[c] for c in ("n", "x", "m", "y")), 85)
    got = {(r[0], r[1]) for r in table.select("similar", possible).collect()}
    assert (True, False) not in got and {(True, True), (False, False)} <= got


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (98, 100), (100, 98)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(41)] + [(98, 98), (99, 98), (100, 98)]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
