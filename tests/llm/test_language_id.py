import os

import pytest
from pyspark.sql import functions as F

from civicledger.llm.language_id import UNKNOWN, Profiles, identify_language, learn_profiles, letter_grams, most_frequent


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    profiles = learn_profiles(docs.filter("doc_id % 2 = 0"), sample_docs=100)
    predicted = identify_language(docs.filter("doc_id % 2 = 1"), profiles)
    share = predicted.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97


def test_distance_equals_a_plain_count():
    profiles = {lang: most_frequent(*letter_grams(text), 20).tolist() for lang, text in [("aa", "abc abd abe"), ("bb", "xyz xyx abc")]}
    top = most_frequent(*letter_grams("Abd! xyz"), 20).tolist()
    distance = {
        lang: sum(abs(p.index(g) - i) if g in p else 20 for i, g in enumerate(top)) for lang, p in profiles.items()
    }
    best = min(sorted(distance), key=distance.get)
    assert Profiles(profiles, 20).predict("Abd! xyz") == (best, pytest.approx(1 - distance[best] / (20 * len(top))))


def test_texts_without_letters_and_odd_rows(spark):
    rows = [(1, None, "en", "x"), (2, " 12 \n!?", None, "x"), (None, "Äb", "de", None), (3, "ab " * 40_000, "en", None), (3, "ab", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    profiles = learn_profiles(docs)
    got = identify_language(docs, profiles).collect()
    assert len(got) == 5
    for r in got:
        assert r.lang_pred == {1: UNKNOWN, 2: UNKNOWN, None: "de", 3: "en"}[r.doc_id] and 0 <= r.score <= 1


def test_marks_alone_are_no_letters():
    assert Profiles({"aa": most_frequent(*letter_grams("a\u0301b")).tolist()}).predict("\u0301 12 \u0302") == (UNKNOWN, 0.0)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert learn_profiles(empty) == {}
    assert identify_language(empty, {}).count() == 0
