import base64
import random
import re
import string
from collections import Counter

import pytest

from civicledger.llm.fertility import repeated_words, tokenizer_fertility

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_repeats(words, window=5):
    runs = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    seen = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(window)})


def basic(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        brute_repeats(words),
    )


PROSE = "The committee reviewed the bridge project in March and asked for a new estimate of its cost before summer."
TEXTS = [
    None,
    "",
    " \t\n",
    PROSE,
    PROSE + "\n" + PROSE + "\n\n" + PROSE,
    "Комитет рассмотрел проект моста в марте и попросил новую оценку стоимости до начала лета этого года.",
    "a\x1cb c d e # * $ | <>\r\x0b\x0cx\n x\nx\n x",
    "x9Qz7kV2 " + " ".join("".join(random.Random(i).choices("bcdfghjkQXZ0123456789", k=40)) for i in range(40)),
    " ".join(f"mangled{chr(0x1FA70 + i)}{chr(0x1FAE0)}" for i in range(40)),
    "word " * 30_000,
]


def test_measures_equal_brute_force(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, PROSE, None), (None, PROSE, None)]
    got = tokenizer_fertility(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = basic(TEXTS[3 if r.doc_id is None else r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in got if r.kept}
    assert {3, 5} <= kept and not kept & {7, 8}  # prose in two scripts stays, noise and byte fallback go


def random_words(letters, least, most, n=150):
    rng = random.Random(least)
    return " ".join("".join(rng.choices(letters, k=rng.randint(least, most))) for _ in range(n))


# Made up for the test: encoded random bytes and random letters.
NOISE = [
    base64.encodebytes(random.Random(1).randbytes(57 * 40)).decode(),
    random_words(string.ascii_letters + string.digits, 5, 12),
    random_words(string.ascii_lowercase, 3, 10),
    random_words(string.ascii_lowercase, 30, 50),
    random_words(string.ascii_uppercase, 4, 10),
]
CLEAN = [
    PROSE,
    "Komisja zapoznała się z projektem mostu w marcu i poprosiła o nowe oszacowanie kosztów przed początkiem lata.",
    "Ủy ban đã xem xét dự án xây cầu vào tháng ba và yêu cầu một bản ước tính chi phí mới trước mùa hè năm nay.",
    "Item 10 12.50 3 37.50 Item 11 8.20 10 82.00 Item 12 4.99 7 34.93 total 154.43 tax 29.34 sum 183.77",
]


def test_encoded_data_and_random_letters_go_and_clean_texts_stay(spark):
    docs = spark.createDataFrame(list(enumerate(NOISE + CLEAN)), "doc_id long, text string")
    got = tokenizer_fertility(docs).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if r.kept} == set(range(len(NOISE), len(NOISE + CLEAN)))


@pytest.mark.parametrize("seed", range(30))
def test_repeated_words_on_random_texts(seed):
    rng = random.Random(seed)
    words = [bytes([rng.choice(b"abc")]) for _ in range(rng.randrange(0, 60))]
    assert repeated_words(words) == brute_repeats(words)


def test_empty_table(spark):
    assert tokenizer_fertility(spark.createDataFrame([], "doc_id long, text string")).count() == 0
