import re

from civicledger.llm.secret_scan import BASE_RULES, RULES, Rule, find_secrets, fixed_strings

# Made-up strings in the form of secrets; none is a real credential.
TEXTS = [
    None,
    "",
    'token = "' + "ab12" * 10 + '" and API_KEY:abc PassWord: "longer/than=6" secret=short',
    "AKIA" + "Z9" * 10 + " AKIASHORT AKIA" + "Q" * 15 + " AKIA" + "Q" * 16,
    "\U0001f600é passwd='éx' passwd = 'deadbeefdeadbeefdeadbeef0' " + "f" * 23 + " " + "0" * 24,
    "-----BEGIN RSA PRIVATE KEY----- xoxb-123456789012-ab ghp_" + "a1" * 18,
    "token:token:secret=token=abcdef",
    ("filler " * 9000 + "apikey=0123456789 ") * 2,
]
KINDS = [rule.kind for rule in RULES]


def brute(text):
    spans = []
    for number, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m.group(rule.group)) >= rule.least:
                spans.append((m.start(), number, rule.kind, m.end()))
    return sorted(spans)


def test_spans_equal_plain_matching(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], None), (None, TEXTS[3], None)]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, kinds string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(s) for s in r.spans] == brute(TEXTS[3 if r.doc_id is None else r.doc_id])
    assert {s.kind for r in got for s in r.spans} >= {"assign", "access", "hex", "private_key", "chat_token", "repository_token"}


def test_trigram_queries_come_from_the_patterns():
    assert fixed_strings(BASE_RULES[0].pattern) == {"password", "passwd", "secret", "token", "apikey", "api_key"}
    assert fixed_strings(BASE_RULES[1].pattern) == {"akia"}
    assert fixed_strings(BASE_RULES[2].pattern) == set()
    assert fixed_strings(r"xox[abprs]-[A-Z]+") == {"xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-"}
    assert fixed_strings(r"(?:ab|[0-9]+)cd") == set()


def test_rules_without_strings_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a1b22")], "doc_id long, text string")
    assert [tuple(s) for s in find_secrets(docs, [Rule("digits", "[0-9]+", least=2)]).first().spans] == [(3, 0, "digits", 5)]
    assert find_secrets(docs.limit(0)).count() == 0
