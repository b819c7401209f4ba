"""Question-log triage on a small conversation table made up for the test."""

from __future__ import annotations

from civicledger.operators.questions import question_classify

CASES = [
    (1, 0, "user", "Hello, good morning!", "greeting"),
    (1, 1, "user", "Which river is the longest?", "out_of_domain"),
    (1, 2, "user", "Valor dos CONTRATOS por fornecedor?", "answerable"),
    (1, 3, "assistant", "São 12.", None),
    (1, 4, "user", "e em 2024?", "answerable"),  # an earlier turn is in domain
    (1, 5, "user", "Obrigado", "greeting"),
    (1, 6, "user", "Quanto ganham os servidores?", "unsupported"),
    (2, 0, "user", None, "out_of_domain"),
    (2, 1, "user", "", "out_of_domain"),
    (3, 0, "user", " Há construções no município?", "answerable"),
    *[(3, i, "user", "outra coisa", "answerable" if i <= 6 else "out_of_domain") for i in range(1, 9)],
]


def test_categories_and_history(spark):
    df = spark.createDataFrame([c[:4] for c in CASES], "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["turn"]): r["category"] for r in question_classify(df).collect()}
    assert got == {(c[0], c[1]): c[4] for c in CASES if c[2] == "user"}
