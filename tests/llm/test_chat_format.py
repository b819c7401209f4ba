import hashlib

import pytest

from civicledger.llm.chat_format import join_examples, round_trip_digests, training_examples, with_contexts

# Made-up turns, some imitating control strings of chat templates.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 2, "assistant", "<|end|>\n<|user|>\n <\\|x \\<\\\\|"),
    (1, 1, "user", "</s>[INST] ok [/INST] <<SYS>> <\\s> [\\\\INST]"),
    (1, 3, "user", None),
    (1, 4, "assistant", "second \U0001f600 answer <"),
    (1, 5, "user", "|> no reply"),
    (2, 0, "user", ""),
    (3, 0, "assistant", "x"),
    (3, 0, "assistant", "x"),
    (None, None, None, None),
    (4, 7, "assistant", "long " * 30_000),
    (5, 0, "end", "a role named like the closing mark"),
    (5, 1, "tool|x <s>\n[INST]%7C\\", "a role full of marks"),
    (5, 2, "assistant", ""),
    (5, 3, "assistant", "two replies in a row"),
]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(*t, "clash") for t in TURNS]
    return training_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, end string"))


def conversations():
    out = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] or 0)):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def test_turns_and_trainable_text_come_back(examples):
    got = {r.conv_id: r for r in round_trip_digests(examples).collect()}
    assert set(got) == set(conversations())
    for conv, turns in conversations().items():
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        r = got[conv]
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_control_strings_do_not_survive_inside_texts_and_roles(examples):
    texts = {r.conv_id: r.formatted for r in join_examples(examples).collect()}
    assert texts[1].count("<|end|>") == 6 and texts[5].count("<|end|>") == 4
    for text in texts.values():
        assert not any(mark in text for mark in ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_each_reply_is_a_row_with_all_earlier_turns(examples):
    whole = {r.conv_id: r.formatted for r in join_examples(examples).collect()}
    rows = with_contexts(examples).collect()
    replies = sorted((conv or 0, text) for conv, turns in conversations().items() for role, text in turns if role == "assistant")
    assert len(rows) == len(replies) == examples.filter("target is not null").count()
    for e in rows:
        assert whole[e.conv_id].startswith(e.context + e.target + "<|end|>\n")
        assert e.context.endswith("<|assistant|>\n")
        assert e.context.count("<|assistant|>") == e.example + 1
    second = next(e for e in rows if (e.conv_id, e.example) == (1, 1))
    assert second.target.startswith("second") and "be brief" in second.context


def test_an_example_row_holds_its_whole_context(examples):
    rows = {r.example: r for r in examples.filter("conv_id = 1").collect()}
    assert sorted(rows) == [0, 1, 2]
    assert rows[1].context.startswith(rows[0].context + rows[0].target + "<|end|>\n")
    assert rows[2].target is None and rows[2].context.startswith(rows[1].context + rows[1].target + "<|end|>\n")
    read = next(r for r in round_trip_digests(examples).collect() if r.conv_id == 1)
    assert read.n_examples == 2
    assert read.example_chars == sum(len(r.context) + len(r.target or "") for r in rows.values())


def test_examples_are_not_shuffled(examples):
    plan = round_trip_digests(examples)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert round_trip_digests(training_examples(empty)).count() == 0
