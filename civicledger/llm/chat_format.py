"""Chat formatting with one training example for each assistant turn.

Every assistant turn becomes an example of its own: all turns before it are its
context, and only its text is trainable.  Together the examples grow with the
square of a conversation's turns, so they are made inside the task that holds
the conversation and are not shuffled.

Turns are marked ``<|role|>`` and ``<|end|>``.  Control strings inside a text,
ours and those of common chat templates, get a backslash after their first
character; where backslashes already stand there, one more is added, so the
escape can be undone exactly.  Roles are percent-encoded where they could be
taken for a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "<|end|>\n"
# Openings of control strings: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>; $1 first character, $2 backslashes.
CONTROL = r"([<\[])(\\*)(?=\||/?s>|/?SYS>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?SYS>|/?INST\])"
# Characters of a role that could be taken for a part of a mark or of a control string.
ROLE_CODES = {"%": "%25", "|": "%7C", "<": "%3C", "[": "%5B", "\n": "%0A"}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def escape_role(role: Column) -> Column:
    escaped = role
    for char, code in ROLE_CODES.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(code))
    return F.when(role == "end", "%65nd").otherwise(escaped)


def unescape_role(role: Column) -> Column:
    role = F.replace(role, F.lit("%65"), F.lit("e"))
    for char, code in reversed(ROLE_CODES.items()):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id, example, context, target, is_last``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns go by number (null
    first), then role and text; repeated rows stay repeated.  Null text or role
    counts as empty; a null ``conv_id`` is a conversation of its own.

    ``context`` holds all turns before the reply, up to the mark that opens it;
    ``target`` is the reply, the only trainable text.  Examples count from 0 in
    each conversation.  Where turns follow the last reply, one more row without
    a target holds the whole conversation.
    """
    role = F.coalesce("role", F.lit(""))
    said = F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("said"))

    def mark(turn: Column) -> Column:
        return F.concat(F.lit("<|"), escape_role(turn["role"]), F.lit("|>\n"))

    def placed(turn: Column, place: Column) -> Column:
        is_reply = turn["role"] == "assistant"
        return F.struct(
            place.alias("before"),
            F.when(is_reply, mark(turn)).otherwise(F.concat(mark(turn), turn["text"], F.lit(TURN_END))).alias("opening"),
            F.when(is_reply, turn["text"]).alias("target"),
        )

    ends = F.filter(
        F.transform("said", placed), lambda t: t["target"].isNotNull() | (t["before"] == F.size("said") - 1)
    )
    rendered = F.transform("said", lambda t: F.concat(mark(t), t["text"], F.lit(TURN_END)))
    return (
        conversations.select("conv_id", rendered.alias("rendered"), ends.alias("ends"))
        .select("conv_id", "rendered", F.size("ends").alias("n"), F.posexplode("ends").alias("example", "end"))
        .select(
            "conv_id",
            F.col("example").cast("long").alias("example"),
            F.concat(F.array_join(F.slice("rendered", 1, F.col("end.before")), ""), "end.opening").alias("context"),
            F.col("end.target").alias("target"),
            (F.col("example") == F.col("n") - 1).alias("is_last"),
        )
    )


def with_contexts(examples: DataFrame) -> DataFrame:
    """The examples to train on, those with a reply: ``conv_id, example, context, target``."""
    return examples.filter(F.col("target").isNotNull()).select("conv_id", "example", "context", "target")


def join_examples(examples: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, targets, n_examples, example_chars``.

    ``formatted`` is the whole formatted text, which the last example holds, and
    ``targets`` are the replies of all examples in order.  ``example_chars``
    counts the characters of all contexts and replies.
    """
    whole = F.concat("context", F.coalesce(F.concat("target", F.lit(TURN_END)), F.lit("")))
    parts = examples.select(
        "conv_id",
        "example",
        "target",
        F.when(F.col("is_last"), whole).alias("formatted"),
        (F.length("context") + F.coalesce(F.length("target"), F.lit(0))).alias("chars"),
    )
    return (
        parts.groupBy("conv_id")
        .agg(
            F.max("formatted").alias("formatted"),
            F.array_sort(F.collect_list(F.struct("example", "target"))).alias("parts"),
            F.count("target").alias("n_examples"),
            F.sum("chars").alias("example_chars"),
        )
        .select("conv_id", "formatted", F.array_compact(F.col("parts.target")).alias("targets"), "n_examples", "example_chars")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendering as an array of ``role, text``, with escapes undone."""
    parts = F.split(formatted, r"<\|end\|>\n", -1)
    turns = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape_role(F.regexp_extract(t, r"^<\|([^|]*)\|>\n", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"^<\|[^|]*\|>\n", "")).alias("text"),
        ),
    )


def round_trip_digests(examples: DataFrame) -> DataFrame:
    """What can be read back from the examples of each conversation: turns, trainable text and their digests."""
    read = join_examples(examples).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("targets", unescape), "").alias("loss"),
        F.length("formatted").alias("n"),
        "n_examples",
        "example_chars",
    )
    canonical = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(canonical, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("n").cast("long").alias("formatted_chars"),
        "n_examples",
        "example_chars",
    )
