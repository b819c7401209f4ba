"""Finding secrets with a trigram index in front of the patterns.

A text can match a pattern only if it holds the trigrams of the pattern's fixed
strings.  From every pattern a Boolean trigram query is derived: one of several
strings, all trigrams of it.  The index lists the texts that hold each trigram;
intersecting its lists gives the candidates of a rule, and only those are
matched.  A rule without a fixed string of three characters is matched everywhere.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` finds it, ``least`` characters must be in its capture ``group`` (0: all of it)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
# Published forms of keys and tokens.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

MOST_STRINGS = 64


def fixed_strings(pattern: str) -> set[str]:
    """Lower-case strings of which every match holds at least one; empty if no such string has three characters.

    Uses Python's own reading of the pattern.  Parts that stand for a few strings
    are multiplied out; anything else ends the current string.  Of the strings
    found along the pattern, the set with the longest shortest string is best.
    """
    found: list[set[str]] = []

    def texts(part) -> set[str] | None:
        """All strings that the part stands for, or None if there are too many to list."""
        name, value = str(part[0]), part[1]
        if name == "LITERAL":
            return {chr(value).lower()}
        if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            return {chr(code).lower() for _, code in value}
        if name == "SUBPATTERN":
            return joined(value[-1])
        if name == "BRANCH":
            options = [joined(option) for option in value[1]]
            return None if None in options else set().union(*options)
        if name == "MAX_REPEAT" and value[:2] == (0, 1):
            once = joined(value[2])
            return None if once is None else once | {""}
        return None

    def joined(parts) -> set[str] | None:
        out = {""}
        for part in parts:
            more = texts(part)
            if more is None or len(out) * len(more) > MOST_STRINGS:
                return None
            out = {a + b for a in out for b in more}
        return out

    current = {""}
    for part in re._parser.parse(pattern):
        more = None if str(part[0]) == "MAX_REPEAT" else texts(part)
        if more is None or len(current) * len(more) > MOST_STRINGS:
            found.append(current)
            current = {""} if more is None else more
        else:
            current = {a + b for a in current for b in more}
    best = max([*found, current], key=lambda strings: min(map(len, strings)))
    return best if min(map(len, best)) >= 3 else set()


def trigrams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``text_key, kinds``: the rules, among those with fixed strings, that each text may match.

    ``texts`` has ``text_key, text``.  The index holds the trigrams that the
    rules ask for; its lists are intersected by counting, per text and string,
    how many of the string's trigrams list the text.
    """
    wanted = [
        (rule.kind, string, gram) for rule in rules for string in fixed_strings(rule.pattern) for gram in trigrams(string)
    ]
    grams = sorted({gram for _, _, gram in wanted})
    lower = F.lower("text")
    present = F.array_compact(F.array(*[F.when(F.contains(F.col("lower"), F.lit(g)), F.lit(g)) for g in grams]))
    index = texts.select("text_key", lower.alias("lower")).select("text_key", F.explode(present).alias("gram"))
    needs: dict[tuple[str, str], int] = {}
    for kind, string, _ in wanted:
        needs[kind, string] = needs.get((kind, string), 0) + 1
    queries = texts.sparkSession.createDataFrame(
        [(gram, kind, string, needs[kind, string]) for kind, string, gram in wanted],
        "gram string, kind string, string string, needed int",
    )
    return (
        index.distinct()
        .join(F.broadcast(queries), "gram")  # as small as the rules
        .groupBy("text_key", "kind", "string", "needed")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") == F.col("needed"))
        .groupBy("text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def matches(text: Column, rule: Rule, number: int) -> Column:
    """Spans of a rule in a text, leftmost first, as an array of ``start, number, kind, end``.

    What lies between the matches and the matches themselves alternate, so
    their lengths give the positions.
    """
    between = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    captured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(between.alias("between"), found.alias("found"), captured.alias("captured"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        good = F.length(part["captured"]) >= rule.least
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(parts, nothing, add)["spans"]


SPANS = "array<struct<start: int, number: int, kind: string, end: int>>"


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs`` (``doc_id``, ``text``).

    ``spans`` is sorted by start and then by the order of ``rules``; positions
    count characters from 0, the end excluded.  Matches of one rule do not
    overlap, those of different rules may.  A null text has no spans; other
    columns are ignored and repeated rows scanned each.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.md5("text"))
    indexed = [rule for rule in rules if fixed_strings(rule.pattern)]
    if indexed:
        listed = candidates(texts, indexed)
        texts = texts.join(listed, "text_key", "left")
    none = F.array().cast(SPANS)
    spans = [
        F.when(F.array_contains("kinds", rule.kind), matches(F.col("text"), rule, i)).otherwise(none)
        if rule in indexed
        else matches(F.col("text"), rule, i)
        for i, rule in enumerate(rules)
    ]
    return texts.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` for each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
