"""Repair of conversations whose turns were lost, cut, repeated or mislabelled.

A chat model learns from turns that alternate: an optional system turn, then
pairs of user and assistant.  For each conversation the cheapest edits that
give this form are found, and written down as one letter each, so that a
repair can be audited and repeated:

====== ================================================= ====
letter edit                                              cost
====== ================================================= ====
``K``  keep the turn                                     0
``R``  give it the role ``user`` or ``assistant``        1
``D``  delete it (always for blank or repeated turns)    2
``I``  insert an empty user or assistant turn            5
====== ================================================= ====

A turn that stays although its text breaks off costs 5 more.  Of equally cheap
repairs the first in alphabetical order is taken.

Spark orders the turns, finds their faults and deals whole conversations to
tasks, which read them as a stream: first only roles and faults, to find the edits, then
the texts, to digest the repaired conversation.  No text waits in memory for the
end of its conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger.llm.components import written
from civicledger.llm.edit_paths import EditPaths

DELETE, REROLE, INSERT, BROKEN_OFF = 2, 1, 5, 5
ROLES = {"u": "user", "a": "assistant"}

# State of a conversation by the initials so far, and the state that each further initial leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
COMPLETE = (START, AFTER_ASSISTANT)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def next_role(state: int) -> str:
    """The initial of the one role, user or assistant, that may follow."""
    return "a" if state == AFTER_USER else "u"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns numbered within their conversation, each with its first fault, if any."""
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    conversation = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "content").orderBy("place")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(end == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    return (
        rows.withColumn("place", F.row_number().over(conversation))
        .withColumn("pair", F.concat(F.lag(initial).over(conversation), initial))
        .withColumn("content", F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256))
        .withColumn("fault", fault)
        .drop("content")
    )


def cheapest_edits(turns: Iterator[tuple[str, str | None]], paths: EditPaths | None = None) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of ``turns``, given as (initial of the role, fault)."""
    paths = paths or EditPaths()

    def best_of(offers: list[tuple[int, int, str]]) -> tuple[int, int]:
        lowest = min(cost for cost, _, _ in offers)
        best, *others = [paths.extend(path, edit) for cost, path, edit in offers if cost == lowest]
        for other in others:
            if paths.before(other, best):
                best = other
        return lowest, best

    def with_inserts(found: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        """Also reach states by inserting a turn, from the cheapest state on, so that each is final when it is used."""
        waiting, final = dict(found), {}
        while waiting:
            state = min(waiting, key=lambda s: waiting[s][0])
            cost, path = final[state] = waiting.pop(state)
            reached = NEXT[state][next_role(state)]
            if reached not in final:
                known = waiting.get(reached)
                if known is None or cost + INSERT <= known[0]:
                    new = paths.extend(path, "I")
                    if known is None or cost + INSERT < known[0] or paths.before(new, known[1]):
                        waiting[reached] = cost + INSERT, new
        return final

    states = with_inserts({START: (0, 0)})
    for initial, fault in turns:
        offers: dict[int, list[tuple[int, int, str]]] = {}
        for state, (cost, path) in states.items():
            offers.setdefault(state, []).append((cost + DELETE, path, "D"))
            if fault in ("blank", "duplicate"):
                continue
            stays = cost + (BROKEN_OFF if fault == "truncated" else 0)
            if initial in NEXT[state]:
                offers.setdefault(NEXT[state][initial], []).append((stays, path, "K"))
            offers.setdefault(NEXT[state][next_role(state)], []).append((stays + REROLE, path, "R"))
        states = with_inserts({state: best_of(found) for state, found in offers.items()})
    ends = [states[state] for state in COMPLETE if state in states]
    cost, best = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or other_cost == cost and paths.before(other, best):
            cost, best = other_cost, other
    return cost, paths.text(best)


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits ``audit`` of ``turns``."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[next_role(state)]
        state = NEXT[state][role[0]]
        yield role, text


def per_conversation(
    batches: Iterator[pa.RecordBatch], values: Callable[[Iterator[tuple]], tuple], columns: dict[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    """``values`` of each conversation's rows, read one batch at a time; the first column is the conversation's id."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema({"conv_id": first.schema.field(0).type, **columns})
    rows = (row for batch in chain([first], batches) for row in zip(*[column.to_pylist() for column in batch.columns]))
    done = ((conv_id, *values(row[1:] for row in turns)) for conv_id, turns in groupby(rows, key=lambda row: row[0]))
    while some := list(islice(done, 1_000)):
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*some), schema)], schema=schema)


def edits_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edits(rows: Iterator[tuple]) -> tuple[int, str]:
        return cheapest_edits((role, fault) for _, role, fault in rows)

    return per_conversation(batches, edits, {"cost": pa.int64(), "audit": pa.string()})


def digests_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(rows: Iterator[tuple]) -> tuple[str]:
        """The first row brings the edits, the others the turns."""
        _, audit, _ = next(rows)
        found, before = hashlib.sha256(), ""
        for role, text in repaired_turns(audit, ((role, text) for _, role, text in rows)):
            found.update(f"{before}{role}:{text}".encode("utf-8", "surrogatepass"))
            before = "\n"
        return (found.hexdigest(),)

    return per_conversation(batches, digest, {"repaired_sha256": pa.string()})


def by_conversation(rows: DataFrame) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")


def count_where(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired text.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns go by ``turn`` (nulls
    first), then role and text.  A null role or text counts as one space, so such a text is blank and such a role
    has to change.  A turn is a duplicate if its role and text appeared earlier in the conversation.
    An empty table gives no rows.

    Returns ``conv_id, gaps`` (turn numbers missing in between), ``blank, duplicate, truncated`` (turns with
    that fault), ``illegal`` (neighbours whose roles may not follow each other), ``cost, audit, repaired_sha256``.
    """
    ordered = written(ordered_turns(turns), "turns")
    id_type = ordered.schema["conv_id"].dataType.simpleString()
    counts = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count_where(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count_where(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
    )
    roles = ordered.select("conv_id", "place", F.substring("role", 1, 1).alias("role"), "fault")
    edits = written(
        by_conversation(roles).mapInArrow(edits_of_batches, f"conv_id {id_type}, cost long, audit string"), "edits"
    )
    texts = ordered.select("conv_id", "place", "role", "text").union(
        edits.select("conv_id", F.lit(0), "audit", F.lit(None).cast("string"))
    )
    digests = by_conversation(texts).mapInArrow(digests_of_batches, f"conv_id {id_type}, repaired_sha256 string")
    return (
        counts.alias("counts")
        .join(edits.alias("edits"), F.expr("counts.conv_id <=> edits.conv_id"))
        .join(digests.alias("digests"), F.expr("counts.conv_id <=> digests.conv_id"))
        .select("counts.*", "cost", "audit", "repaired_sha256")
    )
