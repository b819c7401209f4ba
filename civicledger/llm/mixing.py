"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a long row of slots, each filled with one block of words.  Slot ``i``
belongs to the source whose share of the cumulative weights holds the fractional
part of ``i`` times the golden ratio, so every stretch of the mix has the
sources in nearly their target proportion.  The n-th slot of a source takes the
n-th block of its documents in shuffled order, starting over at the end.  All
blocks of a source are equally long, and together as long as its target.

Ranks and running totals are computed within small chunks and then shifted by
the totals of earlier chunks: a source with a third of all rows is spread over
many tasks.  Texts are read to count their words and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
WEIGHTS = (5.0, 2.0, 1.0)
SHUFFLE_CHUNKS = 4096  # parts of a source's shuffled order: more than tasks, few enough to add up per source
SLOT_CHUNK = 2048
MOST_BLOCK_WORDS = 1024
LEAST_SLOTS = 200_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  A target stops at ``most`` times its source's
    size, and the excess is shared again by weight until none is above.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_names, targets = share * sum(sizes.values()), set(names), {}
    while open_names:
        level = left / sum(weight[name] for name in open_names)
        full = {name for name in open_names if weight[name] * level >= most * sizes[name]}
        if not full:
            return targets | {name: weight[name] * level for name in open_names}
        targets |= {name: most * sizes[name] for name in full}
        left -= sum(targets[name] for name in full)
        open_names -= full
    return targets


def running_total(rows: DataFrame, value: str, group: str, chunk: str, order: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all earlier rows of the group, by chunk and then ``order``."""
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(group, chunk)
        .agg(F.sum(value).alias("__sum"))
        .select(group, chunk, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    )
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("__within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(before, [group, chunk])
        .withColumn(name, F.col("__before") + F.col("__within"))
        .drop("__before", "__within")
    )


def slot_schedule(docs: DataFrame, targets: Sequence[float], block_words: int) -> DataFrame:
    """``number, turn, slot``: the source number of every slot of the mix and the slot's rank within that source.

    One more slot for each source closes the mix, so that the smallest sources get one too.
    """
    spark, total = docs.sparkSession, sum(targets) or 1.0
    bounds, below = [], 0.0
    for target in targets[:-1]:
        below += target / total
        bounds.append(below)
    n_slots = int(total // block_words)
    point = F.col("slot") * GOLDEN - F.floor(F.col("slot") * GOLDEN)
    source = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda bound: bound <= F.col("point")))
    slots = spark.range(n_slots).toDF("slot").withColumn("point", point).select("slot", source.alias("number"))
    closing = spark.range(len(targets)).select((F.col("id") + n_slots).alias("slot"), F.col("id").cast("int").alias("number"))
    chunked = slots.union(closing).select("*", F.floor(F.col("slot") / SLOT_CHUNK).alias("chunk"), F.lit(1).alias("one"))
    return running_total(chunked, "one", "number", "chunk", ["slot"], "turn").select("number", "turn", "slot")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The mix as pieces of documents, in slots.

    ``docs`` has ``doc_id, text, source``.  Every row of ``docs`` gives at least
    one row; a document of which nothing is taken has a null ``slot`` and
    ``length`` 0.  Repeated rows count each.  Source totals, one number for each
    source, are the only values that pass through the Spark driver.

    Returns ``row_key, doc_id, text_key, size, source_size, target, slot, start,
    length``; ``start`` counts words of the document, ``row_key`` tells repeated
    rows apart and ``text_key`` is a hash of the text.
    """
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_key")
    )
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    by_name = source_targets(sizes, weights, share, most)
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    targets = [float(by_name[name]) for name in names]
    block_words = max(1, min(MOST_BLOCK_WORDS, int(sum(targets)) // LEAST_SLOTS))
    schedule = slot_schedule(docs, targets, block_words)

    rows = [(i, name, sizes[name], target) for i, (name, target) in enumerate(zip(names, targets))]
    # Both broadcast tables have one row for each source, as the rows collected above do.
    sources = docs.sparkSession.createDataFrame(rows, "number int, name string, source_size long, target double")
    blocks = F.broadcast(sources.join(schedule.groupBy("number").agg(F.count("*").alias("n_blocks")), "number"))
    order = F.xxhash64("doc_id", "text_key")
    shuffled = sized.join(F.broadcast(sources.select("number", "name")), F.col("source").eqNullSafe(F.col("name"))).select(
        "number", "doc_id", "text_key", "size", order.alias("order"), F.pmod(order, F.lit(SHUFFLE_CHUNKS)).alias("chunk")
    )
    keyed = shuffled.withColumn(
        "row", F.row_number().over(Window.partitionBy("number", "chunk").orderBy("order", "doc_id", "text_key"))
    )
    placed = running_total(keyed, "size", "number", "chunk", ["row"], "position").join(blocks, "number")

    # The stream of a source repeats its documents; a document's words lie in it once per round.
    block = F.col("target") / F.col("n_blocks")
    taken_end = F.round("target").cast("long")
    rounds = placed.withColumn("round", F.explode(F.sequence(F.lit(0), F.ceil(F.lit(most)).cast("int") - 1)))
    from_word = F.col("position") + F.col("round") * F.col("source_size")
    spans = rounds.select("*", from_word.alias("from"), F.least(from_word + F.col("size"), taken_end).alias("to"))
    some = F.col("to") > F.col("from")

    def block_of(word: Column) -> Column:
        return F.least(F.floor(word / block), F.col("n_blocks") - 1)

    def first_word(turn: Column) -> Column:
        """The block that a word's number falls into has it, so a block starts at the next whole number."""
        return F.ceil(turn * block)

    pieces = spans.withColumn(
        "turn", F.explode_outer(F.when(some, F.sequence(block_of(F.col("from")), block_of(F.col("to") - 1))))
    )
    last = F.col("turn") == F.col("n_blocks") - 1
    start = F.greatest(F.col("from"), first_word(F.col("turn")))
    end = F.when(last, F.col("to")).otherwise(F.least(F.col("to"), first_word(F.col("turn") + 1)))
    return (
        pieces.filter(some | (F.col("round") == 0))
        .withColumn("start", start)
        .withColumn("length", F.when(some, F.greatest(end - F.col("start"), F.lit(0))).otherwise(F.lit(0)))
        .join(schedule, ["number", "turn"], "left")
        .select(
            F.struct("number", "chunk", "row").alias("row_key"),
            "doc_id",
            "text_key",
            "size",
            "source_size",
            "target",
            "slot",
            (F.col("start") - F.col("from")).alias("start"),
            F.col("length").cast("long").alias("length"),
        )
    )


def taken_words(mix: DataFrame) -> DataFrame:
    """One row per document of the mix: ``doc_id, text_key, size, source_size, target, taken``."""
    return (
        mix.groupBy("row_key", "doc_id", "text_key", "size", "source_size", "target")
        .agg(F.sum("length").alias("taken"))
        .drop("row_key")
    )


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each document as often as the mix takes it, to the nearest whole number, all columns kept."""
    taken = taken_words(mix_sources(docs, **options))
    copies = taken.groupBy("doc_id", "text_key").agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("__copies")
    )
    wanted = copies.filter("__copies > 0").toDF("__id", "__key", "__copies")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    return (
        docs.join(wanted, same)
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
