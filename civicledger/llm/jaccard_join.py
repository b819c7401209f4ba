"""Joining documents by the Jaccard similarity of their word shingles.

Two sets that are similar enough share at least one element among the first few
of each in any common order (the prefix), and share at least ``k`` if both
prefixes are ``k - 1`` longer.  Rare shingles come first in the order, and each
document picks the ``k`` that costs least by the estimated number of candidates.
Every pair that shares enough is verified on the whole texts, so no link is lost.

Groups of thousands of near copies would still give all their pairs.  Therefore
every document is first compared with one leader for its shared shingles, and
those with much in common form the leader's family.  What two members have in
common lies either inside the leader or outside it.  What both have inside is
known from the comparison and is too little if one did not link to the leader and
the other is no smaller than it; so members are paired by the shingles that the
leader lacks, which copies of one original hardly share.  Those that do share some first
look for the closest such member, since one link is enough to join a group.  The exact join by
prefixes is left with documents of different families and with members smaller
than their leader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.llm.components import connected_components, written
from civicledger.llm.words import slices_by_bytes

BATCH_BYTES = 2_000_000
MOST_REQUIRED = 16  # largest number of shared prefix shingles asked for
VERIFY_COST = 250  # comparing two whole texts, in units of one index entry
FREQUENT = 4  # documents from which on a shingle's frequency is noted
MOST_FREQUENT_LISTED = 500_000  # of these shingles, so many at most are sent to the tasks; the others count as rare
FILTER_WORDS = 1 << 21  # 64-bit words (16 MB) of the filter that leaves out shingles found in one set only
MOST_BROADCAST = 500_000  # ids sent to every task instead of being joined by a shuffle
FAMILY_PERCENT = 10  # of the union in common with a leader, from which on a document belongs to its family
FAMILY_ROUNDS = 2  # times that members look for a closer one to link to before all that are left are paired
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; with fewer words than ``width``, all of them as one."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []  # bytes: A to Z and ASCII white space only
    if not words:
        return np.empty(0, np.int64)
    ids = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    size = min(width, len(ids))
    n = len(ids) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ ids[k : k + n]) * MULTIPLIERS[k % 4]
        out ^= out >> np.uint64(29)
    found = np.sort(out.view(np.int64))
    return found[np.append(True, found[1:] != found[:-1])]


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Four 64-bit words that tell for each of 256 classes of shingles whether the set holds an odd number of them.

    Two sets differ in at least as many shingles as these bits differ.
    """
    odd = np.bincount((shingles >> 7) & 255, minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def can_be_similar(n_a: Column, bits_a: Column, n_b: Column, bits_b: Column, percent: int) -> Column:
    """False for sets whose sizes and parity bits rule out ``percent`` of their union in common."""
    differ = sum(F.bit_count(bits_a[k].bitwiseXOR(bits_b[k])) for k in range(4))
    sizes_fit = 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)
    return sizes_fit & ((100 + percent) * differ <= (100 - percent) * (n_a + n_b))


def marked_classes(shingles: np.ndarray) -> np.ndarray:
    """Four 64-bit words that tell for each of 256 classes of shingles whether the set holds any of them."""
    marked = np.zeros(256, np.uint8)
    marked[(shingles >> 7) & 255] = 1
    return np.packbits(marked).view(np.int64)


def least_common(n: int, percent: int) -> int:
    """Elements that a set of ``n`` shares at least with any similar set."""
    return -(-percent * n // 100)


def spare(n: int, percent: int) -> int:
    """Further elements noted of a set of ``n``, so that frequent ones can give way to rarer ones."""
    return min(least_common(n, percent), n - least_common(n, percent) + 1)


class PrefixChooser:
    """Picks each document's prefix from its noted shingles, rare ones first."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray, percent: int):
        self.frequent, self.counts, self.percent = frequent, counts, percent

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.frequent, shingles), len(self.frequent) - 1)
        return np.where(self.frequent[at] == shingles, self.counts[at], 1)

    def choose(self, noted: np.ndarray, n: int) -> tuple[np.ndarray, int, float]:
        """The prefix, the number of shared elements it asks for, and how common the noted shingles are on average.

        Similar sets share at least ``common`` of their noted shingles, whichever of the two is smaller.
        """
        common = spare(least_common(n, self.percent), self.percent)
        weights = self.weights(noted)
        order = np.lexsort((noted, weights))
        entries = np.cumsum(weights[order])
        required = np.arange(1, min(common, MOST_REQUIRED) + 1)
        sizes = len(noted) - common + required
        cost = entries[sizes - 1] * (1 + VERIFY_COST / required)
        best = int(cost.argmin())
        return noted[order[: sizes[best]]], int(required[best]), float(np.log(weights).mean())


def shingle_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, text_key, node, n_shingles, bits, noted``: ``noted`` has the first shingles of each set, by hash.

    ``node`` is a 64-bit digest of the set (null for an empty one): documents with equal sets share it.
    """

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                sets = [shingle_set(text, width) for text in part.column("text").to_pylist()]
                nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets]
                noted = [s[: len(s) - least_common(len(s), percent) + spare(len(s), percent)] for s in sets]
                columns = [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array(nodes, pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([parity_bits(s) for s in sets], pa.list_(pa.int64())),
                    pa.array(noted, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "node", "n_shingles", "bits", "noted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        shingled, f"doc_id {id_type}, text_key long, node long, n_shingles long, bits array<bigint>, noted array<bigint>"
    )


class RepeatedShingles:
    """What is known of shingles noted for several sets: counts of the most frequent ones, and a filter for the rest.

    Both have a fixed size.  The filter has one bit for every so many hashes, so
    it never misses a repeated shingle; it lets a few others pass.
    """

    def __init__(self, sets: DataFrame):
        noted = sets.select(F.explode("noted").alias("shingle"))
        repeated = written(noted.groupBy("shingle").count().filter("count > 1"), "repeated-shingles")
        listed = repeated.filter(F.col("count") >= FREQUENT).orderBy(F.desc("count"), "shingle").limit(MOST_FREQUENT_LISTED)
        rows = listed.toArrow()
        order = np.argsort(rows.column("shingle").to_numpy())
        self.frequent = rows.column("shingle").to_numpy()[order].astype(np.int64)
        self.counts = rows.column("count").to_numpy()[order]
        word = F.shiftright("shingle", 6).bitwiseAND(F.lit(FILTER_WORDS - 1))
        bits = repeated.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))").alias("bits")).toArrow()
        self.filter = np.zeros(FILTER_WORDS, np.int64)
        self.filter[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()

    def may_repeat(self, shingles: np.ndarray) -> np.ndarray:
        return (self.filter[(shingles >> 6) & (FILTER_WORDS - 1)] >> (shingles & 63) & 1).astype(bool)


def prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, node, n, required, common``: one row for each shingle of each prefix that other sets may have.

    It is written at once, so that the driver need not keep what it sent to the tasks.
    """
    repeated = sets.sparkSession.sparkContext.broadcast(RepeatedShingles(sets))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = repeated.value
        chooser = PrefixChooser(known.frequent, known.counts, percent)
        for batch in batches:
            sizes = batch.column("n").to_pylist()
            noted = [np.asarray(x.values) for x in batch.column("noted")]
            chosen = [chooser.choose(x, n) for x, n in zip(noted, sizes)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node"),
                    batch.column("n"),
                    pa.array([c[0][known.may_repeat(c[0])] for c in chosen], pa.list_(pa.int64())),
                    pa.array([c[1] for c in chosen], pa.int32()),
                    pa.array([c[2] for c in chosen], pa.float32()),
                ],
                ["node", "n", "prefix", "required", "common"],
            )

    columns = "node long, n long, prefix array<bigint>, required int, common float"
    chosen = sets.select("node", "n", "noted").mapInArrow(prefixes, columns)
    index = written(chosen.select(F.explode("prefix").alias("shingle"), "node", "n", "required", "common"), "shingle-index")
    repeated.destroy()
    return index


def compared(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole texts have ``percent`` of their union in common.

    Adds both sizes (``n_a, n_b``), the number of common shingles (``inside``), those of ``a`` that ``b`` lacks
    (``outside``) and the classes of those of ``b`` that ``a`` lacks (``missing``).
    """
    keys = sets.select("node", "text_key")
    keyed = written(
        pairs.join(keys.toDF("a", "key_a"), "a").join(keys.toDF("b", "key_b"), "b").select("a", "b", "key_a", "key_b"),
        "pairs",
    )
    needed = keyed.select(F.explode(F.array("key_a", "key_b")).alias("key")).distinct()
    if needed.count() <= MOST_BROADCAST:
        needed = F.broadcast(needed)
    texts = docs.select(F.xxhash64("text").alias("key"), "text").join(needed, "key", "left_semi").dropDuplicates(["key"])
    names = ["a", "b", "n_a", "n_b", "inside", "outside", "missing"]
    types = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 2

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text_a", BATCH_BYTES):
                known: dict[int, np.ndarray] = {}
                found = []
                for a, b, text_a, text_b in zip(*[part.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b")]):
                    for node, text in ((a, text_a), (b, text_b)):
                        if node not in known:
                            known[node] = shingle_set(text, width)
                    outside = np.setdiff1d(known[a], known[b], assume_unique=True)
                    n_a, n_b, inside = len(known[a]), len(known[b]), len(known[a]) - len(outside)
                    if 100 * inside >= percent * (n_a + n_b - inside):
                        missing = marked_classes(np.setdiff1d(known[b], known[a], assume_unique=True))
                        found.append((a, b, n_a, n_b, inside, outside, missing))
                columns = [pa.array([row[k] for row in found], kind) for k, kind in enumerate(types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return (
        keyed.join(texts.toDF("key_a", "text_a"), "key_a")
        .join(texts.toDF("key_b", "text_b"), "key_b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(similar, "a long, b long, n_a long, n_b long, inside long, outside array<bigint>, missing array<bigint>")
    )


def enough(n_common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether sets of these sizes with ``n_common`` elements in common have ``percent`` of their union in common."""
    return (100 + percent) * n_common >= percent * (n_a + n_b)


def most_inside() -> Column:
    """The most that two members of a family, the second one's columns ending in ``_b``, can both have of their leader."""
    missing = sum(F.bit_count(F.col("missing")[k].bitwiseOR(F.col("missing_b")[k])) for k in range(4))
    return F.least("inside", "inside_b", F.col("leader_n") - missing)


def family_shingles(family_rows: DataFrame) -> DataFrame:
    """The shingles that a family's leader lacks and several of its members have, unless those are linked already.

    ``family_rows`` has ``node, n, component, family, leader_n, inside, outside, missing``.
    """
    rows = family_rows.withColumn("shingle", F.explode("outside")).drop("outside")
    several = rows.groupBy("family", "shingle").agg(F.count_distinct("component").alias("n")).filter("n > 1").drop("n")
    return rows.join(several, ["family", "shingle"], "left_semi")


def better_leaders(members: DataFrame) -> DataFrame:
    """``a, b``: all members of a family, and the leader that it should have had.

    A leader may itself be an edited copy.  Then most members share shingles that it lacks, and the one with the fewest
    other such shingles is closest to their original.  Families whose leader lacks nothing common are left out.
    """
    rows = members.select("family", "node", "inside", F.explode("outside").alias("shingle"))
    shares = rows.groupBy("family", "shingle").agg(F.count("*").alias("n_having"))
    sizes = members.groupBy("family").agg(F.count("*").alias("size")).filter("size > 2")
    elected = (
        rows.join(shares, ["family", "shingle"])
        .groupBy("family", "node", "inside")
        .agg(F.avg("n_having").alias("having"))
        .groupBy("family")
        .agg(F.max(F.struct("having", "inside", "node")).alias("best"))
        .join(sizes, "family")
        .filter("2 * best.having > size")
        .select("family", F.col("best.node").alias("b"))
    )
    everyone = members.select("family", F.col("node").alias("a")).union(elected.select("family", "family"))
    return everyone.join(elected, "family").filter("a <> b").groupBy("a").agg(F.max("b").alias("b"))


MEMBER = ("node", "n", "component", "inside", "missing")


def likely_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """``a, b, most``: pairs that can have enough in common, and the most they can have.

    ``pairs`` has a row for each shared shingle that the leader lacks, the second member's columns ending in ``_b``.
    """
    return (
        pairs.filter("component <> component_b")
        .groupBy(F.col("node").alias("a"), F.col("node_b").alias("b"))
        .agg((F.count("*") + F.first(most_inside())).alias("most"), F.first("n").alias("n"), F.first("n_b").alias("n_b"))
        .filter(enough(F.col("most"), F.col("n"), F.col("n_b"), percent))
        .select("a", "b", "most")
    )


def closest_members(family_rows: DataFrame, percent: int) -> DataFrame:
    """For each member another one to link to: of those with the same shingles, one that is close to the leader."""
    rows = family_shingles(family_rows)
    closest = rows.groupBy("family", "shingle").agg(F.max(F.struct("inside", *[c for c in MEMBER if c != "inside"])).alias("x"))
    closest = closest.select("family", "shingle", *[F.col(f"x.{c}").alias(f"{c}_b") for c in MEMBER])
    pairs = likely_pairs(rows.join(closest, ["family", "shingle"]), percent)
    return pairs.groupBy("a").agg(F.max(F.struct("most", "b"))["b"].alias("b"))


def candidates_within_families(family_rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of one family, but not yet linked, that have enough in common by shingles that their leader lacks."""
    shared = written(family_shingles(family_rows), "family-shingles")
    other = shared.select("family", "shingle", *[F.col(c).alias(f"{c}_b") for c in MEMBER])
    return likely_pairs(shared.join(other, ["family", "shingle"]).filter("node < node_b"), percent).select("a", "b")


def candidates_by_prefix(shared: DataFrame, family_rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that are not yet linked and share as many prefix shingles as they must.

    In the list of each shingle, the members of its largest family are compared with the others only.  Members smaller
    than their leader are compared with their own family as well, where what both share with the leader is enough.
    Parity bits rule out most pairs of texts that were made from one original but have grown apart.
    """
    known = family_rows.select(
        "node", "component", "family", "inside", "missing", "leader_n", (F.col("n") < F.col("leader_n")).alias("is_small")
    )
    grouped = (
        shared.join(sets.select("node", "bits"), "node")
        .join(known, "node", "left")
        .select(
            *["shingle", "node", "n", "required", "bits"],
            *[F.coalesce(name, "node").alias(name) for name in ("component", "family")],
            *["inside", "missing", "leader_n"],
            F.coalesce("is_small", F.lit(False)).alias("is_small"),
        )
    )
    lists = (
        grouped.groupBy("shingle", "family")
        .agg(F.count("*").alias("count"), F.bool_or("is_small").alias("any_small"))
        .groupBy("shingle")
        .agg(F.max(F.struct("count", "family"))["family"].alias("main"), F.count("*").alias("n"), F.bool_or("any_small").alias("any_small"))
        .filter("n > 1 or any_small")
        .select("shingle", "main")
    )
    seeks = F.col("is_small") | (F.col("family") != F.col("main"))
    mixed = written(grouped.join(lists, "shingle").withColumn("seeks", seeks).drop("main", "is_small"), "mixed-shingles")
    seeking = mixed.filter("seeks").drop("seeks")
    seeking = seeking.select("shingle", *[F.col(c).alias(f"{c}_b") for c in seeking.columns if c != "shingle"])
    # The leader has no row of its own in the family: it was compared with all members.
    both_members = F.col("inside").isNotNull() & F.col("inside_b").isNotNull()
    enough_inside = both_members & enough(most_inside(), F.col("n"), F.col("n_b"), percent)
    pairs = seeking.join(mixed, "shingle").filter(
        can_be_similar(F.col("n"), F.col("bits"), F.col("n_b"), F.col("bits_b"), percent)
        & F.expr("component <> component_b and (not seeks or node > node_b)")
        & ((F.col("family") != F.col("family_b")) | enough_inside)
    )
    return (
        pairs.groupBy(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))
        .agg(F.count("*").alias("n_shared"), F.min(F.least("required", "required_b")).alias("required"))
        .filter("n_shared >= required")
        .select("a", "b")
    )


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_key, n_shingles, component, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets of ``width``-word shingles have at
    least ``percent`` of their union in common; ``component_id`` is the smallest
    ``doc_id`` reachable by links.  Words lie between ASCII white space, with A to Z
    lower-cased.  Documents without words, null texts included, are linked with
    nothing and are their own component.  ``component`` is its key (null without
    words), ``text_key`` a hash of the text.  Repeated rows are linked like copies; a
    null ``doc_id`` is left out of the smallest.
    """
    table = written(shingle_table(docs, width, percent), "shingles")
    sets = written(
        table.filter("node is not null")
        .groupBy("node")
        .agg(
            F.first("n_shingles").alias("n"),
            F.min("text_key").alias("text_key"),
            *[F.first(c).alias(c) for c in ("bits", "noted")],
        ),
        "shingle-sets",
    )
    index = prefix_index(sets, percent)
    leaders = (
        index.groupBy("shingle")
        .agg(F.count("*").alias("n_nodes"), F.max(F.struct("common", "node"))["node"].alias("leader"))
        .filter("n_nodes > 1")
        .select("shingle", "leader")
    )
    shared = written(index.join(leaders, "shingle"), "shared-shingles")
    # Copies that have grown far apart share few prefix shingles; outside the family they would meet all its members.
    followed = (
        shared.filter("node <> leader")
        .groupBy("node", "leader", "required")
        .count()
        .filter("2 * count >= required")
        .groupBy("node")
        .agg(F.max(F.struct("count", "leader"))["leader"].alias("leader"))
        .select(F.col("node").alias("a"), F.col("leader").alias("b"))
    )
    names = ["node", "family", "n", "leader_n", "inside", "outside", "missing"]
    near = min(percent, FAMILY_PERCENT)
    first = written(compared(followed, sets, docs, width, near), "followers").toDF(*names)
    second = written(compared(better_leaders(first), sets, docs, width, near), "followers").toDF(*names)
    similar = first.union(second).filter(enough(F.col("inside"), F.col("n"), F.col("leader_n"), percent))
    links = similar.select(F.col("node").alias("a"), F.col("family").alias("b"))
    members = second.union(first.join(second, "node", "left_anti"))
    for more_rounds in reversed(range(1 + FAMILY_ROUNDS)):
        known = members.join(connected_components(links), "node", "left")
        family_rows = written(known.withColumn("component", F.coalesce("component", "node")), "families")
        if more_rounds:
            closest = closest_members(family_rows, percent)
            links = links.union(written(compared(closest, sets, docs, width, percent).select("a", "b"), "links"))
    candidates = candidates_by_prefix(shared, family_rows, sets, percent).union(candidates_within_families(family_rows, percent))
    rest = compared(candidates.distinct(), sets, docs, width, percent).select("a", "b")
    nodes = connected_components(links.union(written(rest, "links")))

    labelled = table.drop("noted", "bits").join(nodes, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    smallest = labelled.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = F.col("component").isNull()
    return labelled.join(smallest, "component", "left").withColumn(
        "component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    )


def drop_similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest ``doc_id``; all columns are kept.

    Documents without words all stay, and so do repeated rows of one that stays.
    """
    found = written(similar_documents(docs, width, percent), "similar-documents")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    one_each = found.filter("component is not null").groupBy("component").agg(F.min(key).alias("key"))
    kept = one_each.select("key.doc_id", "key.text_key").union(
        found.filter("component is null").select("doc_id", "text_key")
    )
    wanted = kept.toDF("__id", "__key")
    same_text = F.xxhash64("text") == F.col("__key")
    return docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("__id")) & same_text, "left_semi")
