"""Dataset manifest: a hash tree over all documents, with a proof for each.

Publishing the root of the tree fixes the content of the whole dataset.  Who
holds one document and its proof (the digests beside its path to the root) can
show that it belongs to that dataset, and a changed document shows at once.

Every source has a tree of its own, whose root is a leaf of the tree above
them.  The levels are built bottom-up by grouped aggregations and stored as
one row per node that names its parent.  A recursive query then climbs from
all documents at once, one level a step: it keeps the digests beside the path
and folds the digest of the document as it was received.  The number of steps
grows with the logarithm of the largest source.

No source meets in one task: documents are numbered by a distributed sort, and
levels are grouped by runs of three neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.llm.components import written
from civicledger.operators.ranking import global_row_number

RUN = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

CLIMB = """
WITH RECURSIVE climb (leaf, step, node, place, folded, beside) MAX RECURSION LEVEL 200 AS (
    SELECT leaf, 0, parent, place, received, CAST(NULL AS ARRAY<BINARY>) FROM {leaves}
    UNION ALL
    SELECT leaf, step + 1, above.parent, above.place,
        unhex(sha2(concat_ws('', transform(
            children, (child, i) -> lower(hex(if(i = climb.place, folded, child)))
        )), 256)),
        filter(children, (child, i) -> i <> climb.place)
    FROM climb JOIN {nodes} AS above ON climb.node = above.node
)
SELECT leaf, step, if(node IS NULL, folded, NULL) AS folded_root, beside FROM climb LIMIT ALL
"""


def field(value: Column) -> Column:
    """``-`` for null, else the number of bytes, a colon and the value, so that fields cannot run into each other."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def document_digest(**changed: Column) -> Column:
    """SHA-256 over the columns of a document; ``changed`` gives other values for some of them."""
    return F.unhex(F.sha2(F.concat(*[field(changed.get(name, F.col(name))) for name in LEAF_COLUMNS]), 256))


def digest_text(digest: str | Column) -> Column:
    return F.lower(F.hex(digest))


@dataclass
class Manifest:
    """A built tree.

    ``leaves``: ``leaf`` (position in the dataset), ``doc_id``, ``digest``, ``received``, ``tree``, ``parent``, ``place``;
    ``nodes``: ``node``, ``parent``, ``place`` (among the parent's children), ``children`` (their digests);
    ``subroots``: ``tree``, ``subroot``; ``root``: the digest of the whole dataset, null for an empty one.
    """

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: bytes | None


def node_number(level: int, tree: Column, index: Column) -> Column:
    """Trees start at the position of their first leaf and never grow wider upwards, so this is unique."""
    return (tree + index) * 64 + level


def with_parent(nodes: DataFrame, level: int) -> DataFrame:
    """Link each node to the next level of its tree, and a tree's root to ``above`` and ``above_place``."""
    is_root = F.col("width") == 1
    return nodes.withColumns(
        {
            "parent": F.when(is_root, F.col("above")).otherwise(
                node_number(level + 1, F.col("tree"), F.expr(f"index div {RUN}"))
            ),
            "place": F.when(is_root, F.col("above_place")).otherwise(F.expr(f"int(index % {RUN})")),
        }
    )


def build_levels(leaves: DataFrame, widest: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``leaves`` (``tree, width, index, above, above_place, digest``), and each tree's root digest."""
    level, below, stored, roots = 0, leaves, [], [leaves]
    while widest > 1:
        level, widest = level + 1, -(-widest // RUN)
        runs = (
            below.filter("width > 1")
            .groupBy("tree", "width", "above", "above_place", F.expr(f"index div {RUN}").alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("index", "digest")))["digest"].alias("children"))
            .select(
                "tree",
                F.expr(f"(width + {RUN - 1}) div {RUN}").alias("width"),
                F.col("run").alias("index"),
                "above",
                "above_place",
                "children",
                F.unhex(F.sha2(F.concat_ws("", F.transform("children", digest_text)), 256)).alias("digest"),
                node_number(level, F.col("tree"), F.col("run")).alias("node"),
            )
        )
        below = written(with_parent(runs, level), "manifest")
        stored.append(below)
        roots.append(below)
    subroots = [part.filter("width = 1").select("tree", F.col("digest").alias("subroot")) for part in roots]
    return stored, reduce(DataFrame.union, subroots)


def build_manifest(docs: DataFrame, received: Column | None = None) -> Manifest:
    """Build the tree over ``docs`` (``doc_id, source, lang, n_chars, text``; other columns are ignored).

    ``received`` is the digest of each document as it arrived somewhere; by default the original one.
    Within a source, documents ascend by ``doc_id`` (nulls first, then by digest, so repeated rows keep
    any order).  A null source is a source.
    """
    digest = document_digest()
    rows = docs.select("doc_id", "source", digest.alias("digest"), (digest if received is None else received).alias("received"))
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest"), F.col("received")]
    numbered = written(global_row_number(rows, order, "leaf"), "manifest")
    sources = numbered.groupBy("source").agg(F.min("leaf").alias("tree"), F.count("*").alias("width"))
    sources = written(global_row_number(sources, [F.col("tree")], "ordinal"), "manifest")
    count, widest, total = sources.agg(F.count("*"), F.max("width"), F.sum("width")).first()
    top = F.lit((total or 0) + 1)
    ordinal = F.col("ordinal") - 1
    above = node_number(1, top, F.floor(ordinal / RUN)) if count > 1 else F.lit(None).cast("long")
    trees = sources.select(
        F.col("source").alias("of"), "tree", "width", above.alias("above"), (ordinal % RUN).cast("int").alias("above_place")
    )
    leaves = numbered.join(trees, F.col("source").eqNullSafe(F.col("of"))).withColumn("index", F.col("leaf") - F.col("tree"))
    leaves = written(with_parent(leaves, 0).drop("of", "source"), "manifest")
    lower, subroots = build_levels(leaves, widest or 0)
    subroots = written(subroots, "manifest")
    over_sources = subroots.join(sources.select("tree", "ordinal"), "tree").select(
        top.alias("tree"),
        F.lit(count).alias("width"),
        ordinal.alias("index"),
        F.lit(None).cast("long").alias("above"),
        F.lit(None).cast("int").alias("above_place"),
        F.col("subroot").alias("digest"),
    )
    upper, root = build_levels(over_sources, count)
    nodes = [level.select("node", "parent", "place", "children") for level in lower + upper]
    none = leaves.limit(0).select(F.col("leaf").alias("node"), "parent", "place", F.array("digest").alias("children"))
    root = root.first()
    return Manifest(leaves, reduce(DataFrame.union, nodes, none), subroots, root and bytes(root.subroot))


def verify_documents(manifest: Manifest) -> DataFrame:
    """Every document's proof, and whether its received digest leads to the root.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: digests as lower-case hex text,
    the proof as the SHA-256 of all digests beside the path, from the lowest level up.
    An empty table gives no rows.
    """
    climbed = manifest.leaves.sparkSession.sql(CLIMB, leaves=manifest.leaves, nodes=manifest.nodes)
    beside = F.flatten(F.array_sort(F.collect_list(F.struct("step", F.coalesce("beside", F.array()).alias("beside"))))["beside"])
    proofs = climbed.groupBy("leaf").agg(
        F.sha2(F.concat_ws("", F.transform(beside, digest_text)), 256).alias("proof_sha256"),
        F.max("folded_root").alias("folded_root"),
    )
    root = F.lit(manifest.root)
    return (
        manifest.leaves.select(F.col("leaf"), "doc_id", "digest", "tree")
        .join(proofs, "leaf")
        .join(manifest.subroots, "tree")
        .select(
            "doc_id",
            digest_text("digest").alias("leaf"),
            digest_text("subroot").alias("subroot"),
            digest_text(root).alias("root"),
            "proof_sha256",
            digest_text("folded_root").alias("folded_root"),
            (F.col("folded_root") == root).alias("verified"),
        )
    )
