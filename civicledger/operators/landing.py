"""Landing of fetched page envelopes as raw records, with page validation.

A page envelope is ``{page_number, page_size, total_pages, total_items,
data[]}``.  Validation happens entirely in Spark on a VARIANT of the body:
``schema_of_variant`` tells JSON integers (``BIGINT``) apart from booleans
and from ``200.0`` (a decimal), which a plain integer cast would accept.
Only the canonical text of each accepted item needs Python (see
:mod:`civicledger.functions.canonical_json`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger.functions.canonical_json import envelope_items
from civicledger.functions.parsing import with_parsed_json

MAX_PAGE_SIZE = 200
ENVELOPE_INTS = ("page_number", "page_size", "total_pages", "total_items")

# Page rules in the order they are reported; each maps to the members it relies on.
PAGE_RULES = (
    "not_object",
    "data_not_list",
    "non_integer",
    "page_mismatch",
    "page_size_range",
    "negative_total",
    "too_many_items",
    "pages_inconsistent",
    "items_without_pages",
    "page_beyond_total",
    "empty_page",
    "item_not_object",
)


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_int(v: Column, name: str) -> Column:
    return F.coalesce(F.schema_of_variant(_member(v, name)) == F.lit("BIGINT"), F.lit(False))


def envelope_checks(inbox: DataFrame) -> DataFrame:
    """Inbox rows with one boolean column per page rule (true = broken) plus parsed fields."""
    parsed = with_parsed_json(inbox, "body", "_v")
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    data = F.try_variant_get(v, "$.data", "array<variant>")
    ints = {n: _is_int(v, n) for n in ENVELOPE_INTS}
    val = {n: F.when(ints[n], F.try_variant_get(v, f"$.{n}", "bigint")) for n in ENVELOPE_INTS}
    parsed = parsed.select(
        "*",
        is_object.alias("_obj"),
        data.alias("_data"),
        *[ints[n].alias(f"_ok_{n}") for n in ENVELOPE_INTS],
        *[val[n].alias(f"_{n}") for n in ENVELOPE_INTS],
    )
    obj = F.col("_obj")
    has_list = obj & F.col("_data").isNotNull()
    n_items = F.size(F.col("_data"))
    ok = {n: obj & F.col(f"_ok_{n}") for n in ENVELOPE_INTS}
    pn, ps, tp, ti = (F.col(f"_{n}") for n in ENVELOPE_INTS)
    req_size = F.col("requested_page_size")
    expected_pages = F.when(req_size > 0, F.ceil(ti / req_size))
    rules = {
        "not_object": ~obj,
        "data_not_list": obj & F.col("_data").isNull(),
        "non_integer": obj & ~(ok["page_number"] & ok["page_size"] & ok["total_pages"] & ok["total_items"]),
        "page_mismatch": ok["page_number"] & (pn != F.col("requested_page")),
        "page_size_range": ok["page_size"] & ((ps < 1) | (ps > MAX_PAGE_SIZE)),
        "negative_total": ok["total_pages"] & ok["total_items"] & ((tp < 0) | (ti < 0)),
        "too_many_items": has_list & (n_items > req_size),
        "pages_inconsistent": ok["total_pages"]
        & ok["total_items"]
        & F.coalesce(tp != expected_pages, F.lit(True)),
        "items_without_pages": has_list & ok["total_pages"] & (tp == 0) & (n_items > 0),
        "page_beyond_total": ok["total_pages"] & (tp > 0) & (F.col("requested_page") > tp),
        "empty_page": has_list & ok["total_items"] & (ti > 0) & (n_items == 0),
        "item_not_object": has_list
        & F.exists(F.col("_data"), lambda e: ~F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))),
    }
    checked = parsed.select(
        *inbox.columns,
        *[F.col(f"_ok_{n}") for n in ENVELOPE_INTS],
        *[F.col(f"_{n}") for n in ENVELOPE_INTS],
        F.col("_obj"),
        F.when(F.col("_data").isNotNull(), n_items).alias("_n_items"),
        *[F.coalesce(c, F.lit(False)).alias(f"broken_{r}") for r, c in rules.items()],
    )
    # The parsed body is dropped here: later steps shuffle only scalar fields and the body text.
    return checked.withColumn("valid", ~F.greatest(*[F.col(f"broken_{r}") for r in PAGE_RULES]))


def audit_page_envelope(inbox: DataFrame) -> DataFrame:
    """One row per (inbox row, broken rule)."""
    checked = envelope_checks(inbox)
    reasons = F.filter(
        F.array(*[F.when(F.col(f"broken_{r}"), F.lit(r)) for r in PAGE_RULES]), lambda x: x.isNotNull()
    )
    return checked.select(
        "ingestion_id",
        "resource_name",
        F.col("requested_page").cast("int").alias("requested_page"),
        "received_at",
        F.explode(reasons).alias("reason"),
    )


def first_valid_deliveries(inbox: DataFrame) -> DataFrame:
    """The earliest valid delivery of every (run, resource, page); later repeats are ignored."""
    return first_valid(envelope_checks(inbox))


def first_valid(checked: DataFrame) -> DataFrame:
    """The same from envelopes that are checked already."""
    valid = checked.filter("valid")
    w = Window.partitionBy("ingestion_id", "resource_name", "requested_page").orderBy(
        F.col("received_at").asc(), F.col("body").asc()
    )
    return valid.withColumn("_first", F.row_number().over(w)).filter("_first = 1").drop("_first")


def landed_records(pages: DataFrame) -> DataFrame:
    """Records of accepted pages: one row per item with canonical payload and its SHA-256."""
    items = pages.select(
        "resource_name",
        "ingestion_id",
        F.col("_page_number").cast("int").alias("page_number"),
        F.col("_page_size").cast("int").alias("page_size"),
        F.col("received_at").alias("fetched_at"),
        F.posexplode(envelope_items(F.col("body"))).alias("_pos", "payload"),
    )
    return items.select(
        "resource_name",
        "ingestion_id",
        "page_number",
        "page_size",
        (F.col("_pos") + 1).cast("int").alias("record_index"),
        "payload",
        F.sha2(F.col("payload"), 256).alias("record_hash"),
        "fetched_at",
    )


def landing_load(inbox: DataFrame) -> DataFrame:
    """Records to land from the fetched envelopes: validated, first delivery only, hashed."""
    return landed_records(first_valid_deliveries(inbox))


def page_audit_rows(pages: DataFrame) -> DataFrame:
    """One ``ingestion_page`` audit row per accepted page."""
    return pages.select(
        "ingestion_id",
        "resource_name",
        F.col("_page_number").cast("int").alias("page_number"),
        F.col("requested_page_size").cast("int").alias("requested_page_size"),
        F.col("_page_size").cast("int").alias("returned_page_size"),
        F.col("_n_items").cast("int").alias("returned_item_count"),
        F.col("_total_pages").cast("int").alias("total_pages"),
        F.col("_total_items").cast("int").alias("total_items"),
        F.col("received_at").alias("fetched_at"),
    )


def quarantined_pages(inbox: DataFrame) -> DataFrame:
    """Envelopes that break at least one page rule, with all their reasons."""
    return invalid_with_reasons(envelope_checks(inbox))


def invalid_with_reasons(checked: DataFrame) -> DataFrame:
    """The same from envelopes that are checked already."""
    checked = checked.filter(~F.col("valid"))
    reasons = F.filter(
        F.array(*[F.when(F.col(f"broken_{r}"), F.lit(r)) for r in PAGE_RULES]), lambda x: x.isNotNull()
    )
    return checked.select(
        "ingestion_id", "resource_name", "requested_page", "received_at", "body", reasons.alias("reasons")
    )
