"""How a load ended: the outcome of each of its resources, and of the load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.operators.audit import audit_run_publishable
from civicledger.operators.landing import first_valid

RESOURCE = ["ingestion_id", "resource_name"]


def named_resources(runs: DataFrame) -> DataFrame:
    """``ingestion_id, resource_name``: the resources that each load set out to read."""
    scope = F.from_json(F.get_json_object("query_scope", "$.resources"), "array<string>")
    return runs.select("ingestion_id", F.explode(F.array_distinct(scope)).alias("resource_name")).filter(
        "resource_name is not null"
    )


def resource_outcomes(running: DataFrame, resources: DataFrame, checked: DataFrame) -> DataFrame:
    """Status and received counts of every resource of the ``running`` loads.

    ``resources``: audit rows as the loader left them; one that is no longer running keeps its status and counts.
    ``checked``: fetched envelopes with their rule checks.  A running resource succeeded when it has deliveries,
    all of them are valid, no page came twice, all announce the same totals, and the received pages and items
    equal these.  A resource that was never started has no status.

    Returns ``ingestion_id, resource_name, status, pages_received, items_received``.
    """
    per_page = checked.groupBy(*RESOURCE, "requested_page").agg(
        F.count("*").alias("deliveries"),
        F.bool_and("valid").alias("valid"),
        *[how(f"_{total}").alias(f"{name}_{total}") for total in ("total_pages", "total_items") for name, how in MIN_MAX],
    )
    delivered = per_page.groupBy(*RESOURCE).agg(
        (F.bool_and("valid") & (F.max("deliveries") == 1)).alias("clean"),
        *[how(f"{name}_{total}").alias(f"{name}_{total}") for total in ("total_pages", "total_items") for name, how in MIN_MAX],
    )
    received = (
        first_valid(checked)
        .groupBy(*RESOURCE)
        .agg(F.count_if(F.col("_n_items") > 0).alias("pages"), F.sum("_n_items").cast("long").alias("items"))
    )
    started = resources.select(
        *RESOURCE, "status", F.col("pages_received").alias("pages_before"), F.col("items_received").alias("items_before")
    ).join(running.select("ingestion_id"), "ingestion_id", "left_semi")
    names = named_resources(running).union(started.select(*RESOURCE)).distinct()
    none = F.lit(0).cast("long")
    pages, items = F.coalesce("pages", none), F.coalesce("items", none)
    complete = (
        F.col("clean")
        & (F.col("least_total_pages") == F.col("most_total_pages"))
        & (F.col("least_total_items") == F.col("most_total_items"))
        & (pages == F.col("most_total_pages"))
        & (items == F.col("most_total_items"))
    )
    judged = F.col("status") == "running"
    return (
        names.join(started, RESOURCE, "left")
        .join(delivered, RESOURCE, "left")
        .join(received, RESOURCE, "left")
        .select(
            *RESOURCE,
            F.when(judged, F.when(complete, "succeeded").otherwise("failed")).otherwise(F.col("status")).alias("status"),
            F.when(judged, pages).otherwise(F.coalesce("pages_before", none)).cast("long").alias("pages_received"),
            F.when(judged, items).otherwise(F.coalesce("items_before", none)).cast("long").alias("items_received"),
        )
    )


MIN_MAX = (("least", F.min), ("most", F.max))


def load_outcomes(running: DataFrame, settled: DataFrame) -> DataFrame:
    """``ingestion_id, status, error_message`` of the ``running`` loads, from the outcome of their resources."""
    publishable = audit_run_publishable(running, settled.filter("status is not null")).select("ingestion_id", "publishable")
    to_blame = (
        settled.filter("status is null or status <> 'succeeded'")
        .groupBy("ingestion_id")
        .agg(F.array_join(F.array_sort(F.collect_set("resource_name")), ", ").alias("resources"))
    )
    return (
        publishable.join(to_blame, "ingestion_id", "left")
        .withColumn("status", F.when(F.col("publishable"), "succeeded").otherwise("failed"))
        .select(
            "ingestion_id",
            "status",
            F.when(
                ~F.col("publishable"), F.concat(F.lit("incomplete resources: "), F.coalesce("resources", F.lit("none named")))
            ).alias("error_message"),
        )
    )
