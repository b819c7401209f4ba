"""The landing job: land the fetched pages of loads, and end each load.

Given the fetched envelopes of one or more loads, the job

* quarantines envelopes that break a page rule, with their reasons;
* lands the records of each page's earliest valid delivery, with one audit row for
  the page, unless that page has landed before;
* settles every resource of the running loads: its received pages and items, and
  whether they are complete;
* ends these loads: succeeded when every expected resource succeeded, else failed
  with the resources that are to blame.

All of this becomes visible in one commit (:mod:`civicledger.plans.load_store`).
A job that stops half-way has landed nothing, and one that runs again adds
nothing.  Records of a failed load stay for inspection but are not published.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.operators import landing
from civicledger.operators.outcomes import load_outcomes, resource_outcomes
from civicledger.plans.load_store import LoadStore
from civicledger.sources import RAW_TABLE_BY_RESOURCE

PAGE_KEY = ["ingestion_id", "resource_name", "page_number"]
DELIVERY_KEY = ["ingestion_id", "resource_name", "requested_page", "received_at", "body_hash"]

RECORDS = (
    "ingestion_id STRING, page_number INT, page_size INT, record_index INT, payload STRING, record_hash STRING, "
    "fetched_at TIMESTAMP"
)
SCHEMAS = {table: RECORDS for table in RAW_TABLE_BY_RESOURCE.values()} | {
    "ingestion_page": (
        "ingestion_id STRING, resource_name STRING, page_number INT, requested_page_size INT, returned_page_size INT, "
        "returned_item_count INT, total_pages INT, total_items INT, fetched_at TIMESTAMP"
    ),
    "page_quarantine": (
        "ingestion_id STRING, resource_name STRING, requested_page INT, received_at TIMESTAMP, body STRING, "
        "body_hash STRING, reasons ARRAY<STRING>"
    ),
    "ingestion_resource": (
        "ingestion_id STRING, resource_name STRING, status STRING, pages_received BIGINT, items_received BIGINT"
    ),
    "ingestion_run": "ingestion_id STRING, status STRING, finished_at TIMESTAMP, error_message STRING",
}


@dataclass
class LandedLoads:
    """Everything that has landed in one store; each table holds committed rows only."""

    store: LoadStore

    def records(self, resource: str, loads: list[str] | None = None) -> DataFrame:
        return self.store.table(RAW_TABLE_BY_RESOURCE[resource], loads)

    def published(self, resource: str) -> DataFrame:
        """Records of loads that succeeded."""
        ended_well = self.runs.filter("status = 'succeeded'").select("ingestion_id")
        return self.records(resource).join(ended_well, "ingestion_id", "left_semi")

    @property
    def pages(self) -> DataFrame:
        return self.store.table("ingestion_page")

    @property
    def quarantined(self) -> DataFrame:
        return self.store.table("page_quarantine")

    @property
    def resources(self) -> DataFrame:
        return self.store.table("ingestion_resource")

    @property
    def runs(self) -> DataFrame:
        return self.store.table("ingestion_run")

    @property
    def publishable(self) -> DataFrame:
        """Whether each ended load may be published."""
        return self.runs.select("ingestion_id", (F.col("status") == "succeeded").alias("publishable"))

    def all_records(self) -> DataFrame:
        """Records of every resource, failed loads included, with their ``resource_name``."""
        return reduce(
            DataFrame.unionByName,
            [self.records(name).select(F.lit(name).alias("resource_name"), "*") for name in RAW_TABLE_BY_RESOURCE],
        )

    def outcomes(self) -> DataFrame:
        """One row per resource of each ended load, with the outcome of both."""
        runs = self.runs.select("ingestion_id", F.col("status").alias("run_status"))
        return self.resources.withColumnRenamed("status", "resource_status").join(runs, "ingestion_id").select(
            "ingestion_id", "resource_name", "resource_status", "pages_received", "items_received", "run_status"
        )


def land_load(spark: SparkSession, inbox: DataFrame, resources: DataFrame, runs: DataFrame, target_dir: str) -> LandedLoads:
    """Land ``inbox`` into the store at ``target_dir`` and end the running loads of ``runs``; see module doc.

    ``runs`` and ``resources`` are the audit tables as the loader left them.
    """
    store = LoadStore(spark, target_dir, SCHEMAS)
    landed = LandedLoads(store)
    seen = len(store.commits())
    fetched = [row.ingestion_id for row in inbox.select("ingestion_id").distinct().collect()]
    checked = landing.envelope_checks(inbox).persist()
    first = landing.first_valid(checked)

    known_pages = store.table("ingestion_page", fetched).select(*PAGE_KEY)
    pages = landing.page_audit_rows(first).join(known_pages, PAGE_KEY, "left_anti")
    new = first.withColumn("page_number", F.col("requested_page")).join(known_pages, PAGE_KEY, "left_anti")
    records = landing.landed_records(new.drop("page_number")).persist()
    quarantine = (
        landing.invalid_with_reasons(checked)
        .withColumn("body_hash", F.sha2("body", 256))
        .dropDuplicates(DELIVERY_KEY)
        .join(store.table("page_quarantine", fetched).select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")
    )
    running = runs.filter("status = 'running'").join(landed.runs.select("ingestion_id"), "ingestion_id", "left_anti")
    settled = resource_outcomes(running, resources, checked).persist()
    ended = load_outcomes(running, settled).withColumn("finished_at", F.current_timestamp())
    try:
        audits = {"ingestion_page": pages, "page_quarantine": quarantine, "ingestion_resource": settled, "ingestion_run": ended}
        audits = {name: rows for name, rows in audits.items() if not rows.isEmpty()}
        if audits:
            by_table = {
                table: records.filter(F.col("resource_name") == resource) for resource, table in RAW_TABLE_BY_RESOURCE.items()
            }
            store.commit(by_table | audits, seen)
    finally:
        for kept in (checked, records, settled):
            kept.unpersist()
    return landed
