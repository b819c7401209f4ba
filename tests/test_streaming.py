"""The landing stream equals the batch landing and survives restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import spark_rows

from civicledger.operators import landing
from civicledger.streaming.inbox import INBOX_FILE, InboxLanding, land_inbox_stream


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_equals_batch(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    batch = landing.landing_load(spark.read.parquet(os.path.join(sf_dir, INBOX_FILE)))
    job = land_inbox_stream(spark, sf_dir, INBOX_FILE)
    assert spark_rows(job.records()) == spark_rows(batch.select(*job.records().columns))


def test_restart_and_late_files_do_not_land_twice(spark, sf001):
    table = pq.read_table(os.path.join(sf001, INBOX_FILE)).sort_by("received_at")
    half = table.num_rows // 2
    folder = tempfile.mkdtemp(prefix="inbox-", dir=spark.conf.get("spark.checkpoint.dir"))
    out = tempfile.mkdtemp(prefix="landed-", dir=spark.conf.get("spark.checkpoint.dir"))
    pq.write_table(table.slice(0, half), os.path.join(folder, "part1.parquet"))
    job = InboxLanding(spark, folder, out)
    job.run()
    first = job.records().count()
    job.run()  # restart with nothing new: no change
    assert job.records().count() == first

    pq.write_table(table.slice(half), os.path.join(folder, "part2.parquet"))
    job.run()  # resumes from the checkpoint and picks up the late file only
    expected = landing.landing_load(spark.read.parquet(os.path.join(sf001, INBOX_FILE)))
    cols = ["resource_name", "ingestion_id", "page_number", "record_index", "record_hash"]
    assert spark_rows(job.records().select(*cols)) == spark_rows(expected.select(*cols))


def test_folder_of_part_files_in_any_order_equals_batch(spark, sf001):
    """Newest deliveries first, in a table that is a folder: the oldest valid delivery of a page still wins."""
    table = pq.read_table(os.path.join(sf001, INBOX_FILE)).sort_by([("received_at", "descending")])
    landed = tempfile.mkdtemp(prefix="inbox-", dir=spark.conf.get("spark.checkpoint.dir"))
    out = tempfile.mkdtemp(prefix="landed-", dir=spark.conf.get("spark.checkpoint.dir"))
    os.mkdir(os.path.join(landed, INBOX_FILE))
    third = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * third, third), os.path.join(landed, INBOX_FILE, f"part-{i}.parquet"))
        job = land_inbox_stream(spark, landed, INBOX_FILE, out)
    expected = landing.landing_load(spark.read.parquet(os.path.join(sf001, INBOX_FILE)))
    assert spark_rows(job.records()) == spark_rows(expected.select(*job.records().columns))


def test_progress_counts_pages_once(spark, sf001):
    job = land_inbox_stream(spark, sf001, INBOX_FILE)
    resources = spark.read.parquet(os.path.join(sf001, "ingestion_resource.parquet"))
    progress = {(r["ingestion_id"], r["resource_name"]): r for r in job.progress(resources).collect()}
    inbox = spark.read.parquet(os.path.join(sf001, INBOX_FILE))
    seen = {(r["ingestion_id"], r["resource_name"]) for r in inbox.select("ingestion_id", "resource_name").collect()}
    assert set(progress) == seen
    landed = landing.first_valid_deliveries(inbox)
    for key, row in progress.items():
        pages = landed.filter((landed.ingestion_id == key[0]) & (landed.resource_name == key[1]))
        assert row["pages_landed"] == pages.count()


def test_progress_written_after_each_batch_matches_final(spark, sf001):
    resources = spark.read.parquet(os.path.join(sf001, "ingestion_resource.parquet"))
    job = land_inbox_stream(spark, sf001, INBOX_FILE, resources=resources)
    assert spark_rows(job.latest_progress()) == spark_rows(job.progress(resources))
